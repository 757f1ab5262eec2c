-- Each named agent's last revision per date, if it has a site and a possible length.
SELECT * FROM agent_schedule
WHERE schedule_id IN (SELECT max(schedule_id) FROM agent_schedule GROUP BY agent_id, work_date)
  AND agent_id NOT IN ('', 'A999') AND site_code <> '' AND scheduled_minutes BETWEEN 1 AND 1440
