WITH listings AS (
    SELECT agent_id AS agent, max(export_date) AS last_listed_on, arg_max(team, export_date) AS last_team
    FROM roster_entries WHERE export_date IS NOT NULL GROUP BY ALL
)
SELECT agent AS agent_id, count(*) AS handled_cases, count(DISTINCT site_code) AS site_count,
       min(report_date) AS first_date, max(report_date) AS last_date, last_listed_on, last_team
FROM dated_cases LEFT JOIN listings USING (agent)
WHERE agent <> 'A999' AND NOT is_listed
GROUP BY ALL
