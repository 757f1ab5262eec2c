SELECT site_code, priority_segment,
       CASE WHEN age < 24 * 3600 THEN 'under_1d' WHEN age < 72 * 3600 THEN '1d_to_3d'
            WHEN age < 168 * 3600 THEN '3d_to_7d' ELSE 'over_7d' END AS age_band,
       count(*) AS open_cases, count(*) FILTER (age > read_sla_target_seconds) AS overdue_cases,
       first(case_id ORDER BY age DESC, case_id) AS oldest_case_id, max(age) AS max_age_seconds
FROM (SELECT *, date_diff('second', created_ts, as_of) AS age FROM current_versions)
WHERE is_open AND created_ts <= as_of
GROUP BY ALL
