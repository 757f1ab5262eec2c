WITH listed AS (SELECT DISTINCT snapshot_date, case_id FROM open_tickets WHERE case_id <> ''),
unresolved AS (
    SELECT snapshot_date, case_id
    FROM current_versions
    JOIN (SELECT DISTINCT snapshot_date FROM open_tickets) ON created_ts < snapshot_date
    WHERE is_open OR resolved_ts >= snapshot_date
),
disputed AS (
    SELECT *, true AS is_listed FROM (SELECT * FROM listed EXCEPT SELECT * FROM unresolved)
    UNION ALL
    SELECT *, false FROM (SELECT * FROM unresolved EXCEPT SELECT * FROM listed)
)
SELECT snapshot_date, d.case_id, site_code,
       CASE WHEN NOT is_listed THEN 'open_not_listed' WHEN v.case_id IS NULL THEN 'listed_unknown'
            ELSE 'listed_not_open' END AS finding
FROM disputed d LEFT JOIN current_versions v ON v.case_id = d.case_id
