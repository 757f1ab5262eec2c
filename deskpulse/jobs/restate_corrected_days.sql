WITH states AS (
    SELECT *, true AS is_before FROM case_rows
    WHERE row_id IN (SELECT max(row_id) FROM cases_raw WHERE case_id <> '' GROUP BY case_id)
    UNION ALL
    SELECT *, false FROM current_versions
),
counts AS (
    SELECT report_date, site_code,
           count(*) FILTER (is_before) AS total_before, count(*) FILTER (NOT is_before) AS total_after,
           count(*) FILTER (is_before AND is_breached) AS breached_before,
           count(*) FILTER (NOT is_before AND is_breached) AS breached_after,
           count(*) FILTER (is_before AND is_open) AS open_before,
           count(*) FILTER (NOT is_before AND is_open) AS open_after
    FROM states WHERE created_ts IS NOT NULL GROUP BY ALL
)
SELECT *,
       CASE WHEN total_before = 0 THEN NULL WHEN 100 * breached_before >= 12 * total_before THEN 'red'
            WHEN 100 * breached_before >= 8 * total_before THEN 'yellow' ELSE 'green' END AS sla_status_before,
       CASE WHEN total_after = 0 THEN NULL WHEN 100 * breached_after >= 12 * total_after THEN 'red'
            WHEN 100 * breached_after >= 8 * total_after THEN 'yellow' ELSE 'green' END AS sla_status_after
FROM counts
WHERE total_before <> total_after OR breached_before <> breached_after OR open_before <> open_after
