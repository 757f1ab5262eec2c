WITH case_days AS (
    SELECT site_code, report_date AS opened_on,
           IF(is_open, DATE 'infinity', greatest(resolved_ts::DATE, report_date)) AS closed_on,
           unnest(generate_series(DATE '2025-01-27', DATE '2025-03-30', INTERVAL 1 DAY))::DATE AS day
    FROM current_versions WHERE created_ts IS NOT NULL
)
SELECT day AS report_date, site_code,
       count(*) FILTER (opened_on = day) AS opened_cases, count(*) FILTER (closed_on = day) AS closed_cases,
       count(*) FILTER (opened_on <= day AND closed_on > day) AS closing_backlog
FROM case_days GROUP BY ALL
