WITH arrivals AS (
    SELECT *, row_number() OVER (PARTITION BY case_id, created_at ORDER BY run_date, row_id) = 1 AS is_new
    FROM case_rows JOIN delivery_runs USING (delivery_id)
)
SELECT run_date, count(row_id) AS raw_rows, count(*) FILTER (is_new) AS new_cases,
       count(*) FILTER (NOT is_new) AS repeat_rows, count(*) FILTER (is_new AND created_ts IS NULL) AS undated_cases,
       count(*) FILTER (is_new AND report_date <= run_date - 2) AS late_cases,
       count(DISTINCT (report_date, site_code)) FILTER (is_new AND created_ts IS NOT NULL) AS touched_site_days,
       (sum(new_cases) OVER (ORDER BY run_date))::BIGINT AS stored_cases
FROM (SELECT DISTINCT run_date FROM delivery_runs) LEFT JOIN arrivals USING (run_date)
GROUP BY run_date
