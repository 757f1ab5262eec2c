WITH delays AS (
    SELECT feed, (run_date - report_date - 1)::INT AS days_late, count(*) AS case_count,
           count(*) FILTER (is_breached) AS breached_cases
    FROM dated_cases JOIN delivery_runs USING (delivery_id) GROUP BY ALL
)
SELECT *, 100 * sum(case_count) OVER (PARTITION BY feed ORDER BY days_late) / sum(case_count) OVER (PARTITION BY feed)
              AS cumulative_pct
FROM delays
