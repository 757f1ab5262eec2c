-- The rounded breach rate per day, site and priority segment, with the limits that it is judged by.
SELECT report_date, site_code, priority_segment, count(*) AS total_cases,
       round(10000 * count(*) FILTER (is_breached) / count(*)) / 100 AS sla_breach_pct,
       max(warn_limit) AS warn_limit, max(bad_limit) AS bad_limit
FROM dated_cases JOIN case_limits USING (row_id)
GROUP BY ALL
