SELECT report_date, site_code,
       count(*) FILTER (run_date <= report_date + 1) AS first_cases,
       100 * count(*) FILTER (run_date <= report_date + 1 AND is_breached) / nullif(first_cases, 0) AS first_breach_pct,
       CASE WHEN first_breach_pct >= 12 THEN 'red' WHEN first_breach_pct >= 8 THEN 'yellow'
            WHEN first_cases > 0 THEN 'green' END AS first_status,
       count(*) AS final_cases,
       100 * count(*) FILTER (is_breached) / final_cases AS final_breach_pct,
       IF(final_breach_pct >= 12, 'red', IF(final_breach_pct >= 8, 'yellow', 'green')) AS final_status,
       max(run_date) AS settled_on,
       coalesce(first_status = 'green' AND final_status = 'red', false) AS false_green
FROM dated_cases JOIN delivery_runs USING (delivery_id)
GROUP BY report_date, site_code
