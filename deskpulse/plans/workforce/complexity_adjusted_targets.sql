WITH expectations AS (
    SELECT report_date, site_code, case_complexity,
           avg(capped_handle) OVER (PARTITION BY site_code ORDER BY report_date RANGE 27 PRECEDING) AS for_site,
           avg(capped_handle) OVER (PARTITION BY site_code, case_complexity ORDER BY report_date RANGE 27 PRECEDING)
               AS for_class
    FROM dated_cases
)
SELECT report_date, site_code, count(*) AS total_cases, 100 * avg((case_complexity = 'complex')::INT) AS complex_pct,
       max(for_site) AS usual_handle_seconds, avg(coalesce(for_class, for_site)) AS mix_handle_seconds,
       100 * usual_handle_seconds / nullif(mix_handle_seconds, 0) AS target_pct
FROM expectations
GROUP BY report_date, site_code
