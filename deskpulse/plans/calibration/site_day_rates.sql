-- The unrounded breach percentage of each day and site.
SELECT report_date, week_start, site_code, count(*) AS cases, count(*) FILTER (is_breached) AS breaches,
       100 * breaches / cases AS rate
FROM dated_cases
GROUP BY report_date, week_start, site_code
