-- Each site-day's share of complex cases, in whole hundredths of a percent.
SELECT report_date, site_code, count(*) AS total_cases, count(*) FILTER (case_complexity = 'complex') AS complex_cases,
       round(10000 * complex_cases / total_cases) AS share
FROM dated_cases
GROUP BY report_date, site_code
