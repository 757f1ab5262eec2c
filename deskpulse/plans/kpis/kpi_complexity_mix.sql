SELECT report_date, site_code, case_complexity, count(*) AS case_count,
       round(10000 * count(*) / any_value(site_day_cases)) / 100 AS pct_of_site_day
FROM (SELECT *, count(*) OVER (PARTITION BY report_date, site_code) AS site_day_cases FROM dated_cases)
GROUP BY ALL
