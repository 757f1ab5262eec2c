SELECT report_date, site_code, channel_segment, count(*) AS total_cases, count(*) FILTER (is_open) AS open_cases,
       round(10000 * open_cases / total_cases) / 100 AS open_case_pct
FROM dated_cases
GROUP BY report_date, site_code, channel_segment
HAVING open_case_pct >= 18
