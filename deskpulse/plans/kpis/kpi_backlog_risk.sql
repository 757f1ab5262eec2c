SELECT report_date, site_code, channel_segment, priority_segment,
       count(*) AS total_cases, count(*) FILTER (is_open) AS open_cases,
       round(10000 * open_cases / total_cases) / 100 AS open_case_pct,
       IF(open_case_pct >= 18, 'red', IF(open_case_pct >= 10, 'yellow', 'green')) AS backlog_status
FROM dated_cases
GROUP BY report_date, site_code, channel_segment, priority_segment
