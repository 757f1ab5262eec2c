SELECT e.report_date, e.site_code, count(*) FILTER (is_open) AS open_cases,
       count(*) FILTER (is_open OR resolved_ts::DATE > e.report_date) AS carried_cases, opening_queue,
       opening_queue - carried_cases AS queue_gap, opening_queue - open_cases AS hidden_backlog
FROM dated_cases e
LEFT JOIN control_figures c ON c.report_date = e.report_date AND c.site_code IS NOT DISTINCT FROM e.site_code
GROUP BY e.report_date, e.site_code, opening_queue
