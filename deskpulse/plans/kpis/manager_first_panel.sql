WITH signals AS (SELECT report_date, site_code, list(frt_signal) AS seen FROM response_days GROUP BY ALL)
SELECT created_date AS report_date, s.site_code, total_cases, sla_status, backlog_status,
       CASE WHEN 'alert' IN seen THEN 'alert' WHEN 'watch' IN seen THEN 'watch' ELSE seen[1] END AS frt_signal,
       p1_case_mix_pct
FROM site_day_snapshot s
LEFT JOIN signals ON signals.report_date = created_date AND signals.site_code IS NOT DISTINCT FROM s.site_code
