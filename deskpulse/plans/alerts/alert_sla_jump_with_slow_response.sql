SELECT t.created_date AS report_date, t.site_code, y.sla_breach_pct AS previous_breach_pct, t.sla_breach_pct,
       list_sort(list(DISTINCT r.channel_segment)) AS alert_segments
FROM site_day_snapshot t
JOIN site_day_snapshot y ON y.created_date = t.created_date - 1 AND y.site_code IS NOT DISTINCT FROM t.site_code
JOIN response_days r ON r.site_code IS NOT DISTINCT FROM t.site_code
WHERE t.sla_status = 'red' AND y.sla_status = 'green'
  AND r.frt_signal = 'alert' AND r.report_date IN (y.created_date, t.created_date)
GROUP BY ALL
