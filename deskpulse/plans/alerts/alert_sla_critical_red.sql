SELECT report_date, site_code, total_cases, sla_breach_pct, bad_limit AS bad_threshold_pct
FROM sla_segments
WHERE priority_segment = 'critical' AND sla_breach_pct >= bad_limit
