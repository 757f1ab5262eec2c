WITH troubled AS (SELECT * FROM kpi_sla_breach WHERE priority_segment = 'critical' AND sla_status <> 'green')
SELECT t.report_date, t.site_code, t.sla_breach_pct, t.sla_status,
       y.sla_breach_pct AS previous_breach_pct, y.sla_status AS previous_status
FROM troubled t JOIN troubled y ON y.report_date = t.report_date - 1 AND y.site_code IS NOT DISTINCT FROM t.site_code
