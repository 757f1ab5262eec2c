WITH fired AS (
    SELECT site_code, 'sla_critical_red' AS alert_rule, report_date FROM alert_sla_critical_red
    UNION
    SELECT site_code, 'backlog_realtime_red', report_date FROM alert_backlog_realtime_red
    UNION
    SELECT site_code, 'response_two_days', report_date FROM alert_response_two_days
),
starts AS (
    SELECT *, IF(lag(report_date) OVER series = report_date - 1, NULL, report_date) AS start
    FROM fired WINDOW series AS (PARTITION BY site_code, alert_rule ORDER BY report_date)
)
SELECT site_code, alert_rule, first_date, max(report_date) AS last_date, count(*) AS alert_days
FROM (SELECT *, max(start) OVER (PARTITION BY site_code, alert_rule ORDER BY report_date) AS first_date FROM starts)
GROUP BY ALL
