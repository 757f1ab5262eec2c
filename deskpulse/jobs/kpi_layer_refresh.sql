WITH kpi_rows (kpi_table, report_date, cases, flagged) AS (
    SELECT 'kpi_sla_breach', report_date, total_cases, sla_status = 'red' FROM kpi_sla_breach
    UNION ALL
    SELECT 'kpi_first_response_trend', report_date, NULL, frt_signal = 'alert' FROM kpi_first_response_trend
    UNION ALL
    SELECT 'kpi_backlog_risk', report_date, total_cases, backlog_status = 'red' FROM kpi_backlog_risk
    UNION ALL
    SELECT 'kpi_productivity_rank', report_date, handled_cases, NULL FROM kpi_productivity_rank
    UNION ALL
    SELECT 'kpi_complexity_mix', report_date, case_count, NULL FROM kpi_complexity_mix
)
SELECT kpi_table, report_date, count(*) AS row_count, sum(cases)::BIGINT AS case_total,
       sum(flagged::INT)::BIGINT AS flagged_rows
FROM kpi_rows GROUP BY ALL
