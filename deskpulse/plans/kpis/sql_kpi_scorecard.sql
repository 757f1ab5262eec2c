WITH days AS (
    SELECT week_start, report_date, site_code, count(*) AS cases FROM dated_cases GROUP BY ALL
),
judged AS (
    SELECT *,
           EXISTS (SELECT 1 FROM kpi_sla_breach k WHERE sla_status = 'red'
                   AND k.report_date = d.report_date AND k.site_code IS NOT DISTINCT FROM d.site_code)::INT AS sla,
           EXISTS (SELECT 1 FROM kpi_first_response_trend k WHERE frt_signal = 'alert'
                   AND k.report_date = d.report_date AND k.site_code IS NOT DISTINCT FROM d.site_code)::INT AS response,
           EXISTS (SELECT 1 FROM kpi_backlog_risk k WHERE backlog_status = 'red'
                   AND k.report_date = d.report_date AND k.site_code IS NOT DISTINCT FROM d.site_code)::INT AS backlog,
           EXISTS (SELECT 1 FROM kpi_complexity_mix k WHERE case_complexity = 'complex' AND pct_of_site_day > 35
                   AND k.report_date = d.report_date AND k.site_code IS NOT DISTINCT FROM d.site_code)::INT AS mix
    FROM days d
),
leaders AS (
    SELECT date_trunc('week', report_date)::DATE AS monday, site_code AS site, agent_id, count(*) AS days_led
    FROM kpi_productivity_rank WHERE handled_rank_in_team_site = 1 AND agent_id <> 'A999'
    GROUP BY monday, site, agent_id
    QUALIFY row_number() OVER (PARTITION BY monday, site ORDER BY days_led DESC, agent_id) = 1
)
SELECT week_start, site_code, sum(cases)::BIGINT AS total_cases, count(*) AS observed_days,
       sum(sla)::BIGINT AS sla_red_days, sum(response)::BIGINT AS response_alert_days,
       sum(backlog)::BIGINT AS backlog_red_days, sum(mix)::BIGINT AS complex_days,
       count(*) FILTER (sla + response + backlog + mix >= 2) AS compound_days,
       count(*) FILTER (sla + response + backlog + mix = 0) AS calm_days,
       any_value(agent_id) AS top_agent_id, coalesce(any_value(days_led), 0) AS top_agent_days
FROM judged LEFT JOIN leaders ON monday = week_start AND site IS NOT DISTINCT FROM site_code
GROUP BY week_start, site_code
