-- Each site's week: on how many days each KPI called for action, and which agent most often led a team.
WITH findings AS (
    SELECT report_date, site_code, total_cases AS cases, IF(sla_status = 'red', 'sla', NULL) AS finding
    FROM kpi_sla_breach
    UNION ALL
    SELECT report_date, site_code, 0, 'response' FROM kpi_first_response_trend WHERE frt_signal = 'alert'
    UNION ALL
    SELECT report_date, site_code, 0, 'backlog' FROM kpi_backlog_risk WHERE backlog_status = 'red'
    UNION ALL
    SELECT report_date, site_code, 0, 'complex' FROM kpi_complexity_mix
    WHERE case_complexity = 'complex' AND pct_of_site_day > 35
),
days AS (
    SELECT report_date, site_code, sum(cases) AS cases, collect_set(finding) AS found FROM findings GROUP BY ALL
),
weeks AS (
    SELECT trunc(report_date, 'week') AS week_start, site_code,
           sum(cases) AS total_cases,
           count(*) AS observed_days,
           count_if(array_contains(found, 'sla')) AS sla_red_days,
           count_if(array_contains(found, 'response')) AS response_alert_days,
           count_if(array_contains(found, 'backlog')) AS backlog_red_days,
           count_if(array_contains(found, 'complex')) AS complex_days,
           count_if(size(found) >= 2) AS compound_days,
           count_if(size(found) = 0) AS calm_days
    FROM days
    GROUP BY ALL
),
leads AS (
    SELECT trunc(report_date, 'week') AS week_start, site_code, agent_id, count(*) AS days_led
    FROM kpi_productivity_rank
    WHERE handled_rank_in_team_site = 1 AND agent_id != 'A999'
    GROUP BY ALL
),
leaders AS (
    SELECT *, row_number() OVER (PARTITION BY week_start, site_code ORDER BY days_led DESC, agent_id) AS place
    FROM leads
)
SELECT w.*, agent_id AS top_agent_id, nvl(days_led, 0) AS top_agent_days
FROM weeks w
LEFT JOIN leaders l ON l.week_start = w.week_start AND l.site_code <=> w.site_code AND place = 1
