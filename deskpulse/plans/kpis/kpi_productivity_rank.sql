WITH agents AS (
    SELECT report_date, site_code, team, tenure_segment, agent AS agent_id, count(*) AS handled_cases,
           round(100 * sum(capped_handle) / count(capped_handle)) / 100 AS avg_handle_sec,
           round(10000 * count(*) FILTER (is_breached) / count(*)) / 100 AS sla_breach_pct
    FROM dated_cases GROUP BY ALL
)
SELECT *, dense_rank() OVER peers AS handled_rank_in_team_site
FROM agents
WINDOW peers AS (PARTITION BY report_date, site_code, team ORDER BY handled_cases DESC)
