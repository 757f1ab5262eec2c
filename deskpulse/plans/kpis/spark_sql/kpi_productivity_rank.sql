-- Agents ranked by their cases within a day, site and team. Only the distinct loads are sorted.
WITH agents AS (
    SELECT DATE(created_ts) AS report_date, site_code, team, tenure_segment, agent_id,
           count(*) AS handled_cases,
           DOUBLE(round(avg(CAST(handle_seconds_capped AS DECIMAL(28, 9))), 2)) AS avg_handle_sec,
           DOUBLE(round(100BD * count_if(sla_breached = 1) / count(*), 2)) AS sla_breach_pct
    FROM case_enriched
    WHERE created_ts IS NOT NULL
    GROUP BY ALL
),
loads AS (
    SELECT struct(report_date, site_code, team, handled_cases) AS load,
           dense_rank() OVER (PARTITION BY report_date, site_code, team ORDER BY handled_cases DESC) AS place
    FROM (SELECT DISTINCT report_date, site_code, team, handled_cases FROM agents)
)
SELECT agents.*, BIGINT(place) AS handled_rank_in_team_site
FROM agents JOIN loads ON load = struct(report_date, site_code, team, handled_cases)
