WITH loads AS (
    SELECT report_date, site_code, team, agent, count(*) AS cases,
           ceil(avg(count(*)) OVER (PARTITION BY report_date, site_code, team)) AS fair_load
    FROM dated_cases WHERE agent <> 'A999' GROUP BY report_date, site_code, team, agent
)
SELECT report_date, site_code, team, count(*) AS active_agents, sum(cases)::BIGINT AS team_cases,
       first(agent ORDER BY cases DESC, agent) AS busiest_agent_id, max(cases) AS max_cases, min(cases) AS min_cases,
       sum(greatest(cases - fair_load, 0))::BIGINT AS cases_to_move
FROM loads GROUP BY ALL
