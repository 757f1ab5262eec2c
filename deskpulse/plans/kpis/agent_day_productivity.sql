SELECT report_date AS created_date, agent AS agent_id, team, manager, count(*) AS handled_cases,
       round_even(100 * sum(capped_handle) / count(capped_handle), 0) / 100 AS avg_handle_seconds,
       round_even(10000 * coalesce(sum(read_sla_breached), 0) / count(*), 0) / 100 AS sla_breach_pct
FROM dated_cases
GROUP BY report_date, agent, team, manager
