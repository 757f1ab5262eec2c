SELECT week_start, site_code, coalesce(past.team, 'unknown') AS team, count(*) AS handled_cases,
       100 * count(*) FILTER (is_breached) / count(*) AS sla_breach_pct,
       count(*) FILTER (coalesce(past.team, 'unknown') <> c.team) AS misattributed_cases
FROM dated_cases c
ASOF LEFT JOIN roster_entries past ON past.agent_id = c.agent AND c.report_date >= past.export_date
GROUP BY ALL
