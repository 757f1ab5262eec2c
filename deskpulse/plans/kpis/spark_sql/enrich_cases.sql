-- The view case_enriched: every cleaned case with its agent's tenure, the thresholds of its day and three segments.
-- The dimensions have no null keys; the null-safe joins only keep the shape in which Spark splits a hot key.
SELECT row_id, case_id, customer_id, c.site_code, channel, issue_type, c.priority, created_ts, resolved_ts,
       first_response_seconds, handle_seconds_capped, sla_breached, is_open_case, c.agent_id, c.team, c.manager,
       nvl(a.tenure_months, 0) AS tenure_months, warn_threshold_pct, bad_threshold_pct,
       CASE c.priority WHEN 'P1' THEN 'critical' WHEN 'P2' THEN 'high' ELSE 'standard' END AS priority_segment,
       IF(channel IN ('chat', 'phone'), 'realtime', IF(channel = 'email', 'async', 'scheduled')) AS channel_segment,
       IF(a.tenure_months >= 18, 'senior', IF(a.tenure_months >= 6, 'mid_tenure', 'new_hire')) AS tenure_segment
FROM fact_cases_raw c
LEFT JOIN dim_agents a ON a.agent_id <=> c.agent_id
LEFT JOIN dim_site_sla_thresholds t ON t.site_code <=> c.site_code AND t.priority <=> c.priority
    AND DATE(created_ts) BETWEEN effective_start_dt AND effective_end_dt
