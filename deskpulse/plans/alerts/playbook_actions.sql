SELECT report_date, site_code, 'slow_response' AS trigger, 'realtime' AS subject,
       'team_manager' AS owner, 'triage_realtime_queue' AS action, 2 AS respond_within_hours
FROM alert_response_realtime
UNION
SELECT report_date, site_code, 'sla_at_risk', 'critical', 'site_manager', 'reallocate_staff', 4
FROM (SELECT * FROM alert_sla_critical_red UNION ALL BY NAME SELECT * FROM alert_sla_two_days_yellow)
UNION
SELECT report_date, site_code, 'backlog_red', channel_segment, 'workforce_planner', 'add_overtime', 12
FROM alert_backlog_site_channel
UNION
SELECT report_date, site_code, 'complex_share', 'complex', 'program_manager', 'add_senior_coverage', 12
FROM alert_complex_share_sustained
UNION
SELECT report_date, site_code, 'rank_drop', agent_id, 'team_manager', 'review_routing', 24
FROM alert_rank_drop
