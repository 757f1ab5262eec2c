SELECT row_id, case_id, site_code, channel, issue AS issue_type, priority, created_ts, resolved_ts,
       is_open::INT AS is_open_case, read_first_response_seconds AS first_response_seconds,
       IF(read_handle_seconds > 10800, 10800, read_handle_seconds) AS handle_seconds_capped,
       read_sla_breached AS sla_breached, agent AS agent_id, team, manager
FROM all_cases
