SELECT row_id, case_id, customer_id, site_code, channel, issue AS issue_type, priority, created_at,
       read_first_response_seconds AS first_response_seconds, read_handle_seconds AS handle_seconds, resolved_at,
       read_sla_target_seconds AS sla_target_seconds, read_sla_breached AS sla_breached, agent AS agent_id,
       created_ts, ended AS resolved_ts,
       IF(created_ts <= ended, date_diff('second', created_ts, ended), NULL) AS resolution_seconds,
       (resolution_seconds IS NULL)::INT AS invalid_duration_flag,
       is_open::INT AS is_open_case, capped_handle AS handle_seconds_capped, team, manager
FROM (SELECT *, coalesce(resolved_ts, as_of) AS ended FROM all_cases)
