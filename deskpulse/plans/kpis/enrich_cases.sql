SELECT row_id, case_id, customer_id, site_code, channel, issue AS issue_type, priority, created_ts,
       coalesce(resolved_ts, as_of) AS resolved_ts, read_first_response_seconds AS first_response_seconds,
       capped_handle AS handle_seconds_capped, read_sla_breached AS sla_breached, is_open::INT AS is_open_case,
       agent AS agent_id, team, manager, tenure_months, warn_threshold_pct, bad_threshold_pct,
       priority_segment, channel_segment, tenure_segment
FROM all_cases JOIN case_limits USING (row_id)
