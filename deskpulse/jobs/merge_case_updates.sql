SELECT case_id, customer_id, site_code, channel, issue AS issue_type, priority, created_ts, resolved_ts,
       read_first_response_seconds AS first_response_seconds, read_handle_seconds AS handle_seconds,
       read_sla_target_seconds AS sla_target_seconds, read_sla_breached AS sla_breached, agent AS agent_id,
       is_open::INT AS is_open_case, update_id,
       CASE WHEN update_id IS NULL THEN 'kept' WHEN case_id IN (SELECT case_id FROM cases_raw) THEN 'updated'
            ELSE 'inserted' END AS merge_action
FROM current_versions
