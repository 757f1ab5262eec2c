WITH judged AS (
    SELECT row_id, delivery_id, case_id, [
        IF((case_id || customer_id || site_code || channel || priority || created_at || handle_seconds
            || sla_breached) IS NULL, 'blank_required', NULL),
        IF(created_at IS NOT NULL AND created_ts IS NULL, 'unreadable_created', NULL),
        IF(resolved_at IS NOT NULL AND resolved_ts IS NULL, 'unreadable_resolved', NULL),
        IF(handle_seconds IS NOT NULL AND read_handle_seconds IS NULL, 'unreadable_handle', NULL),
        IF(read_handle_seconds < 0, 'negative_handle', NULL),
        IF(created_ts > coalesce(resolved_ts, as_of), 'negative_duration', NULL),
        IF(sla_breached IS NOT NULL AND coalesce(read_sla_breached, 2) NOT IN (0, 1), 'bad_breach_flag', NULL)
    ] AS findings
    FROM all_cases
)
SELECT row_id, delivery_id, case_id, [reason FOR reason IN findings IF reason IS NOT NULL] AS reasons
FROM judged WHERE list_count(findings) > 0
