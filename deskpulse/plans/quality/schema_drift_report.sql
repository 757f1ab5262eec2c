WITH headers AS (
    SELECT delivery_id, 'cases' AS file_kind, feed, cases_header AS header,
           ['case_id', 'customer_id', 'site_code', 'channel', 'priority', 'created_at', 'handle_seconds',
            'sla_breached'] AS required,
           ['issue_type', 'first_response_seconds', 'resolved_at', 'sla_target_seconds', 'agent_id'] AS optional
    FROM deliveries
    UNION ALL
    SELECT delivery_id, 'agents', feed, roster_header, ['agent_id', 'team', 'manager', 'tenure_months'], ['shift']
    FROM deliveries
)
SELECT delivery_id, file_kind, feed,
       list_sort([n FOR n IN required IF NOT list_contains(header, n)]) AS missing_required,
       list_sort([n FOR n IN optional IF NOT list_contains(header, n)]) AS missing_optional,
       list_sort([n FOR n IN list_distinct(header) IF n <> '' AND NOT list_contains(required || optional, n)])
           AS unexpected_columns,
       len(missing_required) > 0 AS blocks_run
FROM headers
WHERE header IS NOT NULL AND len(missing_required || missing_optional || unexpected_columns) > 0
