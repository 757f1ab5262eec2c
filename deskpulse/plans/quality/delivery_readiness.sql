WITH counted AS (SELECT delivery_id, count(*) AS n FROM cases_raw GROUP BY ALL),
verdicts AS (
    SELECT delivery_id,
           round_even(epoch(run_at - cases_modified_at) / 36, 0) / 100 AS case_file_lag_hours,
           round_even(epoch(run_at - roster_modified_at) / 36, 0) / 100 AS agent_file_lag_hours,
           coalesce(n, 0) AS case_rows, expected_case_rows,
           CASE WHEN cases_modified_at IS NULL OR roster_modified_at IS NULL THEN 'missing_input'
                WHEN cases_header IS NULL OR roster_header IS NULL
                     OR delivery_id IN (SELECT delivery_id FROM schema_drift_report WHERE blocks_run)
                THEN 'schema_drift'
                WHEN case_file_lag_hours > 30 OR agent_file_lag_hours > 30 THEN 'delayed'
                WHEN has_manifest AND NOT manifest_is_object THEN 'bad_manifest'
                WHEN case_rows = 0 OR NOT EXISTS (SELECT * FROM agents_raw) THEN 'empty'
                WHEN 10 * case_rows < 9 * expected_case_rows::HUGEINT THEN 'partial'
                WHEN NOT has_manifest AND case_rows < 1500 THEN 'low_volume'
                ELSE 'ready' END AS verdict
    FROM delivery_runs LEFT JOIN counted USING (delivery_id)
)
SELECT *, verdict IN ('partial', 'low_volume', 'ready') AS may_run FROM verdicts
