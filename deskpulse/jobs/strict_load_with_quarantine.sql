WITH judged AS (
    SELECT delivery_id, run_date, verdict = 'ready' AS accepted
    FROM delivery_runs JOIN delivery_readiness USING (delivery_id)
),
placed AS (
    SELECT *, row_id = min(row_id) OVER (PARTITION BY accepted, nullif(case_id, ''), nullif(created_at, '')) AS is_first
    FROM cases_raw FULL JOIN judged USING (delivery_id)
)
SELECT run_date, count(DISTINCT delivery_id) FILTER (run_date IS NOT NULL) AS delivery_count,
       count(DISTINCT delivery_id) FILTER (NOT accepted) AS refused_deliveries, count(row_id) AS raw_rows,
       count(row_id) FILTER (accepted IS NOT TRUE) AS quarantined_rows,
       count(row_id) FILTER (accepted AND NOT is_first) AS repeat_rows,
       count(row_id) FILTER (accepted AND is_first) AS loaded_rows
FROM placed GROUP BY run_date
