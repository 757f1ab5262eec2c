SELECT delivery_id, feed, run_at, count(row_id) AS case_rows, expected_case_rows,
       CASE WHEN feed IS NULL THEN 'unlogged' WHEN case_rows = 0 THEN 'empty'
            WHEN expected_case_rows IS NULL THEN 'unchecked'
            WHEN 10 * case_rows < 9 * expected_case_rows::HUGEINT THEN 'partial' ELSE 'complete' END AS arrival_state
FROM delivery_runs FULL JOIN cases_raw USING (delivery_id)
GROUP BY delivery_id, feed, run_at, expected_case_rows
