WITH figures AS (
    SELECT (SELECT count(*) FROM all_cases WHERE capped_handle < 0) AS negative,
           (SELECT count(*) FROM site_day_snapshot
            WHERE sla_breach_pct NOT BETWEEN 0 AND 100 OR open_case_pct NOT BETWEEN 0 AND 100) AS out_of_range,
           (SELECT count(*) FROM cases_raw) AS raw_rows,
           (SELECT count(*) FROM all_cases) AS clean_rows,
           (SELECT 100 * count(*) FILTER (created_ts IS NULL) / greatest(count(*), 1) FROM all_cases) AS undated_pct,
           sum(expected_case_rows) AS expected,
           count(*) FILTER (has_manifest) AS manifests
    FROM delivery_runs
),
outcomes (seq, check_name, status, observed, detail) AS (
    SELECT 1, 'negative_handle', IF(negative > 0, 'FAIL', 'PASS'), negative,
           negative || ' cases have a negative handle time' FROM figures
    UNION ALL
    SELECT 2, 'percent_range', IF(out_of_range > 0, 'FAIL', 'PASS'), out_of_range,
           out_of_range || ' site-days are outside 0-100%' FROM figures
    UNION ALL
    SELECT 3, 'row_count', IF(raw_rows < clean_rows, 'FAIL', 'PASS'), raw_rows - clean_rows,
           format('cleaning removed {} rows', raw_rows - clean_rows) FROM figures
    UNION ALL
    SELECT 4, 'created_parse_rate', IF(undated_pct > 2, 'WARN', 'PASS'), undated_pct,
           format('{:.2f}% of the cases are undated', undated_pct) FROM figures
    UNION ALL
    SELECT 5, 'partial_arrival', IF(10 * raw_rows < 9 * expected OR manifests = 0 AND raw_rows < 1500, 'WARN', 'PASS'),
           raw_rows,
           CASE WHEN 10 * raw_rows < 9 * expected THEN raw_rows || ' of about ' || expected || ' rows arrived'
                WHEN manifests = 0 AND raw_rows < 1500
                THEN format('only {} rows arrived, with no manifest to confirm that', raw_rows)
                ELSE raw_rows || ' rows arrived' END FROM figures
)
SELECT seq, check_name, status, observed, status || ': ' || detail AS message,
       bool_and(status <> 'FAIL') OVER () AS publish_allowed
FROM outcomes
