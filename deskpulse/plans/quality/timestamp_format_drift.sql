WITH times AS (
    SELECT delivery_id, 'created_at' AS column_name, created_at AS text, created_ts AS moment FROM case_rows
    UNION ALL
    SELECT delivery_id, 'resolved_at', resolved_at, resolved_ts FROM case_rows
)
SELECT feed, run_date, column_name, count(*) AS total_rows,
       count(moment) FILTER (text LIKE '%:%:%') AS iso_rows,
       count(moment) FILTER (text LIKE '%/%') AS slash_rows,
       count(moment) FILTER (text LIKE '%-%:%' AND text NOT LIKE '%:%:%') AS dayfirst_rows,
       count(moment) FILTER (text NOT LIKE '%:%') AS date_only_rows,
       count(*) - count(text) AS blank_rows, count(text) - count(moment) AS unreadable_rows,
       50 * unreadable_rows > total_rows AS is_drifting
FROM times LEFT JOIN delivery_runs USING (delivery_id)
WHERE delivery_id IS NOT NULL
GROUP BY feed, run_date, column_name
