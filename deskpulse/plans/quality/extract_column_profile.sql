WITH names AS (SELECT column_name FROM (DESCRIBE SELECT * EXCLUDE (row_id, delivery_id) FROM cases_raw)),
cells AS (
    SELECT column_name, text,
           CASE column_name WHEN 'created_at' THEN created_ts IS NULL WHEN 'resolved_at' THEN resolved_ts IS NULL
                WHEN 'first_response_seconds' THEN read_first_response_seconds IS NULL
                WHEN 'handle_seconds' THEN read_handle_seconds IS NULL
                WHEN 'sla_target_seconds' THEN read_sla_target_seconds IS NULL
                WHEN 'sla_breached' THEN read_sla_breached IS NULL END AS unreadable,
           count(*) OVER (PARTITION BY column_name, text) AS occurrences
    FROM (UNPIVOT cases_raw ON COLUMNS(* EXCLUDE (row_id, delivery_id)) INTO NAME column_name VALUE text)
    JOIN case_rows USING (row_id)
    WHERE text <> ''
)
SELECT column_name, (SELECT count(*) FROM cases_raw) AS total_rows,
       (SELECT count(*) FROM cases_raw) - count(text) AS blank_rows,
       IF(regexp_matches(column_name, '_(at|seconds|breached)$'), count(*) FILTER (unreadable), NULL)
           AS unreadable_rows,
       count(DISTINCT text) AS distinct_values, max(length(text))::INT AS max_length,
       first(text ORDER BY occurrences DESC, text) AS top_value, max(occurrences) AS top_value_rows
FROM names LEFT JOIN cells USING (column_name)
GROUP BY column_name
