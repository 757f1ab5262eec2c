-- The rows of the current roster, which has no export date, and of the weekly exports, with their defaults.
WITH readings AS (
    SELECT row_id, export_date, agent_id,
           coalesce(nullif(COLUMNS('team|shift|manager'), ''), 'unknown'),
           coalesce(
               CASE WHEN regexp_full_match(tenure_months, '[[:space:]]*[+-]?\d+(\.\d*)?[[:space:]]*')
                    THEN try_cast(regexp_extract(tenure_months, '[+-]?\d+') AS BIGINT)
                    WHEN regexp_full_match(
                             tenure_months, '[[:space:]]*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?[[:space:]]*')
                    THEN try_cast(trunc(try_cast(tenure_months AS DOUBLE)) AS BIGINT)
               END, 0) AS tenure_months
    FROM (SELECT * FROM agents_raw UNION ALL BY NAME SELECT * FROM roster_history)
    WHERE agent_id NOT IN ('', 'A999')
)
SELECT *, IF(tenure_months < 6, 'new_hire', IF(tenure_months < 18, 'mid_tenure', 'senior')) AS tenure_segment
FROM readings
