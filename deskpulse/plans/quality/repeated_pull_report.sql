WITH groups AS (
    SELECT min(row_id) AS kept_row_id, nullif(case_id, '') AS case_id, nullif(created_at, '') AS created_at,
           count(*) AS copies, count(DISTINCT delivery_id) AS delivery_count,
           count(DISTINCT coalesce(COLUMNS(* EXCLUDE (row_id, delivery_id, case_id, created_at)), ''))
    FROM cases_raw GROUP BY 2, 3 HAVING count(*) > 1
)
SELECT kept_row_id, case_id, created_at, copies, delivery_count,
       coalesce(list(name ORDER BY name) FILTER (variants > 1), []) AS differing_columns
FROM (UNPIVOT groups ON COLUMNS(* EXCLUDE (kept_row_id, case_id, created_at, copies, delivery_count))
      INTO NAME name VALUE variants)
GROUP BY ALL
