WITH histories AS (
    SELECT case_id, count(DISTINCT update_id) AS update_count, min(pulled_at) FILTER (NOT is_open) AS first_closed_pull
    FROM case_rows GROUP BY case_id
)
SELECT case_id, update_id AS last_update_id, pulled_at AS last_pulled_at, site_code, priority, agent AS agent_id,
       is_open::INT AS is_open_case, update_count, first_closed_pull,
       is_open AND first_closed_pull IS NOT NULL AS was_reopened
FROM current_versions JOIN histories USING (case_id)
WHERE update_count > 0
