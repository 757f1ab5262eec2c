-- The first row of each case id and creation text, with its capped handle time and its agent's attributes.
WITH firsts AS (
    SELECT * FROM case_rows
    WHERE row_id IN (SELECT min(row_id) FROM case_rows GROUP BY case_id, created_at)
),
cap AS (
    SELECT list_sort(list(read_handle_seconds))[99 * (count(*) - 1) // 100 + 1] AS seconds
    FROM firsts WHERE read_handle_seconds IS NOT NULL
)
SELECT firsts.*,
       CASE WHEN read_handle_seconds > cap_seconds THEN cap_seconds ELSE read_handle_seconds END AS capped_handle,
       entry.agent_id IS NOT NULL AS is_listed,
       coalesce(entry.team, 'unknown') AS team,
       coalesce(entry.manager, 'unknown') AS manager,
       coalesce(entry.tenure_months, 0) AS tenure_months,
       coalesce(entry.tenure_segment, 'new_hire') AS tenure_segment
FROM (SELECT *, (SELECT seconds FROM cap) AS cap_seconds FROM firsts) firsts
LEFT JOIN roster_entries entry ON entry.agent_id = firsts.agent AND entry.export_date IS NULL
