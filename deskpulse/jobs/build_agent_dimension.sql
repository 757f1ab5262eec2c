WITH listings AS (
    SELECT agent_id, count(*) AS roster_rows, count(DISTINCT (team, shift, manager, tenure_months)) > 1 AS has_conflict
    FROM roster_rows WHERE export_date IS NULL GROUP BY agent_id
)
SELECT agent_id, team, shift, manager, tenure_months, tenure_segment, roster_rows, has_conflict
FROM roster_entries JOIN listings USING (agent_id) WHERE export_date IS NULL
UNION ALL
SELECT 'A999', 'unknown', 'unknown', 'unknown', 0, 'new_hire', count(*), false FROM agents_raw WHERE agent_id = 'A999'
