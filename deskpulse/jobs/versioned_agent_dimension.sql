WITH starts AS (
    SELECT * FROM roster_entries WHERE export_date IS NOT NULL
    QUALIFY [team, shift, manager]
        IS DISTINCT FROM lag([team, shift, manager]) OVER (PARTITION BY agent_id ORDER BY export_date)
)
SELECT agent_id, (row_number() OVER career)::INT AS version_no, team, shift, manager, export_date AS valid_from,
       lead(export_date) OVER career - 1 AS valid_to, lead(export_date) OVER career IS NULL AS is_current
FROM starts
WINDOW career AS (PARTITION BY agent_id ORDER BY export_date)
