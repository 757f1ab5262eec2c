WITH unresolved AS (
    SELECT * FROM current_versions WHERE is_open AND created_ts <= as_of
),
seniors AS (
    SELECT site_code, s.agent_id, (SELECT count(*) FROM unresolved WHERE agent = s.agent_id) AS carried
    FROM scheduled_shifts s JOIN roster_entries r ON r.agent_id = s.agent_id AND export_date IS NULL
    WHERE work_date = DATE '2025-03-31' AND tenure_months >= 18
),
waiting AS (
    SELECT case_id, site_code,
           row_number() OVER (PARTITION BY site_code ORDER BY priority_segment <> 'critical', created_ts, case_id)
               AS route_no,
           agent AS from_agent_id
    FROM unresolved c ANTI JOIN seniors s ON s.site_code = c.site_code AND s.agent_id = c.agent
    WHERE case_complexity = 'complex'
),
offers AS (
    SELECT site_code, agent_id AS to_agent_id, carried + route_no AS load_after
    FROM seniors JOIN waiting USING (site_code)
),
turns AS (
    SELECT *, row_number() OVER (PARTITION BY site_code ORDER BY load_after, to_agent_id) AS route_no FROM offers
)
SELECT waiting.*, to_agent_id, load_after FROM waiting LEFT JOIN turns USING (site_code, route_no)
