WITH raw AS (
    SELECT count(*) AS raw_case_rows,
           count(*) FILTER (coalesce(resolved_at, '') = '') AS raw_case_missing_resolved,
           count(*) FILTER (coalesce(agent_id, '') = '') AS raw_case_missing_agent,
           count(*) - count(DISTINCT (coalesce(case_id, ''), coalesce(created_at, ''))) AS raw_case_duplicates
    FROM cases_raw
),
cleaned AS (
    SELECT count(*) AS clean_case_rows,
           count(*) FILTER (resolution_seconds IS NULL) AS clean_missing_resolution_seconds,
           count(*) FILTER (invalid_duration_flag = 1) AS clean_invalid_duration_flag,
           count(*) FILTER (is_open_case = 1) AS open_case_count
    FROM clean_cases
),
lags AS (
    SELECT round_even(epoch(TIMESTAMP '2025-03-31 03:30:00' - COLUMNS(*)) / 36, 0) / 100
    FROM (SELECT max(cases_modified_at) AS case_file_lag_hours, max(roster_modified_at) AS agent_file_lag_hours
          FROM deliveries)
)
SELECT * FROM raw POSITIONAL JOIN cleaned POSITIONAL JOIN lags
