-- Exported rows and corrections, with blanks as null and with times and numbers read.
WITH texts AS (
    SELECT row_id, delivery_id, update_id, pulled_at,
           nullif(COLUMNS(* EXCLUDE (row_id, delivery_id, update_id, pulled_at)), '')
    FROM (SELECT * FROM cases_raw UNION ALL BY NAME SELECT * FROM case_updates)
),
readings AS (
    SELECT *,
           CASE WHEN regexp_full_match(
                         COLUMNS('(created|resolved)_at'),
                         '\d{4}-\d\d?-\d\d?([[:space:]]+([01]?\d|2[0-3]):[0-5]?\d:[0-5]?\d)?'
                         || '|(\d\d?/\d\d?/|\d\d?-\d\d?-)\d{4}[[:space:]]+([01]?\d|2[0-3]):[0-5]?\d')
                     AND NOT contains(COLUMNS('(created|resolved)_at'), '0000')
                THEN try_strptime(
                         COLUMNS('(created|resolved)_at'),
                         ['%Y-%m-%d %H:%M:%S', '%m/%d/%Y %H:%M', '%d-%m-%Y %H:%M', '%Y-%m-%d'])
           END AS '\1_ts',
           CASE WHEN regexp_full_match(COLUMNS('(.*_seconds|sla_breached)'), '[[:space:]]*[+-]?\d+(\.\d*)?[[:space:]]*')
                THEN try_cast(regexp_extract(COLUMNS('(.*_seconds|sla_breached)'), '[+-]?\d+') AS BIGINT)
                WHEN regexp_full_match(
                         COLUMNS('(.*_seconds|sla_breached)'),
                         '[[:space:]]*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?[[:space:]]*')
                THEN try_cast(trunc(try_cast(COLUMNS('(.*_seconds|sla_breached)') AS DOUBLE)) AS BIGINT)
           END AS 'read_\1'
    FROM texts
)
SELECT *,
       created_ts::DATE AS report_date,
       date_trunc('week', created_ts)::DATE AS week_start,
       resolved_ts IS NULL AS is_open,
       coalesce(read_sla_breached = 1, false) AS is_breached,
       coalesce(agent_id, 'A999') AS agent,
       coalesce(issue_type, 'unknown') AS issue,
       CASE priority WHEN 'P1' THEN 'critical' WHEN 'P2' THEN 'high' ELSE 'standard' END AS priority_segment,
       CASE WHEN channel IN ('chat', 'phone') THEN 'realtime'
            WHEN channel = 'email' THEN 'async' ELSE 'scheduled' END AS channel_segment,
       CASE WHEN priority = 'P1' OR issue_type IN ('payment', 'account') THEN 'complex'
            WHEN issue_type IN ('refund', 'delivery_delay') THEN 'medium' ELSE 'simple' END AS case_complexity,
       TIMESTAMP '2025-03-31 03:30:00' AS as_of
FROM readings
