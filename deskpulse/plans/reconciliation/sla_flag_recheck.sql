WITH judged AS (
    SELECT *, resolved_ts >= created_ts AND read_sla_target_seconds IS NOT NULL AS checkable,
           date_diff('second', created_ts, coalesce(resolved_ts, as_of)) > read_sla_target_seconds AS overdue
    FROM dated_cases
)
SELECT site_code, priority_segment, count(*) AS total_cases, count(*) FILTER (checkable) AS checked_cases,
       count(*) FILTER (checkable AND overdue AND is_breached) AS confirmed_breaches,
       count(*) FILTER (checkable AND overdue AND NOT is_breached) AS missed_breaches,
       count(*) FILTER (checkable AND NOT overdue AND is_breached) AS false_breaches,
       count(*) FILTER (is_open AND overdue AND NOT is_breached) AS open_overdue_unflagged
FROM judged GROUP BY ALL
