WITH spells AS (
    SELECT site_code, work_date + to_minutes(start_minute) AS begins, begins + to_minutes(scheduled_minutes) AS ends
    FROM scheduled_shifts WHERE start_minute BETWEEN 0 AND 1439
),
events AS (
    SELECT site_code, unnest(range(begins, ends, INTERVAL 1 MINUTE)) AS moment, true AS is_staffed FROM spells
    UNION ALL BY NAME
    SELECT site_code, created_ts AS moment, capped_handle,
           EXISTS (SELECT 1 FROM spells s
                   WHERE s.site_code = c.site_code AND begins <= created_ts AND created_ts < ends) AS is_attended
    FROM dated_cases c WHERE contains(created_at, ':')
)
SELECT date_trunc('hour', moment) AS hour_start, site_code,
       count(is_staffed) AS staffed_minutes,
       count(is_attended) AS total_cases,
       count(*) FILTER (NOT is_attended) AS unattended_cases,
       least(greatest(coalesce(sum(capped_handle), 0), -9223372036854775808), 9223372036854775807)::BIGINT
           AS work_seconds,
       100 * coalesce(sum(capped_handle), 0) / nullif(60 * staffed_minutes, 0) AS load_pct
FROM events
GROUP BY hour_start, site_code
