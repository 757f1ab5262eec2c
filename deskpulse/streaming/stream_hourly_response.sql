SELECT date_trunc('hour', created_ts) AS hour_start, site_code, count(*) AS total_cases,
       count(read_first_response_seconds) AS measured_cases, avg(read_first_response_seconds) AS avg_frt_sec,
       max(read_first_response_seconds) AS max_frt_sec
FROM dated_cases
WHERE channel_segment = 'realtime' AND NOT regexp_full_match(created_at, '[\d-]+')
GROUP BY ALL
