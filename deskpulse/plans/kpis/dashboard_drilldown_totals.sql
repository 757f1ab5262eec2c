SELECT depth,
       IF(depth >= 1, week_start, NULL) AS week_start, IF(depth >= 2, site_code, NULL) AS site_code,
       IF(depth >= 3, channel_segment, NULL) AS channel_segment,
       IF(depth >= 4, priority_segment, NULL) AS priority_segment,
       count(*) AS total_cases, count(*) FILTER (is_breached) AS breached_cases,
       count(*) FILTER (is_open) AS open_cases,
       100 * avg(is_breached::INT) AS sla_breach_pct, 100 * avg(is_open::INT) AS open_case_pct,
       avg(read_first_response_seconds) AS avg_first_response_seconds
FROM (SELECT *, unnest([0, 1, 2, 3, 4]) AS depth FROM dated_cases)
GROUP BY ALL
