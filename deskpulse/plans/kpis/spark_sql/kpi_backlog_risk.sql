-- The share of open cases per day, site, channel segment and priority segment, with its band.
WITH queues AS (
    SELECT DATE(created_ts) AS report_date, site_code, channel_segment, priority_segment,
           count(*) AS total_cases, sum(is_open_case) AS open_cases
    FROM case_enriched
    WHERE created_ts IS NOT NULL
    GROUP BY ALL
)
SELECT *,
       DOUBLE(round(100BD * open_cases / total_cases, 2)) AS open_case_pct,
       IF(open_case_pct >= 18, 'red', IF(open_case_pct >= 10, 'yellow', 'green')) AS backlog_status
FROM queues
