WITH contacts AS (
    SELECT site_code, is_open, date_diff('second', created_ts, min(created_ts) OVER following_week) AS wait
    FROM dated_cases WHERE customer_id IS NOT NULL
    WINDOW following_week AS (PARTITION BY customer_id, issue ORDER BY created_ts
                              RANGE BETWEEN INTERVAL 1 SECOND FOLLOWING AND INTERVAL 168 HOURS FOLLOWING)
)
SELECT site_code, is_open::INT AS is_open_case, count(*) AS total_cases, count(wait) AS followed_up_cases,
       100 * count(wait) / count(*) AS repeat_pct, avg(wait) / 3600 AS avg_hours_to_repeat
FROM contacts GROUP BY ALL
