-- Mean first response per day, site and channel segment, against its level over the last seven observed days.
WITH days AS (
    SELECT DATE(created_ts) AS report_date, site_code, channel_segment,
           round(avg(CAST(first_response_seconds AS DECIMAL(28, 9))), 2) AS today
    FROM case_enriched
    WHERE created_ts IS NOT NULL
    GROUP BY ALL
    HAVING today IS NOT NULL
),
series AS (
    SELECT *, round(avg(today) OVER last_seven, 2) AS level, lag(today) OVER in_order AS before
    FROM days
    WINDOW in_order AS (PARTITION BY site_code, channel_segment ORDER BY report_date),
           last_seven AS (PARTITION BY site_code, channel_segment ORDER BY report_date ROWS 6 PRECEDING)
)
SELECT * EXCEPT (today, level, before),
       DOUBLE(today) AS avg_frt_sec,
       DOUBLE(level) AS frt_7d_ma,
       DOUBLE(today - before) AS frt_day_delta_sec,
       IF(today > 1.2 * level, 'alert', IF(today > 1.1 * level, 'watch', 'normal')) AS frt_signal
FROM series
