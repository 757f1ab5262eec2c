-- The first-response trend with the number of cases behind each day, computed in whole hundredths of a second.
WITH days AS (
    SELECT report_date, site_code, channel_segment, count(*) AS measured_cases,
           sum(read_first_response_seconds) AS seconds,
           sign(seconds) * ((200 * abs(seconds) + measured_cases) // (2 * measured_cases)) AS today
    FROM dated_cases WHERE read_first_response_seconds IS NOT NULL
    GROUP BY report_date, site_code, channel_segment
),
trails AS (
    SELECT *, list(today) OVER (PARTITION BY site_code, channel_segment ORDER BY report_date ROWS 6 PRECEDING) AS trail
    FROM days
),
levels AS (
    SELECT *, sign(list_sum(trail)) * ((2 * abs(list_sum(trail)) + len(trail)) // (2 * len(trail))) AS level FROM trails
)
SELECT report_date, site_code, channel_segment, measured_cases,
       today / 100 AS avg_frt_sec, level / 100 AS frt_7d_ma, (today - trail[-2]) / 100 AS frt_day_delta_sec,
       IF(10 * today > 12 * level, 'alert', IF(10 * today > 11 * level, 'watch', 'normal')) AS frt_signal
FROM levels
