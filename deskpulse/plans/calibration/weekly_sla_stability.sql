WITH weeks AS (
    SELECT week_start, site_code, sum(cases)::BIGINT AS total_cases, 100 * sum(breaches) / sum(cases) AS pct,
           count(*) AS observed_days, count(*) FILTER (rate >= 12) AS red_days,
           stddev_samp(rate) AS daily_stddev_points, first(report_date ORDER BY rate DESC, report_date) AS worst_date
    FROM site_day_rates GROUP BY ALL
)
SELECT w.week_start, w.site_code, w.total_cases, w.pct AS sla_breach_pct, w.pct - p.pct AS change_points,
       w.observed_days, w.red_days, w.daily_stddev_points, w.worst_date
FROM weeks w LEFT JOIN weeks p ON p.week_start = w.week_start - 7 AND p.site_code IS NOT DISTINCT FROM w.site_code
