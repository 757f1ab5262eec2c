WITH days AS (
    SELECT site_code, priority, report_date, 100 * count(*) FILTER (is_breached) / count(*) AS rate
    FROM dated_cases WHERE site_code IS NOT NULL AND priority IN ('P1', 'P2', 'P3') GROUP BY ALL
),
in_force AS (
    SELECT site_code, priority, max(coalesce(warn, 8)) AS warn, max(coalesce(bad, 12)) AS bad
    FROM threshold_rules WHERE DATE '2025-03-31' BETWEEN first_day AND last_day GROUP BY ALL
)
SELECT site_code, priority, count(*) AS observed_days,
       list_sort(list(rate))[75 * (count(*) - 1) // 100 + 1] AS proposed_warn_pct,
       list_sort(list(rate))[90 * (count(*) - 1) // 100 + 1] AS proposed_bad_pct,
       coalesce(warn, 8) AS current_warn_pct, coalesce(bad, 12) AS current_bad_pct,
       count(*) FILTER (rate >= coalesce(bad, 12)) AS days_red_now
FROM days LEFT JOIN in_force USING (site_code, priority)
GROUP BY ALL
HAVING count(*) >= 14
