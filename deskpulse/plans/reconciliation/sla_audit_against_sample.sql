WITH sites AS (
    SELECT site_code, count(*) AS total_cases, 100 * count(*) FILTER (is_breached) / count(*) AS reported_pct,
           count(r.sla_breached) AS n, avg(r.sla_breached) AS p, 1.96::DOUBLE AS z
    FROM dated_cases c LEFT JOIN standing_reviews r ON r.case_id = c.case_id AND r.sla_breached IN (0, 1)
    GROUP BY site_code HAVING n > 0
),
intervals AS (
    SELECT *, (p + z * z / (2 * n)) / (1 + z * z / n) AS centre,
           z * sqrt(p * (1 - p) / n + z * z / (4 * n * n)) / (1 + z * z / n) AS margin
    FROM sites
)
SELECT site_code, total_cases, reported_pct, n AS audited_cases, 100 * p AS audited_pct,
       IF(p = 0, 0, 100 * (centre - margin)) AS audit_low_pct,
       IF(p = 1, 100, 100 * (centre + margin)) AS audit_high_pct,
       CASE WHEN reported_pct < audit_low_pct THEN 'under_reported'
            WHEN reported_pct > audit_high_pct THEN 'over_reported' ELSE 'consistent' END AS verdict
FROM intervals
