-- Each site-day's cases by the skill they take, with their share of the site-day.
WITH classes AS (
    SELECT DATE(created_ts) AS report_date, site_code,
           CASE WHEN priority = 'P1' OR issue_type IN ('payment', 'account') THEN 'complex'
                WHEN issue_type IN ('refund', 'delivery_delay') THEN 'medium' ELSE 'simple' END AS case_complexity,
           count(*) AS case_count
    FROM case_enriched
    WHERE created_ts IS NOT NULL
    GROUP BY ALL
)
SELECT *, DOUBLE(round(100BD * case_count / sum(case_count) OVER site_day, 2)) AS pct_of_site_day
FROM classes
WINDOW site_day AS (PARTITION BY report_date, site_code)
