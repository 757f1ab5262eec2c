-- The share of breached cases per day, site and priority segment, banded by the highest limits in force.
-- A threshold row that leaves a value out stands for the default, which warn_limit and bad_limit account for.
WITH priorities AS (
    SELECT DATE(created_ts) AS report_date, site_code, priority, priority_segment,
           count(*) AS cases, count_if(sla_breached = 1) AS breaches
    FROM case_enriched
    WHERE created_ts IS NOT NULL
    GROUP BY ALL
),
segments AS (
    SELECT report_date, p.site_code, priority_segment,
           sum(cases) AS total_cases,
           DOUBLE(round(100BD * sum(breaches) / sum(cases), 2)) AS sla_breach_pct,
           max(nvl(warn_limit, 8)) AS yellow_from,
           max(nvl(bad_limit, 12)) AS red_from
    FROM priorities p
    LEFT JOIN dim_site_sla_thresholds t ON t.site_code = p.site_code AND t.priority = p.priority
        AND report_date BETWEEN effective_start_dt AND effective_end_dt
    GROUP BY ALL
)
SELECT * EXCEPT (yellow_from, red_from),
       IF(sla_breach_pct >= red_from, 'red', IF(sla_breach_pct >= yellow_from, 'yellow', 'green')) AS sla_status
FROM segments
