SELECT week_start, red_limit_pct, count(*) AS site_days, count(*) FILTER (rate >= red_limit_pct) AS red_site_days,
       count(DISTINCT [site_code]) FILTER (rate >= red_limit_pct) AS red_sites,
       100 * red_site_days / site_days AS red_pct,
       sum(IF(rate >= red_limit_pct, breaches, 0))::BIGINT AS breaches_covered
FROM (SELECT *, unnest([8, 12, 20]) AS red_limit_pct FROM site_day_rates)
GROUP BY week_start, red_limit_pct
