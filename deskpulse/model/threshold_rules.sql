-- The threshold rows that name a site and a priority, with open ends closed and NaN as null.
SELECT site_code, priority,
       effective_start_dt AS first_day,
       coalesce(effective_end_dt, DATE '2999-12-31') AS last_day,
       IF(isnan(warn_threshold_pct), NULL, warn_threshold_pct) AS warn,
       IF(isnan(bad_threshold_pct), NULL, bad_threshold_pct) AS bad
FROM sla_thresholds
WHERE site_code <> '' AND priority <> ''
