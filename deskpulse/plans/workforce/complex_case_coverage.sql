SELECT week_start, site_code, tenure_segment, count(*) AS complex_cases,
       100 * count(*) / sum(count(*)) OVER (PARTITION BY week_start, site_code) AS share_pct,
       100 * avg(is_breached::INT) AS sla_breach_pct, avg(capped_handle) AS avg_handle_sec
FROM dated_cases
WHERE case_complexity = 'complex'
GROUP BY week_start, site_code, tenure_segment
