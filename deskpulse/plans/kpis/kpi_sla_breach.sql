SELECT * EXCLUDE (warn_limit, bad_limit),
       IF(sla_breach_pct >= bad_limit, 'red', IF(sla_breach_pct >= warn_limit, 'yellow', 'green')) AS sla_status
FROM sla_segments
