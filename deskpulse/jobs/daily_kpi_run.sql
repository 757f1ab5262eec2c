SELECT *,
       bool_and(sla_breach_pct BETWEEN 0 AND 100 AND open_case_pct BETWEEN 0 AND 100) OVER ()
           AND NOT EXISTS (SELECT * FROM all_cases WHERE read_handle_seconds < 0) AS publish_allowed
FROM site_day_snapshot
