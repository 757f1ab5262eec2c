SELECT r.report_date, r.site_code, agent_id, team,
       lag(r.report_date) OVER career AS previous_date,
       lag(handled_rank_in_team_site) OVER career AS previous_rank, handled_rank_in_team_site AS current_rank,
       lag(share) OVER career / 100 AS previous_complex_pct, share / 100 AS complex_pct
FROM kpi_productivity_rank r
JOIN complex_shares s ON s.report_date = r.report_date AND s.site_code IS NOT DISTINCT FROM r.site_code
WHERE agent_id <> 'A999'
WINDOW career AS (PARTITION BY agent_id, r.site_code ORDER BY r.report_date)
QUALIFY current_rank - previous_rank >= 2 AND abs(share - lag(share) OVER career) <= 500
