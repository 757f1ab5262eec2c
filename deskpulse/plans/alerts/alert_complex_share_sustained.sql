SELECT t.* EXCLUDE (share), t.share / 100 AS complex_pct, y.share / 100 AS previous_complex_pct
FROM complex_shares t
JOIN complex_shares y ON y.report_date = t.report_date - 1 AND y.site_code IS NOT DISTINCT FROM t.site_code
WHERE t.share > 3500 AND y.share > 3500
