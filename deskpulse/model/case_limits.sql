-- Per case: how many rules apply, their highest stated values, and the highest limits with the defaults filled in.
SELECT row_id, count(first_day) AS matching_rules,
       max(warn) AS warn_threshold_pct, max(bad) AS bad_threshold_pct,
       max(coalesce(warn, 8)) AS warn_limit, max(coalesce(bad, 12)) AS bad_limit
FROM all_cases c
LEFT JOIN threshold_rules r
    ON r.site_code = c.site_code AND r.priority = c.priority AND report_date BETWEEN first_day AND last_day
GROUP BY row_id
