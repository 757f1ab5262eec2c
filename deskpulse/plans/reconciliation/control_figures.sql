-- Per day and site: each feed's last statement, summed over the feeds.
SELECT report_date, nullif(site_code, '') AS site_code, sum(created_cases)::BIGINT AS control_cases,
       sum(breached_cases)::BIGINT AS control_breached, sum(opening_queue)::BIGINT AS opening_queue
FROM control_totals
WHERE total_id IN (SELECT max(total_id) FROM control_totals GROUP BY feed, nullif(site_code, ''), report_date)
GROUP BY ALL
