WITH feed_cases AS (
    SELECT * FROM case_rows LEFT JOIN delivery_runs USING (delivery_id)
    QUALIFY row_id = min(row_id) OVER (PARTITION BY feed, case_id, created_at)
),
site_days AS (
    SELECT feed, report_date, site_code, count(*) AS cases, count(*) FILTER (read_handle_seconds < 0) AS negative,
           round_even(10000 * coalesce(sum(read_sla_breached), 0) / count(*), 0) / 100 AS sla_breach_pct
    FROM feed_cases GROUP BY feed, report_date, site_code
)
SELECT feed, sum(cases)::BIGINT AS clean_case_rows, count(report_date) AS snapshot_rows,
       sum(negative) > 0 AS negative_handle,
       count(report_date) FILTER (sla_breach_pct NOT BETWEEN 0 AND 100) > 0 AS percent_out_of_range,
       50 * sum(IF(report_date IS NULL, cases, 0)) > clean_case_rows AS parse_warning,
       NOT negative_handle AND NOT percent_out_of_range AS publish_allowed,
       IF(publish_allowed, 'publish_outputs', 'skip_publish') AS action,
       IF(publish_allowed, snapshot_rows, 0) AS published_rows
FROM site_days GROUP BY feed
