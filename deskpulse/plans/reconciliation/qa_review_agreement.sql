SELECT date_trunc('week', reviewed_on)::DATE AS week_start, case_complexity AS recorded_complexity,
       CASE WHEN r.priority = 'P1' OR r.issue_type IN ('payment', 'account') THEN 'complex'
            WHEN r.issue_type IN ('refund', 'delivery_delay') THEN 'medium' ELSE 'simple' END AS reviewed_complexity,
       count(*) AS review_count, count(*) FILTER (c.issue <> r.issue_type) AS issue_mismatches,
       count(*) FILTER (c.priority IS DISTINCT FROM r.priority) AS priority_mismatches
FROM standing_reviews r JOIN case_rows c USING (case_id)
WHERE row_id IN (SELECT min(row_id) FROM cases_raw GROUP BY case_id) AND r.issue_type <> '' AND r.priority <> ''
GROUP BY ALL
