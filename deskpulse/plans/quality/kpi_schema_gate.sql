WITH pulls AS (
    SELECT c.*,
           coalesce(list_has_all(cases_header, ['case_id', 'customer_id', 'site_code', 'channel', 'priority',
                                                'created_at', 'handle_seconds', 'sla_breached']), false) AS is_sound
    FROM case_rows c LEFT JOIN deliveries USING (delivery_id)
    WHERE row_id IS NOT NULL AND report_date IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY case_id, created_at ORDER BY is_sound DESC, row_id) = 1
),
gated AS (
    SELECT report_date, site_code, count(*) FILTER (is_sound) AS trusted_cases,
           count(*) FILTER (NOT is_sound) AS held_cases,
           100 * count(*) FILTER (is_sound AND is_breached) / nullif(trusted_cases, 0) AS sla_breach_pct
    FROM pulls GROUP BY report_date, site_code
),
ungated AS (
    SELECT report_date, site_code, 100 * count(*) FILTER (is_breached) / count(*) AS pct FROM dated_cases GROUP BY ALL
)
SELECT g.*,
       CASE WHEN held_cases > 0 THEN 'withheld' WHEN sla_breach_pct >= 12 THEN 'red'
            WHEN sla_breach_pct >= 8 THEN 'yellow' ELSE 'green' END AS sla_status,
       CASE WHEN pct >= 12 THEN 'red' WHEN pct >= 8 THEN 'yellow' WHEN pct < 8 THEN 'green' END AS ungated_status,
       coalesce(pct < 8 AND sla_breach_pct >= 8, false) AS false_green
FROM gated g LEFT JOIN ungated u ON u.report_date = g.report_date AND u.site_code IS NOT DISTINCT FROM g.site_code
