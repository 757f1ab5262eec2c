WITH breaches AS (
    SELECT report_date, site_code, coalesce(sum(read_sla_breached), 0) AS flags, count(*) FILTER (is_breached) AS ones
    FROM dated_cases GROUP BY ALL
),
worst AS (
    SELECT report_date, site_code, arg_max(sla_status, list_position(['green', 'yellow', 'red'], sla_status)) AS status
    FROM kpi_sla_breach GROUP BY ALL
)
SELECT b.report_date, b.site_code, try_cast(flags AS BIGINT) AS snapshot_breaches, ones AS kpi_breaches,
       sla_status AS snapshot_status, status AS worst_segment_status,
       sla_status = 'green' AND status = 'red' AS hides_red
FROM breaches b
JOIN worst w ON w.report_date = b.report_date AND w.site_code IS NOT DISTINCT FROM b.site_code
JOIN site_day_snapshot s ON s.created_date = b.report_date AND s.site_code IS NOT DISTINCT FROM b.site_code
WHERE flags <> ones OR sla_status <> status
