WITH formatted AS (
    SELECT created_date, site_code, total_cases, sla_status, open_cases, backlog_status,
           coalesce(printf('%.2f', COLUMNS('_pct$|^avg_')), ''),
           IF(regexp_matches(site_code, '[,"\r\n]'), '"' || replace(site_code, '"', '""') || '"', site_code) AS site
    FROM site_day_snapshot
)
SELECT 1 AS line_no,
       'created_date,site_code,total_cases,p1_case_mix_pct,sla_breach_pct,sla_status,avg_handle_seconds,'
           || 'avg_first_response_seconds,open_cases,open_case_pct,backlog_status' AS line
UNION ALL
SELECT 1 + row_number() OVER (ORDER BY created_date, site_code NULLS FIRST),
       concat_ws(',', created_date, coalesce(site, ''), total_cases, p1_case_mix_pct, sla_breach_pct, sla_status,
                 avg_handle_seconds, avg_first_response_seconds, open_cases, open_case_pct, backlog_status)
FROM formatted
