WITH fractions AS (
    SELECT report_date AS created_date, site_code, count(*) AS total_cases,
           coalesce(sum(read_sla_breached), 0) AS flags, count(*) FILTER (is_open) AS open_cases,
           [100 * count(*) FILTER (priority = 'P1'), total_cases] AS p1_case_mix_pct,
           [100 * flags, total_cases] AS sla_breach_pct,
           [100 * open_cases, total_cases] AS open_case_pct,
           [sum(capped_handle), count(capped_handle)] AS avg_handle_seconds,
           [sum(read_first_response_seconds), count(read_first_response_seconds)] AS avg_first_response_seconds
    FROM dated_cases GROUP BY report_date, site_code
),
-- Each [numerator, denominator] to two decimals in integer arithmetic, an exact half going to the even side.
rounded AS (
    SELECT created_date, site_code, total_cases, flags, open_cases,
           [((sign(f[1]) * ((200 * abs(f[1]) + f[2]) // (2 * f[2]) - (200 * abs(f[1]) % (4 * f[2]) = f[2])::INT))
             || 'e-2')::DOUBLE FOR f IN [COLUMNS('^.*_pct$|^avg_.*')]][1] AS '\0'
    FROM fractions
)
SELECT created_date, site_code, total_cases, p1_case_mix_pct, sla_breach_pct,
       CASE WHEN 100 * flags >= 12 * total_cases THEN 'red'
            WHEN 100 * flags >= 8 * total_cases THEN 'yellow' ELSE 'green' END AS sla_status,
       avg_handle_seconds, avg_first_response_seconds, open_cases, open_case_pct,
       CASE WHEN 100 * open_cases >= 18 * total_cases THEN 'red'
            WHEN 100 * open_cases >= 10 * total_cases THEN 'yellow' ELSE 'green' END AS backlog_status
FROM rounded
