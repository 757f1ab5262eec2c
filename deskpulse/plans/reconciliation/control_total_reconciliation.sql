SELECT coalesce(e.report_date, c.report_date) AS report_date, coalesce(e.site_code, c.site_code) AS site_code,
       coalesce(cases, 0) AS extract_cases, control_cases, extract_cases - control_cases AS case_diff,
       coalesce(breaches, 0) AS extract_breached, control_breached, extract_breached - control_breached AS breach_diff,
       CASE WHEN control_cases IS NULL THEN 'no_control' WHEN cases IS NULL AND control_cases <> 0 THEN 'no_extract'
            WHEN case_diff <> 0 OR breach_diff <> 0 THEN 'mismatch' ELSE 'match' END AS outcome
FROM site_day_rates e
FULL JOIN control_figures c ON c.report_date = e.report_date AND c.site_code IS NOT DISTINCT FROM e.site_code
