SELECT report_date, site_code, count(*) AS total_cases,
       count(*) FILTER (agent = 'A999') AS unassigned_cases,
       count(*) FILTER (agent <> 'A999' AND NOT is_listed) AS unmapped_cases,
       count(*) FILTER (is_listed AND team = 'unknown') AS teamless_cases,
       100 * count(*) FILTER (team = 'unknown') / count(*) AS unknown_pct
FROM dated_cases GROUP BY ALL
