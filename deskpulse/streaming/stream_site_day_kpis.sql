SELECT report_date AS created_date, site_code, count(*) AS total_cases, count(*) FILTER (priority = 'P1') AS p1_cases,
       count(*) FILTER (is_breached) AS breached_cases, count(*) FILTER (is_open) AS open_cases,
       avg(read_first_response_seconds) AS avg_first_response_seconds,
       CASE WHEN 100 * breached_cases >= 12 * total_cases THEN 'red'
            WHEN 100 * breached_cases >= 8 * total_cases THEN 'yellow' ELSE 'green' END AS sla_status,
       CASE WHEN 100 * open_cases >= 18 * total_cases THEN 'red'
            WHEN 100 * open_cases >= 10 * total_cases THEN 'yellow' ELSE 'green' END AS backlog_status
FROM dated_cases
GROUP BY report_date, site_code
