WITH days AS (
    SELECT site_code, report_date, count(*) AS cases, coalesce(sum(capped_handle), 0) / 3600 AS work_hours,
           count(DISTINCT nullif(agent, 'A999')) AS agents
    FROM dated_cases GROUP BY ALL
)
SELECT site_code, isodow(report_date)::INT AS day_of_week, isodow(report_date) >= 6 AS is_weekend,
       count(*) AS observed_days, avg(cases) AS avg_cases, stddev_samp(cases) AS stddev_cases, max(cases) AS max_cases,
       avg(work_hours) AS avg_work_hours, avg(agents) AS avg_agents
FROM days GROUP BY ALL
