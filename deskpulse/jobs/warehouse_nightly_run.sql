WITH facts AS (
    SELECT c.*, coalesce(past.team, 'unknown') AS team
    FROM (SELECT * FROM current_versions WHERE created_ts IS NOT NULL) c
    ASOF LEFT JOIN roster_entries past ON past.agent_id = c.agent AND c.report_date >= past.export_date
),
limits AS (
    SELECT case_id, max(coalesce(warn, 8)) AS warn_limit, max(coalesce(bad, 12)) AS bad_limit
    FROM facts c LEFT JOIN threshold_rules r
        ON r.site_code = c.site_code AND r.priority = c.priority AND report_date BETWEEN first_day AND last_day
    GROUP BY case_id
),
sla AS (
    SELECT report_date, site_code, round(10000 * count(*) FILTER (is_breached) / count(*)) / 100 AS pct,
           IF(pct >= max(bad_limit), 3, IF(pct >= max(warn_limit), 2, 1)) AS sla_band,
           IF(priority_segment = 'critical' AND sla_band = 3, 'sla_critical_red', NULL) AS fired
    FROM facts JOIN limits USING (case_id) GROUP BY report_date, site_code, priority_segment
),
backlog AS (
    SELECT report_date, site_code, round(10000 * count(*) FILTER (is_open) / count(*)) / 100 AS pct,
           IF(pct >= 18, 3, IF(pct >= 10, 2, 1)) AS backlog_band,
           IF(channel_segment = 'realtime' AND backlog_band = 3, 'backlog_realtime_red', NULL) AS fired
    FROM facts GROUP BY report_date, site_code, channel_segment, priority_segment
),
responses AS (
    SELECT report_date, site_code, channel_segment, sum(read_first_response_seconds) AS seconds,
           sign(seconds) * ((200 * abs(seconds) + count(*)) // (2 * count(*))) AS today
    FROM facts WHERE read_first_response_seconds IS NOT NULL GROUP BY report_date, site_code, channel_segment
),
trails AS (
    SELECT *, list(today) OVER (PARTITION BY site_code, channel_segment ORDER BY report_date ROWS 6 PRECEDING) AS trail
    FROM responses
),
signals AS (
    SELECT *, sign(list_sum(trail)) * ((2 * abs(list_sum(trail)) + len(trail)) // (2 * len(trail))) AS level,
           IF(10 * today > 12 * level, 3, IF(10 * today > 11 * level, 2, 1)) AS signal
    FROM trails
),
ranks AS (
    SELECT report_date, site_code,
           rank() OVER (PARTITION BY report_date, site_code, team ORDER BY count(*) DESC) AS place
    FROM facts GROUP BY report_date, site_code, team, agent
),
everything AS (
    SELECT report_date, site_code, case_id, is_breached, is_open, case_complexity FROM facts
    UNION ALL BY NAME SELECT * FROM sla
    UNION ALL BY NAME SELECT * FROM backlog
    UNION ALL BY NAME SELECT * FROM ranks
    UNION ALL BY NAME SELECT * FROM control_figures
    UNION ALL BY NAME
    SELECT report_date, site_code, signal,
           IF(signal = 3 AND lag(signal) OVER series = 3 AND lag(report_date) OVER series = report_date - 1,
              'response_two_days', NULL) AS fired
    FROM signals WINDOW series AS (PARTITION BY site_code, channel_segment ORDER BY report_date)
)
SELECT report_date, site_code, count(case_id) AS total_cases, count(*) FILTER (is_breached) AS breached_cases,
       count(*) FILTER (is_open) AS open_cases, count(*) FILTER (case_complexity = 'complex') AS complex_cases,
       ['green', 'yellow', 'red'][max(sla_band)] AS sla_status,
       ['green', 'yellow', 'red'][max(backlog_band)] AS backlog_status,
       ['normal', 'watch', 'alert'][max(signal)] AS frt_signal,
       count(*) FILTER (place = 1) AS top_ranked_agents,
       list_sort(list_distinct(list(fired))) AS alert_rules,
       total_cases - max(control_cases) AS case_diff
FROM everything
GROUP BY report_date, site_code
HAVING total_cases > 0
