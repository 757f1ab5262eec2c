SELECT red.report_date, red.site_code, red.channel_segment, total_cases, open_cases,
       len([still_open FOR still_open IN range(1, open_cases + 1) IF 10 * still_open >= total_cases]) AS cases_to_close,
       avg(capped_handle) AS usual_handle_seconds,
       cases_to_close * usual_handle_seconds / 3600 AS overtime_hours
FROM alert_backlog_site_channel red
JOIN dated_cases c ON c.site_code IS NOT DISTINCT FROM red.site_code AND c.channel_segment = red.channel_segment
                  AND c.report_date BETWEEN red.report_date - 27 AND red.report_date
GROUP BY red.report_date, red.site_code, red.channel_segment, total_cases, open_cases
