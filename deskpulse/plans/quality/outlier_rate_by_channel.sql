SELECT report_date, channel, cap_seconds, count(*) AS measured_cases,
       count(*) FILTER (read_handle_seconds > cap_seconds) AS outlier_cases,
       100 * outlier_cases / measured_cases AS outlier_pct,
       try_cast(sum(greatest(read_handle_seconds::HUGEINT - cap_seconds, 0)) AS BIGINT) AS seconds_removed
FROM dated_cases
WHERE read_handle_seconds IS NOT NULL
GROUP BY report_date, channel, cap_seconds
