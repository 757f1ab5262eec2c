WITH trial_days AS (
    SELECT r.site_code, r.report_date, sla_status = 'red' AS positive, bool_or(frt_signal = 'alert') AS alerted
    FROM response_days r
    JOIN site_day_snapshot s ON s.created_date = r.report_date + 1 AND s.site_code IS NOT DISTINCT FROM r.site_code
    GROUP BY ALL
)
SELECT site_code, count(*) AS trials,
       count(*) FILTER (alerted AND positive) AS true_alerts,
       count(*) FILTER (alerted AND NOT positive) AS false_alerts,
       count(*) FILTER (NOT alerted AND positive) AS missed_reds,
       count(*) FILTER (NOT alerted AND NOT positive) AS quiet_days,
       100 * avg(positive::INT) FILTER (alerted) AS precision_pct,
       100 * avg(alerted::INT) FILTER (positive) AS recall_pct,
       100 * avg(alerted::INT) FILTER (NOT positive) AS false_positive_pct
FROM trial_days GROUP BY site_code
