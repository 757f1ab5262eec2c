SELECT t.report_date, t.site_code, t.channel_segment, t.avg_frt_sec, t.frt_7d_ma, y.avg_frt_sec AS previous_avg_frt_sec
FROM response_days t
JOIN response_days y ON y.report_date = t.report_date - 1 AND y.channel_segment = t.channel_segment
                    AND y.site_code IS NOT DISTINCT FROM t.site_code
WHERE t.frt_signal = 'alert' AND y.frt_signal = 'alert'
