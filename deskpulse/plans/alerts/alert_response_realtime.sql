SELECT report_date, site_code, measured_cases, avg_frt_sec, frt_7d_ma
FROM response_days
WHERE channel_segment = 'realtime' AND frt_signal = 'alert'
