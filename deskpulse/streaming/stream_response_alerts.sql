SELECT * EXCLUDE (frt_day_delta_sec) FROM kpi_first_response_trend WHERE frt_signal IN ('watch', 'alert')
