SELECT * EXCLUDE (channel_segment, backlog_status)
FROM kpi_backlog_risk
WHERE channel_segment = 'realtime' AND backlog_status = 'red'
