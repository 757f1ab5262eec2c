-- Each agent's last row in the current roster and in each weekly export.
SELECT * FROM roster_rows QUALIFY row_id = max(row_id) OVER (PARTITION BY export_date, agent_id)
