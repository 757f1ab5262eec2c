SELECT * FROM kpi_sla_breach
