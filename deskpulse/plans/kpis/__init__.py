"""The daily tables, the five segment-level KPIs and the dashboard views built on them."""
