"""Workforce analytics: staffing patterns, workload balance, team attribution and reallocation."""
