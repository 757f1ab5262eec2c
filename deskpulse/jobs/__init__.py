"""Scheduled jobs. Each persists its tables in an output folder and can be rerun after an interruption."""
