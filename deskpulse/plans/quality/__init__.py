"""Data quality reports: delivery readiness, run validation checks and profiling of data issues."""
