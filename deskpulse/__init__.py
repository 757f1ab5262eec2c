"""Daily KPIs, alerts and data-quality gates for customer-case operations, on Spark."""

__version__ = "0.1.0"
