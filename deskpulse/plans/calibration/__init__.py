"""Calibration of thresholds and signals against historical data."""
