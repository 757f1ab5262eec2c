"""Backlog reports: daily flow, case ageing and repeat contacts."""
