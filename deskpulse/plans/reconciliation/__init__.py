"""Reconcile KPIs against independent sources: source system control totals, ticket lists and manual reviews."""
