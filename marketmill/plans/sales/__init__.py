"""Metrics for the sales, customer and cohort dashboards."""
