"""Explore the raw tables: frequencies, summary statistics, correlations and full profiles."""
