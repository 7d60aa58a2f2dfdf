"""Audit the raw tables for missing values, duplicates, inconsistent dates and outliers."""
