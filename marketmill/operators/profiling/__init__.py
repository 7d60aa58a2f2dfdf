"""Data profiling and data quality metrics for any set of named tables.

Each metric scans a table a fixed number of times, regardless of its column count.
"""
