"""Runnable jobs, one package per domain.

Every job is a function `job(spark, source, ...)` that reads the raw tables from the `source` directory and returns
a DataFrame. Jobs that write tables also take an `output` directory, which defaults to a temporary location. The
.sql files alongside the jobs are independent implementations of the same results (see `definitions`).
"""
