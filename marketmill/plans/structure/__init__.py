"""Infer keys, relationships and schema recommendations from the raw data."""
