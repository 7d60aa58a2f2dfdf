"""Readers and writers for raw tables, CSV feeds, output directories and relational databases."""
