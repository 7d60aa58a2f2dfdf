"""Infer keys, dependencies and relationships from the data in any set of named tables."""
