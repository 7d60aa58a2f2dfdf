"""Ingest incremental CSV batches and export CSV for downstream consumers."""
