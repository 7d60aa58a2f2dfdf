"""Load, query and publish the warehouse, and run the full pipeline from raw tables to reports."""
