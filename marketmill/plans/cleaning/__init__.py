"""Clean the raw tables and assess product and review data quality."""
