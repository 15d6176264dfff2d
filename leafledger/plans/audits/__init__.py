"""Data quality checks on raw cell values, stored tables and the pipeline itself."""
