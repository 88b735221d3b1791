"""Data quality checks and cleanup for the bronze layer."""
