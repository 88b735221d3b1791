"""Writers for Parquet datasets, versioned tables, the gold layer and CSV extracts."""
