"""Reading sources: Parquet tables, positional CSV extracts and landing lines."""
