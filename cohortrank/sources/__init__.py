"""Source data readers for Parquet tables, CSV files, raw deliveries and mixed text lines."""
