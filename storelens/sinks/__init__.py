"""Writers for text reports and Parquet tables, supporting full and incremental writes."""
