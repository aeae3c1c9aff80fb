"""Date-partitioned Parquet tables that support appends and upserts through versioned loads."""
