"""Writers of analytics tables: the date-partitioned table with in-place upsert."""
