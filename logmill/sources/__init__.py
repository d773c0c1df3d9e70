"""Read live log folders and Parquet snapshots as DataFrames partitioned by ``dt``, ``hour`` and ``app_id``."""
