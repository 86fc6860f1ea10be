"""Writers: partitioned Parquet, partition overwrite, CSV and delta-encoded Parquet."""
