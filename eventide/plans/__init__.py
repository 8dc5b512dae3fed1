"""Jobs over a folder of Parquet tables: each takes ``(spark, base_dir)`` and returns
the result DataFrame, reading only the tables and columns it needs."""
