"""Writers: JDBC upsert, bucketed text files, Parquet archive, key-value, topic."""
