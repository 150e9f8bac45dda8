"""eventide: event-time transaction analytics and crawl-result ingestion on Spark.

The package is a set of ``DataFrame -> DataFrame`` operators that work on
batch and streaming input alike, plus the jobs built from them:

* ``sources``   - landed tables, the transaction topic, the declared table view
* ``functions`` - column expressions (window bounds, strict parsing, formatting)
* ``operators`` - decoding, window reports, arrival-order lateness, upserts
* ``sinks``     - JDBC upsert, bucketed text files, Parquet archive, key-value, topic
* ``streaming`` - watermarks, heartbeat ticks, restartable streaming jobs
* ``plans``     - whole queries over a folder of tables, one function each
"""

__all__ = ["session"]
