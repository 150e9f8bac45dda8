"""Reading the landed Parquet tables.

Each table is one Parquet dataset ``<base>/<name>.parquet``. Readers select
only the columns a job needs so the scan prunes them, and convert
zone-less timestamps to instants (the session runs in UTC).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str,
               columns: list[str] | None = None) -> DataFrame:
    """Scan one table, pruned to ``columns`` when given."""
    df = spark.read.parquet(table_path(base, name))
    if columns:
        df = df.select(*columns)
    return as_instants(df)


def ntz_as_utc(c) -> "F.Column":
    """The instant of a TIMESTAMP_NTZ read as UTC wall time, whatever the session zone."""
    return F.convert_timezone(F.lit("UTC"), F.current_timezone(), c).cast(T.TimestampType())


def as_instants(df: DataFrame) -> DataFrame:
    """Convert TIMESTAMP_NTZ columns to TIMESTAMP instants (read as UTC wall time)."""
    casts = [ntz_as_utc(F.col(f.name)).alias(f.name)
             if isinstance(f.dataType, T.TimestampNTZType) else F.col(f.name)
             for f in df.schema.fields]
    if any(isinstance(f.dataType, T.TimestampNTZType) for f in df.schema.fields):
        return df.select(*casts)
    return df
