"""An idempotent changelog sink for update-mode streaming results.

``foreachBatch`` hands each micro-batch with its epoch id. The writer appends
the batch under one folder per epoch (``epoch=<id>``). An update-mode batch
holds one row per key, and a batch replayed after a failure recomputes the
same rows, so a replay can only repeat identical rows within its epoch.
Readers take, per key, the row of the newest epoch, which makes replays
harmless and yields the converged table. Nothing is ever deleted. A stored
table can be merged under it with :func:`eventide.operators.upsert.upsert`.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def changelog_writer(path: str) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function appending each micro-batch under its epoch folder."""
    def write(batch: DataFrame, epoch_id: int) -> None:
        batch.write.mode("append").parquet(f"{path.rstrip('/')}/epoch={epoch_id}")
    return write


def read_changelog(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame:
    reader = spark.read
    if schema:
        reader = reader.schema(schema + ", epoch BIGINT")
    return reader.parquet(path)


def latest_per_key(log: DataFrame, keys: list[str]) -> DataFrame:
    """The newest row of every key (by epoch), without the epoch column."""
    cols = [c for c in log.columns if c != "epoch"]
    newest = F.max_by(F.struct(*[F.col(c) for c in cols if c not in keys]), "epoch")
    return (log.groupBy(*keys).agg(newest.alias("_row"))
               .select(*[F.col(c) if c in keys else F.col(f"_row.{c}").alias(c) for c in cols]))
