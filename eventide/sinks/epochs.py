"""Results of a stream that count once, whatever is written again after a failure.

Each attempt at a micro-batch gets a folder of its own, and then a line in the
list of commits. A reader takes one committed attempt for each epoch. So a
batch that was cut off, or repeated because its checkpoint was not reached, is
neither read twice nor deleted. Rows need no key.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

COMMITS = "epoch BIGINT, attempt STRING"


def epoch_writer(path: str) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function that writes each micro-batch below ``path``."""
    def write(batch: DataFrame, epoch: int) -> None:
        attempt = uuid.uuid4().hex
        batch.write.parquet(f"{path}/rows/{attempt}")
        batch.sparkSession.createDataFrame([(epoch, attempt)], COMMITS).coalesce(1).write.mode("append").parquet(
            f"{path}/commits")
    return write


def read_epochs(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The rows of all committed micro-batches; there must have been one."""
    commits = spark.read.schema(COMMITS).parquet(f"{path}/commits")
    kept = [r[0] for r in commits.groupBy("epoch").agg(F.min("attempt")).select("min(attempt)").collect()]
    return spark.read.schema(schema).parquet(*[f"{path}/rows/{attempt}" for attempt in kept])
