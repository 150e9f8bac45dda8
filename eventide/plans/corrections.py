"""Reports put right after the fact."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions.time import from_epoch_ms, window_start
from eventide.operators.lateness import DROPPED
from eventide.operators.reports import money_sum
from eventide.plans.lateness import MINUTE_STATUS_CTE, REPORT, with_status
from eventide.session import checkpoint_root, work_dir
from eventide.sinks.stored import KeyedTable

KEYS = ["account_id", "window_time"]
REPORT_SCHEMA = ("account_id STRING, window_time TIMESTAMP, total_number BIGINT, total_amount DOUBLE, "
                 "average_amount DOUBLE")


def _statistics(prefix: str, amount) -> list:
    return [F.count(amount).alias(f"{prefix}_number"), money_sum(amount).alias(f"{prefix}_amount")]


def _report(rows: DataFrame, prefix: str, *more: str) -> DataFrame:
    number, amount = F.col(f"{prefix}_number"), F.col(f"{prefix}_amount")
    return rows.select(*KEYS, number.alias("total_number"), amount.alias("total_amount"),
                       (amount / number).alias("average_amount"), *more)


def streamed_and_full(classified: DataFrame) -> DataFrame:
    """Per account and minute, the statistics of accepted messages and of all, with how many were dropped.

    ``classified`` has account_id, amount, t_ms and the status of each message.
    """
    kept = F.col("status") != DROPPED
    return (classified.where(F.col("account_id").isNotNull())
            .groupBy("account_id", window_start(from_epoch_ms("t_ms"), REPORT["size"]).alias("window_time"))
            .agg(*_statistics("streamed", F.when(kept, F.col("amount"))), *_statistics("full", F.col("amount")),
                 F.count_if(~kept).alias("dropped"), (F.count_if(kept) == 0).alias("missing")))


def correct_report(table: KeyedTable, windows: DataFrame) -> DataFrame:
    """Upsert the full statistics of all windows that lost messages; the corrections, with dropped and missing.

    ``table`` is the minute report as the stream wrote it. A second run changes nothing.
    """
    corrections = _report(windows.where("dropped > 0"), "full", "dropped", "missing")
    table.upsert(corrections)
    return corrections


def nightly_report_correction(spark: SparkSession, base: str) -> DataFrame:
    """Restate the rows of the streamed minute report that are short or missing, because messages came too late."""
    checkpoint_root(spark)
    windows = streamed_and_full(with_status(spark, base, REPORT)).checkpoint()
    table = KeyedTable(spark, work_dir(spark, "minute-report"), REPORT_SCHEMA, KEYS)
    table.create(_report(windows.where("NOT missing"), "streamed"))
    return correct_report(table, windows)


NIGHTLY_REPORT_CORRECTION_SQL = MINUTE_STATUS_CTE + """
SELECT account_id, ws AS window_time, count(amount) AS total_number,
       sum(amount::DECIMAL(38,10))::DOUBLE AS total_amount,
       sum(amount::DECIMAL(38,10))::DOUBLE / count(amount) AS average_amount,
       count(*) FILTER (status = 'dropped') AS dropped, bool_and(status = 'dropped') AS missing
FROM st WHERE account_id IS NOT NULL GROUP BY 1, 2 HAVING bool_or(status = 'dropped')
"""
