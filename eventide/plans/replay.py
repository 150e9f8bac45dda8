"""Recovery of quarantined messages after a change of the decoder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions.time import window_start
from eventide.operators import decode as dec
from eventide.operators.reports import account_report
from eventide.operators.upsert import upsert
from eventide.plans.messages import DECODED_CTE, IDENTITY, landed_messages
from eventide.session import work_dir

KEYS = ["account_id", "window_time"]


def merge_recovered(report: DataFrame, log: DataFrame, recovered: DataFrame) -> DataFrame:
    """``report`` with the minutes that ``recovered`` transactions touch computed anew.

    ``log`` holds the transactions behind the report. Totals are never added
    to, so a merge that is repeated gives the same report. ``recovered`` counts
    the recovered messages of a row.
    """
    def minutes(txns: DataFrame) -> DataFrame:
        return txns.where("account_id IS NOT NULL").select(
            "account_id", "transaction_time", "amount", window_start("transaction_time", "1 minute").alias("window_time"))

    touched = minutes(recovered).groupBy(*KEYS).agg(F.count("*").alias("recovered"))
    rows = minutes(log).join(touched, KEYS, "left_semi").unionByName(minutes(recovered)).drop("window_time")
    return upsert(report, account_report(rows, "1 minute").join(touched, KEYS), KEYS)


def quarantine_replay(spark: SparkSession, base: str) -> DataFrame:
    """The minute report after messages with unknown keys are decoded again and merged.

    The first pass writes the decoded log, its report and the quarantine. The
    replay reads the written quarantine with a decoder that ignores unknown
    keys; messages that still fail go to the next quarantine.
    """
    root = work_dir(spark, "quarantine-replay")
    keep = [*IDENTITY, "msg_value"]
    typed = dec.decode_transactions(landed_messages(spark, base, keep), keep=keep)
    dec.distinct_messages(typed.where("error IS NULL").drop("msg_value", "error")).write.parquet(f"{root}/log")
    dec.distinct_messages(typed.where("error IS NOT NULL").select(*keep)).write.parquet(f"{root}/quarantine")
    log = spark.read.parquet(f"{root}/log")
    account_report(log.where("account_id IS NOT NULL"), "1 minute").withColumn(
        "recovered", F.lit(0).cast("bigint")).write.parquet(f"{root}/report")

    again = dec.decode_transactions(spark.read.parquet(f"{root}/quarantine"), keep=keep, unknown_fields=True)
    again.where("error IS NOT NULL").select(*keep).write.parquet(f"{root}/next-quarantine")
    return merge_recovered(spark.read.parquet(f"{root}/report"), log, again.where("error IS NULL"))


QUARANTINE_REPLAY_SQL = DECODED_CTE + """,
counted AS (
  SELECT account_id, transaction_time, amount, 0 AS again FROM ok
  UNION ALL
  SELECT acc, t, amt, 1 FROM parsed WHERE keys IS NOT NULL AND NOT is_table AND unknown AND t IS NOT NULL)
SELECT account_id, make_timestamp(epoch_us(transaction_time) - epoch_us(transaction_time) % 60000000) AS window_time,
       count(amount) AS total_number, sum(amount::DECIMAL(38,10))::DOUBLE AS total_amount,
       sum(amount::DECIMAL(38,10))::DOUBLE / nullif(count(amount), 0) AS average_amount,
       sum(again)::BIGINT AS recovered
FROM counted WHERE account_id IS NOT NULL GROUP BY 1, 2
"""
