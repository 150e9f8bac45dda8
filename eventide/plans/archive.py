"""Queries over the decoded-transaction archive (``txn_archive``) and events.

Each function takes a session and the folder holding the tables and returns
a lazy DataFrame; nothing is collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.operators import reports
from eventide.session import work_dir
from eventide.sources.events import events_as_transactions
from eventide.sources.tables import read_table

TXN_COLUMNS = ["account_id", "transaction_time", "amount"]


def archived_transactions(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "txn_archive", TXN_COLUMNS)


def account_report(spark: SparkSession, base: str) -> DataFrame:
    """Flagship: count, sum and average of amounts per account and minute."""
    return reports.account_report(archived_transactions(spark, base), "1 minute")


def account_report_bounds(spark: SparkSession, base: str) -> DataFrame:
    """The minute report with explicit window start and exclusive end."""
    return reports.account_report(archived_transactions(spark, base), "1 minute", bounds=True)


def account_window_sum(spark: SparkSession, base: str) -> DataFrame:
    """Sum of amounts per account and minute."""
    return reports.window_sum(archived_transactions(spark, base), "1 minute")


def hourly_truncated_report(spark: SparkSession, base: str) -> DataFrame:
    """Seven-column hourly report over minute-truncated event times."""
    return reports.truncated_time_report(archived_transactions(spark, base), "1 hour")


def daily_account_report(spark: SparkSession, base: str) -> DataFrame:
    """Count, sum and average of amounts per account and UTC day."""
    return reports.account_report(archived_transactions(spark, base), "1 day")


def window_reduce_10s(spark: SparkSession, base: str) -> DataFrame:
    """Row count and total per account and ten-second window."""
    return reports.window_reduce(archived_transactions(spark, base), "10 seconds")


def active_accounts_10s(spark: SparkSession, base: str) -> DataFrame:
    """Every (account, ten-second window) with at least one transaction."""
    return reports.active_windows(
        read_table(spark, base, "txn_archive", ["account_id", "transaction_time"]),
        "10 seconds")


def events_account_report(spark: SparkSession, base: str) -> DataFrame:
    """The minute report over transactions derived from the shared events table."""
    return reports.account_report(events_as_transactions(spark, base), "1 minute")


def archive_compaction(spark: SparkSession, base: str) -> DataFrame:
    """The archive rewritten with one folder per hour and few files in each; read back.

    The rows of every minute are counted in both archives before the new one is
    returned. The old archive stays as it is.
    """
    columns = ["account_id", "transaction_time", "amount", "dt", "hr", "mi"]
    old, out = read_table(spark, base, "txn_archive", columns), work_dir(spark, "compaction")
    spread = F.xxhash64("account_id", "transaction_time", "amount")
    old.repartitionByRange("dt", "hr", "mi", spread).write.partitionBy("dt", "hr").parquet(out)
    new = spark.read.schema(old.schema).parquet(out).select(*columns)
    counts = old.withColumn("n", F.lit(1)).unionByName(new.withColumn("n", F.lit(-1)))
    if not counts.groupBy("dt", "hr", "mi").agg(F.sum("n").alias("n")).where("n != 0").isEmpty():
        raise RuntimeError(f"The compacted archive in {out} differs from the old one in its rows per minute.")
    return new


ARCHIVE_COMPACTION_SQL = "SELECT account_id, transaction_time, amount, dt, hr, mi FROM txn_archive"


def archive_bucket_counts(spark: SparkSession, base: str) -> DataFrame:
    """Rows and null event times per processing-time directory (dt, hr, mi)."""
    arc = read_table(spark, base, "txn_archive", ["dt", "hr", "mi", "transaction_time"])
    return (arc.groupBy("dt", "hr", "mi")
               .agg(F.count(F.lit(1)).alias("row_count"),
                    F.count_if(F.col("transaction_time").isNull()).alias("null_times")))


# DuckDB statements of the same results, over the tables as views. Window
# starts are epoch arithmetic on microseconds with a non-negative remainder.
def _report_sql(size_us: int, bounds: bool, source: str = "txn_archive",
                time: str = "transaction_time", where: str = "") -> str:
    start = f"make_timestamp(epoch_us({time}) - (((epoch_us({time}) % {size_us}) + {size_us}) % {size_us}))"
    extra = (f"w AS window_start, w + INTERVAL ({size_us}) MICROSECONDS AS window_end, "
             if bounds else "")
    return f"""
SELECT account_id, w AS window_time, {extra}
       count(amount) AS total_number,
       sum(amount::DECIMAL(38,10))::DOUBLE AS total_amount,
       sum(amount::DECIMAL(38,10))::DOUBLE / count(amount) AS average_amount
FROM (SELECT account_id, amount, {start} AS w FROM {source}
      WHERE {time} IS NOT NULL {where})
GROUP BY account_id, w
"""


ACCOUNT_REPORT_SQL = _report_sql(60_000_000, False)
ACCOUNT_REPORT_BOUNDS_SQL = _report_sql(60_000_000, True)
DAILY_ACCOUNT_REPORT_SQL = _report_sql(86_400_000_000, False)
HOURLY_TRUNCATED_REPORT_SQL = _report_sql(
    3_600_000_000, True,
    source="(SELECT account_id, amount, date_trunc('minute', transaction_time) AS tt FROM txn_archive)",
    time="tt")
EVENTS_ACCOUNT_REPORT_SQL = """
SELECT 'account-' || user_id AS account_id,
       make_timestamp((epoch_us(ts) // 1000) * 1000 - ((epoch_us(ts) // 1000) * 1000) % 60000000) AS window_time,
       count(value) AS total_number,
       sum(value::DECIMAL(38,10))::DOUBLE AS total_amount,
       sum(value::DECIMAL(38,10))::DOUBLE / count(value) AS average_amount
FROM events WHERE ts IS NOT NULL
GROUP BY 1, 2
"""
ACCOUNT_WINDOW_SUM_SQL = """
SELECT account_id, w AS window_start, sum(amount::DECIMAL(38,10))::DOUBLE AS total_amount
FROM (SELECT account_id, amount,
             make_timestamp(epoch_us(transaction_time) - epoch_us(transaction_time) % 60000000) AS w
      FROM txn_archive WHERE transaction_time IS NOT NULL)
GROUP BY 1, 2
"""
WINDOW_REDUCE_10S_SQL = """
SELECT account_id, w AS window_start, w + INTERVAL 10 SECOND AS window_end,
       count(*) AS total_number, sum(amount::DECIMAL(38,10))::DOUBLE AS total_amount
FROM (SELECT account_id, amount,
             make_timestamp(epoch_us(transaction_time) - epoch_us(transaction_time) % 10000000) AS w
      FROM txn_archive WHERE transaction_time IS NOT NULL)
GROUP BY 1, 2
"""
ACTIVE_ACCOUNTS_10S_SQL = """
SELECT DISTINCT account_id,
       make_timestamp(epoch_us(transaction_time) - epoch_us(transaction_time) % 10000000) AS window_start,
       make_timestamp(epoch_us(transaction_time) - epoch_us(transaction_time) % 10000000 + 10000000) AS window_end
FROM txn_archive WHERE transaction_time IS NOT NULL
"""
ARCHIVE_BUCKET_COUNTS_SQL = """
SELECT dt, hr, mi, count(*) AS row_count, count(*) FILTER (WHERE transaction_time IS NULL) AS null_times
FROM txn_archive GROUP BY 1, 2, 3
"""


def encode_transactions(spark: SparkSession, base: str) -> DataFrame:
    """Every archived transaction rendered as JSON in both dialects, nulls written."""
    from eventide.operators.decode import encode_transactions as encode
    return encode(archived_transactions(spark, base))


def transaction_window_release(spark: SparkSession, base: str) -> DataFrame:
    """One unit accumulator per transaction with its ten-millisecond window."""
    from eventide.functions.time import window_start
    txns = archived_transactions(spark, base).where(F.col("transaction_time").isNotNull())
    return txns.select("account_id", window_start("transaction_time", 10).alias("window_start"),
                       F.col("amount").alias("total_amount"), F.lit(1).cast("bigint").alias("total_number"))


def approx_active_account_count(spark: SparkSession, base: str) -> DataFrame:
    """Rows and an estimate of distinct accounts per event-time hour (HyperLogLog++, 1% rsd)."""
    from eventide.functions.time import floor_hour
    txns = read_table(spark, base, "txn_archive", ["account_id", "transaction_time"]) \
        .where(F.col("account_id").isNotNull() & F.col("transaction_time").isNotNull())
    return (txns.groupBy(floor_hour("transaction_time").alias("window_start"))
                .agg(F.count(F.lit(1)).alias("row_count"),
                     F.approx_count_distinct("account_id", rsd=0.01).cast("double")
                      .alias("accounts_estimate")))


def approx_amount_quantiles(spark: SparkSession, base: str, accuracy: int = 10_000) -> DataFrame:
    """Count, median and 99th percentile of amounts per event-time hour (rank error 1/accuracy)."""
    from eventide.functions.time import floor_hour
    txns = read_table(spark, base, "txn_archive", ["amount", "transaction_time"]) \
        .where(F.col("amount").isNotNull() & F.col("transaction_time").isNotNull())
    q = F.percentile_approx("amount", [0.5, 0.99], accuracy)
    return (txns.groupBy(floor_hour("transaction_time").alias("window_start"))
                .agg(F.count(F.lit(1)).alias("amounts"), q.alias("q"))
                .select("window_start", "amounts", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p99")))


def process_window_udf(spark: SparkSession, base: str) -> DataFrame:
    """User code once per account and minute window; here, a per-window summary."""
    from eventide.operators.process_window import (WINDOW_SUMMARY_SCHEMA, process_window,
                                                   window_summary)
    return process_window(archived_transactions(spark, base), "account_id", "transaction_time",
                          "1 minute", window_summary, WINDOW_SUMMARY_SCHEMA)


REPORT_TABLE_KEYS = ["account_id", "window_time"]


def stored_report(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "account_aggregation")


def map_filter_doubles(spark: SparkSession, base: str, factor: int = 2, threshold: int = 5) -> DataFrame:
    """Each stored report row's total_number times ``factor``, kept when above ``threshold``."""
    rows = read_table(spark, base, "account_aggregation", ["account_id", "window_time", "total_number"])
    doubled = F.col("total_number") * F.lit(factor)
    return rows.select("account_id", "window_time", doubled.alias("doubled")) \
        .where(F.col("doubled") > F.lit(threshold))


def new_archive_report(spark: SparkSession, base: str) -> DataFrame:
    txns = archived_transactions(spark, base).where(F.col("account_id").isNotNull())
    return reports.account_report(txns, "1 minute", bounds=True)


def archive_report_upsert(spark: SparkSession, base: str) -> DataFrame:
    """The stored report table after upserting the archive's minute report by key."""
    from eventide.operators.upsert import upsert
    return upsert(stored_report(spark, base), new_archive_report(spark, base), REPORT_TABLE_KEYS)


def changed_report_rows(spark: SparkSession, base: str) -> DataFrame:
    """Stored report rows the new archive report would change, old and new side by side."""
    from eventide.operators.upsert import changed_rows
    return changed_rows(
        stored_report(spark, base), new_archive_report(spark, base), REPORT_TABLE_KEYS,
        {"total_number": None, "total_amount": 1e-9, "average_amount": 1e-9},
        {"total_number": ("old_number", "new_number"), "total_amount": ("old_amount", "new_amount"),
         "average_amount": ("old_average", "new_average")})


ENCODE_TRANSACTIONS_CHECK_SQL = """
SELECT account_id, transaction_time, amount FROM txn_archive
"""
TRANSACTION_WINDOW_RELEASE_SQL = """
SELECT account_id, make_timestamp((epoch_us(transaction_time) // 10000) * 10000) AS window_start,
       amount AS total_amount, 1::BIGINT AS total_number
FROM txn_archive WHERE transaction_time IS NOT NULL
"""
APPROX_AMOUNT_COUNTS_SQL = """
SELECT date_trunc('hour', transaction_time) AS window_start, count(*) AS amounts
FROM txn_archive WHERE amount IS NOT NULL AND transaction_time IS NOT NULL GROUP BY 1
"""
APPROX_ACCOUNT_EXACT_SQL = """
SELECT date_trunc('hour', transaction_time) AS window_start, count(*) AS row_count,
       count(DISTINCT account_id)::DOUBLE AS accounts
FROM txn_archive WHERE account_id IS NOT NULL AND transaction_time IS NOT NULL GROUP BY 1
"""
MAP_FILTER_DOUBLES_SQL = """
SELECT account_id, window_time, total_number * 2 AS doubled FROM account_aggregation WHERE total_number * 2 > 5
"""
_NEW_REPORT = _report_sql(60_000_000, True, where="AND account_id IS NOT NULL")
ARCHIVE_REPORT_UPSERT_SQL = f"""
WITH new AS ({_NEW_REPORT}),
stored AS (SELECT DISTINCT ON (account_id, window_time) * FROM account_aggregation)
SELECT * FROM stored s WHERE NOT EXISTS
  (SELECT 1 FROM new n WHERE n.account_id = s.account_id AND n.window_time = s.window_time)
UNION ALL SELECT * FROM new
"""
CHANGED_REPORT_ROWS_SQL = f"""
WITH new AS ({_NEW_REPORT}),
stored AS (SELECT DISTINCT ON (account_id, window_time) * FROM account_aggregation)
SELECT s.account_id, s.window_time, s.total_number AS old_number, n.total_number AS new_number,
       s.total_amount AS old_amount, n.total_amount AS new_amount,
       s.average_amount AS old_average, n.average_amount AS new_average
FROM stored s JOIN new n ON s.account_id = n.account_id AND s.window_time = n.window_time
WHERE s.total_number IS DISTINCT FROM n.total_number
   OR (s.total_amount IS NULL) <> (n.total_amount IS NULL)
   OR abs(s.total_amount - n.total_amount) > 1e-9 * greatest(abs(s.total_amount), abs(n.total_amount))
   OR (s.average_amount IS NULL) <> (n.average_amount IS NULL)
   OR abs(s.average_amount - n.average_amount) > 1e-9 * greatest(abs(s.average_amount), abs(n.average_amount))
"""


def transactions_to_topic(spark: SparkSession, base: str) -> DataFrame:
    """Publish every archived transaction as a keyless object-dialect message; the landed messages."""
    from eventide.session import work_dir
    from eventide.sinks.topic import land_messages, object_messages, read_landed_messages
    out = work_dir(spark, "topic")
    land_messages(object_messages(archived_transactions(spark, base)), out)
    return read_landed_messages(spark, out)
