"""Per-account tumbling-window reports.

All reports group by one key and one epoch-aligned tumbling window of the
event time, so they compile to a single hash aggregation with a map-side
partial aggregate: a hot account (one tenth of the rows, say) is combined
inside each task before the shuffle, and the shuffle carries one partial row
per (account, window, task).

Money is summed exactly (see :func:`money_sum`) and converted to double once
per group, so totals do not depend on partitioning or row order. The report
averages divide that total by the count.

The grouping key is a plain ``window_start`` column (not Spark's ``window``
struct), so a later join or upsert keyed by (account, window start) reuses the
aggregate's hash partitioning instead of shuffling again. Streaming jobs use
:mod:`eventide.streaming.jobs`, which groups by ``F.window`` so the watermark
can evict state.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from eventide.functions.time import MAX_MS, duration_ms, floor_minute, to_col, window_end, window_start

def money_sum(amount: str | Column, window: WindowSpec | None = None) -> Column:
    """Sum of a DOUBLE amount column, returned as DOUBLE (null when none), per group or over ``window``.

    Amounts are added as decimals with ten places, so totals never depend on
    partitioning or row order. A group with an amount, or a sum, that such a
    decimal cannot hold is added in doubles instead.
    """
    a = to_col(amount)
    exact = a.try_cast("decimal(28,10)")
    held = F.coalesce(F.abs(exact.cast("double") - a) <= F.abs(a) * F.lit(1e-9), F.lit(False))
    all_held, total, rough = F.bool_and(F.when(a.isNotNull(), held)), F.try_sum(exact), F.sum(a)
    if window is not None:
        all_held, total, rough = (c.over(window) for c in (all_held, total, rough))
    return F.coalesce(F.when(all_held, total.cast("double")), rough)


def _windowed(df: DataFrame, account: str, time: str, size: str | int) -> DataFrame:
    return (df.where(F.col(time).isNotNull())
              .withColumn("window_start", window_start(time, size)))


def account_report(df: DataFrame, size: str | int = "1 minute", *,
                   account: str = "account_id", time: str = "transaction_time",
                   amount: str = "amount", bounds: bool = False) -> DataFrame:
    """Count of non-null amounts, their sum and average per account and window.

    Returns ``account_id, window_time, total_number, total_amount,
    average_amount``; with ``bounds`` it adds ``window_start`` and the
    exclusive ``window_end`` after ``window_time`` (the seven-column table).
    Rows without an event time are left out; a null account is its own group.
    """
    agg = (_windowed(df, account, time, size)
           .groupBy(F.col(account).alias("account_id"), "window_start")
           .agg(F.count(amount).alias("total_number"),
                money_sum(amount).alias("total_amount")))
    cols = [F.col("account_id"), F.col("window_start").alias("window_time")]
    if bounds:
        cols += [F.col("window_start"),
                 window_end("window_start", size).alias("window_end")]
    cols += [F.col("total_number"), F.col("total_amount"),
             (F.col("total_amount") / F.col("total_number")).alias("average_amount")]
    return agg.select(*cols)


def truncated_time_report(df: DataFrame, size: str | int = "1 hour", *,
                          account: str = "account_id", time: str = "transaction_time",
                          amount: str = "amount") -> DataFrame:
    """Seven-column report over event times first truncated to the minute."""
    return account_report(df.withColumn(time, floor_minute(time)), size,
                          account=account, time=time, amount=amount, bounds=True)


def window_sum(df: DataFrame, size: str | int = "1 minute", *,
               account: str = "account_id", time: str = "transaction_time",
               amount: str = "amount") -> DataFrame:
    """Sum of amounts per account and window: ``account_id, window_start, total_amount``."""
    return (_windowed(df, account, time, size)
            .groupBy(F.col(account).alias("account_id"), "window_start")
            .agg(money_sum(amount).alias("total_amount")))


def window_reduce(df: DataFrame, size: str | int = "10 seconds", *,
                  account: str = "account_id", time: str = "transaction_time",
                  amount: str = "amount", with_end: bool = True) -> DataFrame:
    """Row count (null amounts included) and amount total per account and window."""
    agg = (_windowed(df, account, time, size)
           .groupBy(F.col(account).alias("account_id"), "window_start")
           .agg(F.count(F.lit(1)).alias("total_number"),
                money_sum(amount).alias("total_amount")))
    cols = [F.col("account_id"), F.col("window_start")]
    if with_end:
        cols.append(window_end("window_start", size).alias("window_end"))
    return agg.select(*cols, "total_number", "total_amount")


def active_windows(df: DataFrame, size: str | int = "10 seconds", *,
                   account: str = "account_id", time: str = "transaction_time") -> DataFrame:
    """Each account with every window in which it has at least one row."""
    return (_windowed(df, account, time, size)
            .select(F.col(account).alias("account_id"), "window_start")
            .distinct()
            .select("account_id", "window_start",
                    window_end("window_start", size).alias("window_end")))


def keyed_window_sum(df: DataFrame, key: str, time_ms: str, field: str,
                     size: str | int = "2 minutes") -> DataFrame:
    """Sum of a BIGINT field per key and window of an epoch-ms time.

    Returns ``<key>, window_start, total``. The sum is a BIGINT; an overflow
    raises (ANSI arithmetic) rather than wrapping. Times beyond the timestamp
    range share a window whose start is null.
    """
    size_ms = duration_ms(size)
    start_ms = F.col(time_ms) - F.pmod(F.col(time_ms), F.lit(size_ms))
    return (df.where(F.col(time_ms).isNotNull())
              .groupBy(F.col(key), F.when(F.col(time_ms).between(-MAX_MS, MAX_MS), start_ms).alias("_start_ms"))
              .agg(F.try_sum(F.col(field).cast("decimal(38,0)")).alias("_total"))
              .select(F.col(key), F.timestamp_millis("_start_ms").alias("window_start"),
                      _checked_bigint(F.col("_total")).alias("total")))


def _checked_bigint(dec: Column) -> Column:
    """Cast an exact decimal sum to BIGINT, raising on overflow."""
    return F.when(dec.isNull() | dec.between(-(2 ** 63), 2 ** 63 - 1), dec.cast("bigint")) \
        .otherwise(F.raise_error(F.lit("BIGINT overflow in window sum")).cast("bigint"))
