"""Counts and totals over the time that leads up to each row.

A window per account would put a hot account's whole history into one task. Here
rows of one millisecond are added up first, then those of one minute. A trailing
total is that of the full minutes before, of the row's own minute up to the row, and
of the part still counted from the oldest minute. So no window holds more
than two minutes of milliseconds, or one row for each minute of an account's history.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventide.functions.time import epoch_ms
from eventide.operators.reports import money_sum

MINUTE_MS = 60_000


def trailing_totals(txns: DataFrame, minutes: int, *, account: str = "account_id", time: str = "transaction_time",
                    amount: str = "amount") -> DataFrame:
    """Count and total of each account's rows in the ``minutes`` up to each time at which it has one.

    Returns account, at_ms, trailing_count and trailing_amount, one row for each account
    and millisecond. The time exactly ``minutes`` earlier is left out, rows of the same time
    count. The total is null without amounts. Rows without account or time are ignored.
    """
    rows = txns.dropna(subset=[account, time]).select(F.col(account).alias("account"), epoch_ms(time).alias("at_ms"), amount)
    instants = (rows.groupBy("account", "at_ms").agg(F.count("*").alias("n"), money_sum(amount).alias("total"))
                .withColumn("minute", F.floor(F.col("at_ms") / MINUTE_MS)))
    by_minute = instants.groupBy("account", "minute").agg(F.sum("n").alias("n"), money_sum("total").alias("total"))
    between = Window.partitionBy("account").orderBy("minute").rangeBetween(1 - minutes, -1)
    full = by_minute.select("account", "minute", (F.col("minute") * MINUTE_MS).alias("at_ms"), F.lit("full").alias("part"),
                            F.sum("n").over(between).alias("n"), money_sum("total", between).alias("total"))
    leaving = instants.select("account", (F.col("minute") + minutes).alias("minute"),
                              (F.col("at_ms") + minutes * MINUTE_MS).alias("at_ms"), F.lit("leaving").alias("part"), "n", "total")
    parts = instants.withColumn("part", F.lit("own")).unionByName(full).unionByName(leaving)

    minute = Window.partitionBy("account", "minute")
    up_to = minute.orderBy("at_ms").rangeBetween(Window.unboundedPreceding, 0)
    after = minute.orderBy(F.desc("at_ms")).rangeBetween(Window.unboundedPreceding, -1)

    def only(leaves: bool, column: str) -> Column:
        return F.when((F.col("part") == "leaving") == F.lit(leaves), F.col(column))

    summed = parts.select(
        "account", "at_ms", "part", F.sum(only(False, "n")).over(up_to).alias("n1"), money_sum(only(False, "total"), up_to).alias("t1"),
        F.sum(only(True, "n")).over(after).alias("n2"), money_sum(only(True, "total"), after).alias("t2")).where("part = 'own'")
    exact = (F.col("t1").try_cast("decimal(28,10)") + F.col("t2").try_cast("decimal(28,10)")).cast("double")
    return summed.select(F.col("account").alias(account), "at_ms", (F.col("n1") + F.coalesce("n2", F.lit(0))).alias("trailing_count"),
                         F.coalesce(exact, F.col("t1") + F.col("t2"), "t1", "t2").alias("trailing_amount"))
