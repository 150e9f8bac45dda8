"""Properties: window bounds, partition independence, counts that add up."""

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from compare import spark_rows
from conftest import data_dir
from eventide.functions.time import window_start_ms
from eventide.operators import reports
from eventide.plans import archive


@settings(max_examples=30, deadline=None)
@given(st.lists(st.integers(min_value=-10**13, max_value=10**13), min_size=1, max_size=40),
       st.sampled_from([10, 1000, 10_000, 60_000, 120_000, 86_400_000]))
def test_window_start_floors_toward_the_past(spark, times, size):
    df = spark.createDataFrame([(t,) for t in times], "t long")
    got = [r.s for r in df.select(window_start_ms("t", size).alias("s")).collect()]
    assert got == [t - (t % size) for t in times]


def test_report_does_not_depend_on_partitioning(spark):
    txns = archive.archived_transactions(spark, data_dir("odd"))
    a = reports.account_report(txns.repartition(1))
    b = reports.account_report(txns.repartition(13, "amount"))
    assert spark_rows(a) == spark_rows(b)


def test_window_counts_add_up_to_the_input(spark):
    txns = archive.archived_transactions(spark, data_dir("odd"))
    timed = txns.where("transaction_time IS NOT NULL").count()
    for size in ("10 seconds", "1 minute", "1 day"):
        total = reports.window_reduce(txns, size).agg(F.sum("total_number")).first()[0]
        assert total == timed


def test_pre_epoch_windows(spark):
    df = spark.createDataFrame([("a", dt.datetime(1969, 12, 31, 23, 59, 59, tzinfo=dt.timezone.utc), 1.0)],
                               "account_id string, transaction_time timestamp, amount double")
    r = reports.account_report(df).first()
    assert r.window_time.astimezone(dt.timezone.utc) == dt.datetime(1969, 12, 31, 23, 59, tzinfo=dt.timezone.utc)
