import json
import time

import pytest
from pyspark.sql import functions as F

from compare import assert_same, duck, spark_rows
from conftest import data_dir
from eventide.operators.decode import decode_transactions
from eventide.plans import archive

CASES = [
    (archive.transaction_window_release, archive.TRANSACTION_WINDOW_RELEASE_SQL),
    (archive.map_filter_doubles, archive.MAP_FILTER_DOUBLES_SQL),
    (archive.archive_report_upsert, archive.ARCHIVE_REPORT_UPSERT_SQL),
    (archive.changed_report_rows, archive.CHANGED_REPORT_ROWS_SQL),
]


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, folder, query, sql):
    base = data_dir(folder)
    assert_same(query(spark, base), base, sql)


def _decoded_back(spark, df, column):
    msgs = df.select(F.encode(F.col(column), "UTF-8").alias("msg_value"))
    return decode_transactions(msgs).select("account_id", "transaction_time", "amount", "error")


@pytest.mark.parametrize("column", ["object_json", "table_json"])
def test_encode_round_trips(spark, column):
    base = data_dir("odd")
    enc = archive.encode_transactions(spark, base)
    back = _decoded_back(spark, enc, column)
    ok = back.where("error IS NULL").drop("error")
    # Rows without an event time cannot be decoded (the time is required) but must be written as null.
    assert back.where("error IS NOT NULL AND error <> 'bad_event_time'").count() == 0
    want = enc.where("transaction_time IS NOT NULL").select("account_id", "transaction_time", "amount")
    assert spark_rows(ok) == spark_rows(want)


def test_encode_writes_nulls_explicitly(spark):
    enc = archive.encode_transactions(spark, data_dir("odd")).where(
        "account_id IS NULL OR amount IS NULL OR transaction_time IS NULL").limit(50).collect()
    assert enc
    for r in enc:
        for text, keys in ((r.object_json, {"accountId", "transactionTime", "amount"}),
                           (r.table_json, {"account_id", "transaction_time", "amount"})):
            assert set(json.loads(text)) == keys


def test_topic_messages_decode_back(spark):
    base = data_dir("odd")
    msgs = archive.transactions_to_topic(spark, base)
    assert msgs.where("msg_key IS NOT NULL").count() == 0
    back = decode_transactions(msgs).where("error IS NULL").select("account_id", "transaction_time", "amount")
    want = archive.archived_transactions(spark, base).where("transaction_time IS NOT NULL")
    assert spark_rows(back) == spark_rows(want)


def _hourly_amounts(base):
    con = duck(base)
    rows = con.execute("""SELECT date_trunc('hour', transaction_time) AS h, list(amount ORDER BY amount)
                          FROM txn_archive WHERE amount IS NOT NULL AND transaction_time IS NOT NULL
                          GROUP BY 1""").fetchall()
    return {int(h.timestamp() * 1e6): a for h, a in rows}


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_quantiles_within_rank_tolerance(spark, folder):
    base = data_dir(folder)
    want = _hourly_amounts(base)
    got = archive.approx_amount_quantiles(spark, base).select(
        F.unix_micros("window_start").alias("h"), "amounts", "p50", "p99").collect()
    assert len(got) == len(want)
    for r in got:
        amounts = want[r.h]
        n = len(amounts)
        assert r.amounts == n
        for q, v in ((0.5, r.p50), (0.99, r.p99)):
            ranks = [i + 1 for i, a in enumerate(amounts) if a == v]
            assert any(abs(rk / n - q) <= 0.01 + 1 / n for rk in ranks), (q, v, n)


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_distinct_accounts_within_five_percent(spark, folder):
    base = data_dir(folder)
    exact = {int(h.timestamp() * 1e6): (n, d) for h, n, d in
             duck(base).execute(archive.APPROX_ACCOUNT_EXACT_SQL).fetchall()}
    got = archive.approx_active_account_count(spark, base).select(
        F.unix_micros("window_start").alias("h"), "row_count", "accounts_estimate").collect()
    assert len(got) == len(exact)
    for r in got:
        n, d = exact[r.h]
        assert r.row_count == n
        assert abs(r.accounts_estimate - d) <= 0.05 * d


def test_process_window_sees_every_row_once(spark):
    base = data_dir("odd")
    out = archive.process_window_udf(spark, base)
    total = out.agg(F.sum("rows")).first()[0]
    assert total == archive.archived_transactions(spark, base).where("transaction_time IS NOT NULL").count()
    assert out.count() == archive.account_report(spark, base).count()


def test_process_window_groups_spanning_many_arrow_batches(spark):
    from eventide.operators.process_window import WINDOW_SUMMARY_SCHEMA, process_window, window_summary
    # One hot group of 50 rows, small groups around it, a null key; batches of 3 rows.
    rows = [("hot", 1_000 + i, float(i)) for i in range(50)]
    rows += [(f"a{i % 7}", 1_000 + 60_000 * (i % 4) + i, float(-i)) for i in range(40)]
    rows += [(None, 2_000, 5.0), (None, 3_000, None)]
    df = (spark.createDataFrame(rows, "account_id string, ms long, amount double")
               .withColumn("transaction_time", F.timestamp_millis("ms")))
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "3")
    try:
        got = sorted((tuple(r) for r in process_window(
            df, "account_id", "transaction_time", "1 minute", window_summary,
            WINDOW_SUMMARY_SCHEMA, partitions=3).collect()), key=repr)
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    start = F.timestamp_millis(F.col("ms") - F.col("ms") % 60_000)
    want = sorted((tuple(r) for r in df.groupBy("account_id", start.alias("window_start")).agg(
        (F.col("window_start") + F.expr("INTERVAL 1 MINUTE")).alias("window_end"),
        F.count("*").alias("rows"), F.min("amount"), F.max("amount")).collect()), key=repr)
    assert got == want


def test_plain_rows_reach_the_function_whole(spark):
    from eventide.operators.process_window import process_window
    rows = [("hot", 1_000 + i, i if i % 5 else None) for i in range(50)]
    rows += [(f"a{i % 7}", 60_000 * (i % 4) + i, -i) for i in range(40)] + [(None, 2_000, 2 ** 60 + 1), (None, 3_000, None)]
    df = (spark.createDataFrame(rows, "account_id string, ms long, n long")
               .withColumn("transaction_time", F.timestamp_millis("ms")))

    def gathered(group, own):
        # Some groups return nothing.
        return None if group[0] == "a3" else [(*group, sorted(r.ms for r in own), sum(r.n or 0 for r in own),
                                               max(r.transaction_time for r in own))]

    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "3")
    try:
        got = sorted((tuple(r) for r in process_window(
            df, "account_id", "transaction_time", "1 minute", gathered,
            "account_id string, start timestamp, end timestamp, ms array<long>, n long, last timestamp",
            partitions=3, frames=False).collect()), key=repr)
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    start = F.timestamp_millis(F.col("ms") - F.col("ms") % 60_000)
    want = sorted((tuple(r) for r in df.where("account_id IS DISTINCT FROM 'a3'").groupBy(
        "account_id", start.alias("start")).agg(
        (F.col("start") + F.expr("INTERVAL 1 MINUTE")).alias("end"), F.sort_array(F.collect_list("ms")),
        F.coalesce(F.sum("n"), F.lit(0)), F.max("transaction_time")).collect()), key=repr)
    assert got == want


def test_running_totals_of_many_small_windows(spark):
    from eventide.operators.process_window import process_window, running_totals
    from eventide.plans.streams import RUNNING_TOTALS
    n = 200_000
    df = spark.range(n).select(
        F.col("id").cast("string").alias("account_id"), F.timestamp_millis("id").alias("transaction_time"),
        F.lit("t").alias("topic"), F.lit(0).alias("topic_partition"), F.col("id").alias("msg_offset"),
        F.when(F.col("id") % 2 == 0, 0.5).alias("amount"))
    began = time.monotonic()
    got = process_window(df, "account_id", "transaction_time", "10 seconds", running_totals, RUNNING_TOTALS,
                         frames=False).agg(F.sum("position"), F.sum("running_amount")).first()
    assert tuple(got) == (n, n / 4)
    # A few milliseconds for each window would take minutes.
    assert time.monotonic() - began < 40
