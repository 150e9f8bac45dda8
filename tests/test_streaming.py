"""Scripted micro-batches through the streaming jobs: one file per batch."""

import datetime as dt
import hashlib
import json
import os
import sys
import time

import pytest
from pyspark import cloudpickle
from pyspark.sql import functions as F

from conftest import data_dir
from eventide.plans import messages
from eventide.sinks.changelog import changelog_writer, latest_per_key, read_changelog
from eventide.sinks.jdbc import merge_statement
from eventide.sinks.kv import kv_writer, put_newest
from eventide.streaming import jobs

cloudpickle.register_pickle_by_value(sys.modules[__name__])  # tasks don't import this file

TXN_SCHEMA = "account_id STRING, transaction_time TIMESTAMP, amount DOUBLE"


def _land(spark, folder, batch_times, key="k"):
    """One Parquet file per batch, with increasing modification times."""
    for i, ms in enumerate(batch_times):
        df = spark.createDataFrame([(key, ms)], "account_id string, ms long").select(
            "account_id", F.timestamp_millis("ms").alias("transaction_time"),
            F.lit(None).cast("double").alias("amount"))
        path = os.path.join(folder, f"batch-{i:03d}")
        df.coalesce(1).write.parquet(path)
        for f in os.listdir(path):
            os.utime(os.path.join(path, f), (time.time() + i, time.time() + i))


def _run_counts(spark, scratch, times, mode, lateness, ckpt=None):
    src = os.path.join(scratch, "in")
    _land(spark, src, times)
    stream = (spark.readStream.schema(TXN_SCHEMA).option("maxFilesPerTrigger", "1")
              .option("recursiveFileLookup", "true").parquet(src))
    counts = jobs.activity_stream(stream, "10 seconds", "5 seconds", lateness)
    log = os.path.join(scratch, "log")
    jobs.run_until_done(counts.writeStream.outputMode(mode).foreachBatch(changelog_writer(log))
                        .option("checkpointLocation", ckpt or os.path.join(scratch, "ckpt")))
    if not os.path.exists(log):
        return {}
    final = latest_per_key(read_changelog(spark, log), ["account_id", "window_start"])
    return {int(r.window_start.timestamp() * 1000): r.total_number for r in final.collect()}


def test_window_still_open(spark, scratch):
    assert _run_counts(spark, scratch, [1000, 14999], "append", 0) == {}


def test_window_just_closed(spark, scratch):
    assert _run_counts(spark, scratch, [1000, 15000], "append", 0) == {0: 1}


def test_allowed_lateness_revises_then_drops(spark, scratch):
    got = _run_counts(spark, scratch, [1000, 15000, 2000, 3000, 20000, 21000, 4000, 10500],
                      "update", "5 seconds")
    assert got == {0: 3, 10000: 2, 20000: 2}


def test_old_row_in_open_window_is_kept(spark, scratch):
    assert _run_counts(spark, scratch, [68000, 69000, 61000, 90000], "append", 0) == {60000: 3}


def test_restart_on_same_checkpoint(spark, scratch):
    ckpt = os.path.join(scratch, "ckpt")
    first = _run_counts(spark, scratch, [1000], "update", 0, ckpt)
    assert first == {0: 1}
    _land(spark, os.path.join(scratch, "in", "more"), [2000])
    stream = (spark.readStream.schema(TXN_SCHEMA).option("recursiveFileLookup", "true")
              .parquet(os.path.join(scratch, "in")))
    counts = jobs.activity_stream(stream, "10 seconds", "5 seconds", 0)
    log = os.path.join(scratch, "log")
    jobs.run_until_done(counts.writeStream.outputMode("update").foreachBatch(changelog_writer(log))
                        .option("checkpointLocation", ckpt))
    final = latest_per_key(read_changelog(spark, log), ["account_id", "window_start"])
    assert {int(r.window_start.timestamp() * 1000): r.total_number for r in final.collect()} == {0: 2}


def test_heartbeat_tick_releases_row_and_is_not_written(spark, scratch):
    env_dir, tick_dir = os.path.join(scratch, "env"), os.path.join(scratch, "ticks")
    schema = "arrival_seq BIGINT, schema_tag STRING, event_time BIGINT, bucket_path STRING, data_json STRING"
    # A made-up envelope for the test.
    spark.createDataFrame([(1, "crawl.result.v1", 1000, "d/s/p/q/t/", "1: x")], schema).write.parquet(env_dir)
    spark.createDataFrame([], schema).write.parquet(tick_dir)
    env = jobs.folder_stream(spark, env_dir, schema)
    ticks = jobs.folder_stream(spark, tick_dir, schema)
    out = os.path.join(scratch, "rows")

    def run():
        rows = jobs.ingestion_stream(env, ticks, "10 seconds", "5 seconds")
        jobs.run_until_done(rows.writeStream.format("parquet").option("path", out)
                            .option("checkpointLocation", os.path.join(scratch, "ckpt")))

    run()
    assert spark.read.parquet(out).count() == 0
    jobs.tick_envelopes(spark.createDataFrame([(60000,)], "event_time long")) \
        .write.mode("append").parquet(tick_dir)
    run()
    rows = spark.read.parquet(out).collect()
    assert [(r.data_json, r.arrival_seq) for r in rows] == [("1: x", 1)]


def test_window_release_emits_unit_accumulators(spark, scratch):
    times = [109, 107, 118, 121, 1001, 1011, 1008]
    src = os.path.join(scratch, "txns")
    spark.createDataFrame([("1", t, 100.0) for t in times], "account_id string, ms long, amount double") \
        .select("account_id", F.timestamp_millis("ms").alias("transaction_time"), "amount") \
        .write.parquet(src)
    # A far-future row closes every window of the finite input.
    spark.createDataFrame([("flush", 10_000, None)], "account_id string, ms long, amount double") \
        .select("account_id", F.timestamp_millis("ms").alias("transaction_time"), "amount") \
        .write.mode("append").parquet(src + "-flush")
    stream = spark.readStream.schema(TXN_SCHEMA).parquet(src)
    out = os.path.join(scratch, "released")
    jobs.run_until_done(jobs.window_release_stream(stream).writeStream.format("parquet")
                        .option("path", out).option("checkpointLocation", os.path.join(scratch, "c")))
    spark.read.parquet(src + "-flush").write.mode("append").parquet(src)
    jobs.run_until_done(jobs.window_release_stream(
        spark.readStream.schema(TXN_SCHEMA).parquet(src)).writeStream.format("parquet")
        .option("path", out).option("checkpointLocation", os.path.join(scratch, "c")))
    got = sorted((r.account_id, int(r.window_start.timestamp() * 1000), r.total_amount, r.total_number)
                 for r in spark.read.parquet(out).where("account_id = '1'").collect())
    assert got == sorted(("1", t - t % 10, 100.0, 1) for t in times)


@pytest.mark.parametrize("dialect", ["mysql", "postgres", "standard"])
def test_merge_statements_bind_columns_by_name(dialect):
    sql = merge_statement("account_aggregation", "stage", ["account_id", "window_time"],
                          ["account_id", "window_time", "total_number"], dialect)
    assert "account_aggregation" in sql and "stage" in sql
    assert sql.count("total_number") >= 2
    if dialect == "mysql":
        assert "ON DUPLICATE KEY UPDATE total_number = VALUES(total_number)" in sql
    if dialect == "postgres":
        assert "ON CONFLICT (account_id, window_time)" in sql


class DictStore:
    """An in-memory key-value client for the test."""

    def __init__(self):
        self.data = {}

    def get(self, key):
        return self.data.get(key)

    def put(self, key, value):
        self.data[key] = value


def test_key_value_writes_converge_to_newest_window(spark):
    from pyspark.sql import Row
    store = DictStore()
    newer = Row(account_id="a", window_start="2024-01-01T00:00:20", total_number=2, total_amount=3.0)
    older = Row(account_id="a", window_start="2024-01-01T00:00:10", total_number=9, total_amount=9.0)
    put_newest(store, [newer], "account_id", "window_start")
    put_newest(store, [older, newer], "account_id", "window_start")
    assert store.data == {"account:a": {"window_start": "2024-01-01T00:00:20",
                                        "total_number": 2, "total_amount": 3.0}}


class FileStore:
    """A key-value store of one JSON file per key, for tasks of one machine."""

    def __init__(self, folder):
        self.folder = folder

    def _path(self, key):
        return os.path.join(self.folder, hashlib.sha256(key.encode()).hexdigest())

    def get(self, key):
        if os.path.exists(self._path(key)):
            with open(self._path(key), encoding="utf-8") as file:
                return json.load(file)

    def put(self, key, value):
        with open(self._path(key), "w", encoding="utf-8") as file:
            json.dump(value, file)


def test_kv_writer_keeps_the_newest_window_of_out_of_order_batches(spark, scratch):
    schema = "account_id STRING, window_start TIMESTAMP, total_number BIGINT"

    def at(seconds):
        return dt.datetime(2024, 1, 1, 0, 0, seconds)

    write = kv_writer(lambda: FileStore(scratch))
    write(spark.createDataFrame([("a", at(20), 2), ("a", at(10), 1), ("b", at(0), 5)], schema), 0)
    write(spark.createDataFrame([("a", at(0), 9), ("b", at(10), 6)], schema), 1)
    store = FileStore(scratch)
    assert [store.get(f"account:{k}")["total_number"] for k in "ab"] == [2, 6]


def test_account_totals_are_written_to_the_store(spark, scratch):
    rows = messages.account_totals_to_kv(spark, data_dir("odd"), lambda: FileStore(scratch)).collect()
    store = FileStore(scratch)
    assert len(os.listdir(scratch)) == len(rows) > 0
    assert all(store.get(f"account:{r.account_id}")["total_number"] == r.total_number for r in rows)


def _message(offset, seconds, partition=0, arrival=None):
    """A transaction message made up for the test; times are seconds after the epoch."""
    value = f'{{"accountId": "a", "transactionTime": {seconds * 1000}, "amount": 1}}'
    return ("t", partition, offset, dt.datetime.fromtimestamp(arrival or seconds, dt.timezone.utc), value.encode())


def test_decoded_log_keeps_each_message_once_however_late(spark, scratch):
    schema = "topic STRING, topic_partition INT, msg_offset BIGINT, broker_time TIMESTAMP, msg_value BINARY"
    landing, log, bad = f"{scratch}/topic", f"{scratch}/log", f"{scratch}/bad"
    late = _message(9, 5, partition=1)  # two hours behind the others
    malformed = (*_message(7, 80)[:4], b'{"accountId": "a"} junk')
    for batch in ([_message(0, 7268)], [_message(1, 7269), malformed], [_message(2, 7261), _message(1, 7269)],
                  [late, _message(3, 7290), malformed]):
        spark.createDataFrame(batch, schema).coalesce(1).write.mode("append").parquet(landing)
        jobs.decoded_log_job(jobs.folder_stream(spark, landing, schema), log, bad, f"{scratch}/checkpoint")
    assert sorted(r.msg_offset for r in spark.read.parquet(log).collect()) == [0, 1, 2, 3, 9]
    assert [r.msg_offset for r in spark.read.parquet(bad).collect()] == [7]

    # Rows of a window that is still open count, although they are behind the newest event.
    jobs.minute_report_job(jobs.log_stream(spark, log, 1), changelog_writer(f"{scratch}/report"),
                           f"{scratch}/report-checkpoint", delay="1 day")
    report = latest_per_key(read_changelog(spark, f"{scratch}/report"), ["account_id", "window_time"])
    assert sorted(r.total_number for r in report.collect()) == [1, 4]


def test_text_job_keeps_very_old_and_unplaceable_lines(spark, scratch):
    lines = [(0, "x,-20000000000000"), (1, "x,1704067200000"), (2, "y,9000000000000000000")]
    spark.createDataFrame(lines, "line_no BIGINT, line_text STRING").write.parquet(f"{scratch}/lines")
    stream = jobs.folder_stream(spark, f"{scratch}/lines", "line_no BIGINT, line_text STRING")
    jobs.delimited_sums_job(stream, f"{scratch}/log", f"{scratch}/bad", f"{scratch}/checkpoint")
    sums = {r.total: r.window_start is None for r in read_changelog(spark, f"{scratch}/log").collect()}
    assert sums == {-20000000000000: False, 1704067200000: False, 9000000000000000000: True}
