import pytest
from pyspark.sql import functions as F

from compare import assert_same
from conftest import data_dir
from eventide.plans import crawl, messages, streams

CASES = [
    (streams.crawl_result_ingestion_stream, crawl.CRAWL_RESULT_INGESTION_SQL),
    (streams.minute_report_to_table, streams.MINUTE_REPORT_TO_TABLE_SQL),
    (streams.transaction_archive_to_parquet, streams.TRANSACTION_ARCHIVE_TO_PARQUET_SQL),
    (streams.archive_and_activity_fan_out, streams.ARCHIVE_AND_ACTIVITY_FAN_OUT_SQL),
    (streams.account_activity_windows_stream, messages.ACCOUNT_ACTIVITY_WINDOWS_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_stream_matches_sql(spark, query, sql):
    base = data_dir("odd")
    assert_same(query(spark, base), base, sql)


def test_heartbeat_releases_every_kept_envelope_once(spark):
    base = data_dir("odd")
    rows = streams.heartbeat_window_flush(spark, base)
    kept = crawl.crawl_released_rows(spark, base)
    got = sorted(r.arrival_seq for r in rows.collect())
    assert got == sorted(r.arrival_seq for r in kept.collect())
    by = {r.released_by: r.n for r in rows.groupBy("released_by").agg(F.count("*").alias("n")).collect()}
    # The newest windows stay open until ticks arrive; older ones close on data alone.
    assert by.get("heartbeat", 0) > 0 and by.get("data", 0) > 0


def test_text_job_stream_matches_batch_sums(spark):
    from eventide.plans import text
    base = data_dir("odd")
    assert_same(streams.delimited_window_sums_stream(spark, base), base, text.DELIMITED_WINDOW_SUMS_SQL)


def test_live_heartbeat_ticks(spark, scratch):
    import os
    from eventide.streaming import jobs
    ticks = jobs.heartbeat_ticks(spark, "2 seconds")
    assert ticks.isStreaming
    q = (ticks.writeStream.format("parquet").option("path", os.path.join(scratch, "t"))
         .option("checkpointLocation", os.path.join(scratch, "c")).trigger(processingTime="1 second").start())
    try:
        q.awaitTermination(7)
    finally:
        q.stop()
    got = spark.read.parquet(os.path.join(scratch, "t")).collect()
    assert got and all(r.schema_tag == "heartbeat" and r.bucket_path is None for r in got)
