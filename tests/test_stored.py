"""The stored table, corrections of the report, and user code on a stream."""

import pytest
from pyspark.sql import functions as F

from compare import assert_same, spark_rows
from conftest import data_dir
from eventide.plans import corrections, streams
from eventide.sinks.epochs import epoch_writer, read_epochs
from eventide.sinks.stored import KeyedTable

SCHEMA = "k STRING, n INT, v DOUBLE"


def test_upserts_touch_only_changed_buckets(spark, scratch):
    table = KeyedTable(spark, scratch, SCHEMA, ["k", "n"], buckets=8)
    table.create(spark.createDataFrame([(f"k{i}", i, float(i)) for i in range(100)] + [("k1", 1, 1.0)], SCHEMA))
    first = table.folders()
    assert table.read().count() == 100 and len(first) == 8
    change = spark.createDataFrame([("k3", 3, None), ("k4", 4, 4.0), ("new", 0, 0.5)], SCHEMA)
    touched = table.upsert(change)
    assert 1 <= len(touched) <= 2 and {b for b, f in table.folders().items() if f != first[b]} == set(touched)
    expected = {(f"k{i}", i): float(i) for i in range(100)} | {("k3", 3): None, ("new", 0): 0.5}
    assert {(r.k, r.n): r.v for r in table.read().collect()} == expected
    assert table.upsert(change) == [] and table.version() == 1
    assert table.read(version=0).count() == 100


def test_empty_table_takes_rows(spark, scratch):
    table = KeyedTable(spark, scratch, SCHEMA, ["k"])
    table.create(spark.createDataFrame([], SCHEMA))
    assert table.read().count() == 0 and table.upsert(table.read()) == []
    assert len(table.upsert(spark.createDataFrame([("a", 1, 1.0)], SCHEMA))) == 1
    assert [tuple(r) for r in table.read().collect()] == [("a", 1, 1.0)]


def test_a_repeated_epoch_counts_once(spark, scratch):
    write = epoch_writer(scratch)
    for epoch, rows in ((0, 3), (0, 3), (1, 2)):
        write(spark.range(rows), epoch)
    spark.range(9).write.parquet(f"{scratch}/rows/cut-off")  # an attempt that never was committed
    assert read_epochs(spark, scratch, "id BIGINT").count() == 5


@pytest.mark.parametrize("files_per_batch", [None, 1])
def test_user_code_sees_whole_windows(spark, files_per_batch):
    base = data_dir("odd")
    assert_same(streams.process_window_stream(spark, base, files_per_batch), base, streams.PROCESS_WINDOW_STREAM_SQL)


def test_ingestion_does_not_depend_on_batches(spark, scratch):
    table = spark.read.parquet(data_dir("odd") + "/crawl_envelopes.parquet")
    # Dealt out by a hash, so that every file holds early and late rows.
    table.repartition(5, F.hash("arrival_seq")).write.parquet(f"{scratch}/crawl_envelopes.parquet")
    one, many = (streams.crawl_result_ingestion_stream(spark, scratch, n) for n in (None, 1))
    assert one.count() > 0 and spark_rows(one) == spark_rows(many)
    assert one.count() == table.where("schema_tag = 'crawl.result.v1'").count()


def test_archive_is_written_by_several_tasks(spark, scratch):
    from eventide.streaming import jobs
    base = data_dir("odd")
    log = streams._decoded_topic(spark, base, scratch)
    jobs.archive_job(log, f"{scratch}/archive", f"{scratch}/checkpoint")
    files = spark.read.parquet(f"{scratch}/archive").select(F.input_file_name().alias("f")).distinct()
    assert files.select(F.regexp_extract("f", r"part-(\d+)", 1)).distinct().count() > 1
