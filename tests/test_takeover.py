"""Reports that go on where another job or an archive ended."""

import pytest

from compare import assert_same, spark_rows
from conftest import data_dir
from eventide.plans import takeover


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_takeover_matches_sql(spark, folder):
    assert_same(takeover.consumer_group_takeover(spark, data_dir(folder)), data_dir(folder),
                takeover.CONSUMER_GROUP_TAKEOVER_SQL, digits=9)


def test_unread_messages_count_once_over_several_runs(spark, scratch):
    base = data_dir("odd")
    messages = spark.read.parquet(f"{base}/feed_messages.parquet")
    middle = messages.approxQuantile("msg_offset", [0.5], 0.01)[0]
    report = takeover.taken_over_report(spark, base, scratch)
    for part in (messages.where(messages.msg_offset < middle), messages):
        takeover.add_unread(report, part)
    whole = takeover.consumer_group_takeover(spark, base)
    assert spark_rows(report.read(), 9) == spark_rows(whole, 9)
    version = report.version()
    takeover.add_unread(report, messages)
    assert report.version() == version


@pytest.mark.parametrize("files_per_batch", [None, 1])
def test_history_and_topic_match_sql(spark, files_per_batch):
    base = data_dir("odd")
    assert_same(takeover.archive_then_topic_report(spark, base, files_per_batch), base,
                takeover.ARCHIVE_THEN_TOPIC_REPORT_SQL, digits=9)


def test_a_restarted_job_adds_no_epoch_twice(spark, scratch):
    report = takeover.KeyedTable(spark, f"{scratch}/r", takeover.REPORT + ", from_topic BIGINT", takeover.KEYS)
    report.create(spark.createDataFrame([], report.schema), note="-1")
    log = f"{scratch}/log"
    takeover.jobs.create_folder(spark, log, takeover.jobs.LOG_SCHEMA)
    spark.sql("SELECT 't' topic, 0 topic_partition, id msg_offset, timestamp '2024-01-01' broker_time, 'a' account_id, "
              "timestamp '2024-01-01' transaction_time, 1.0D amount FROM range(5)").selectExpr(
        "topic", "topic_partition", "msg_offset", "broker_time", "account_id", "transaction_time", "amount").write.mode("append").parquet(log)
    for checkpoint in ("a", "b"):  # the second run has lost its checkpoint and repeats the epochs
        takeover.continued_report_job(report, takeover.jobs.log_stream(spark, log), f"{scratch}/{checkpoint}")
    assert [(r.total_number, r.total_amount, r.from_topic) for r in report.read().collect()] == [(5, 5.0, 5)]
