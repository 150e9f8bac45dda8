"""Minute reports that go on where another job, or an archive, ended.

New messages are added to stored totals. Each version of the stored report notes
how far it counts, so a run that is repeated or restarted adds nothing twice.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions.time import window_start
from eventide.operators.decode import decode_transactions, distinct_messages
from eventide.operators.reports import money_sum
from eventide.plans.messages import DECODED_CTE, IDENTITY
from eventide.session import work_dir
from eventide.sinks.stored import KeyedTable
from eventide.sources.tables import read_table
from eventide.streaming import jobs

KEYS = ["account_id", "window_time"]
REPORT = "account_id STRING, window_time TIMESTAMP, total_number BIGINT, total_amount DOUBLE, average_amount DOUBLE"
OFFSETS = "topic STRING, topic_partition INT, next_offset BIGINT"
#: Processing time up to which the archive counts; from it on, the topic does.
SWITCH_OVER = "2024-03-08 00:00:00"


def minute_rows(txns: DataFrame, rows: str) -> DataFrame:
    """The minute report of transactions, with the number of rows of each minute under the name ``rows``."""
    known = txns.where("account_id IS NOT NULL AND transaction_time IS NOT NULL")
    sums = known.groupBy("account_id", window_start("transaction_time", "1 minute").alias("window_time")).agg(
        F.count("amount").alias("total_number"), money_sum("amount").alias("total_amount"), F.count("*").alias(rows))
    return sums.withColumn("average_amount", F.col("total_amount") / F.col("total_number"))


def add_to_report(report: KeyedTable, txns: DataFrame, rows: str, note: str) -> None:
    """Add transactions to a stored minute report and its column ``rows``, and note how far it counts now.

    Minutes without new transactions keep their values.
    """
    counts = [c for c in report.columns if c not in (*KEYS, "total_number", "total_amount", "average_amount")]
    new = minute_rows(txns, rows)
    stored = report.read().select(*KEYS, F.struct("total_number", "total_amount", *counts).alias("old"))
    old, number = F.col("old"), F.coalesce("old.total_number", F.lit(0)) + F.col("total_number")
    amount = F.coalesce(old["total_amount"] + F.col("total_amount"), old["total_amount"], F.col("total_amount"))
    report.upsert(new.join(stored, KEYS, "left").select(
        *KEYS, number.alias("total_number"), amount.alias("total_amount"),
        F.when(number > 0, amount / number).alias("average_amount"),
        *[(F.coalesce(old[c], F.lit(0)) + (F.col(c) if c == rows else F.lit(0))).alias(c) for c in counts]), note)


def committed_offsets(commits: DataFrame, group: str) -> str:
    """The next offset of each topic partition by a consumer group's newest commit, as a note.

    Partitions without a commit, or whose offset has expired, aren't listed.
    """
    newest = F.max_by(F.struct("next_offset"), "commit_seq")["next_offset"]
    rows = commits.where(F.col("group_id") == group).groupBy("topic", "topic_partition").agg(newest.alias("next_offset"))
    return json.dumps(sorted(list(r) for r in rows.where("next_offset IS NOT NULL").collect()))


def add_unread(report: KeyedTable, messages: DataFrame) -> None:
    """Add the messages behind the offsets that the report notes, each once, and note the new offsets.

    Partitions that the note doesn't list are read from their start. There is one
    offset for each partition of a topic, so offsets are few.
    """
    spark, known = messages.sparkSession, json.loads(report.note())
    offsets = F.broadcast(spark.createDataFrame(known, OFFSETS))
    unread = messages.join(offsets, ["topic", "topic_partition"], "left").where(
        "next_offset IS NULL OR msg_offset >= next_offset")
    ends = unread.groupBy("topic", "topic_partition").agg(F.max("msg_offset") + 1).collect()
    after = {(t, p): n for t, p, n in known} | {(t, p): n for t, p, n in ends}
    typed = decode_transactions(unread.select(*IDENTITY, "msg_value"), keep=IDENTITY).where("error IS NULL")
    add_to_report(report, distinct_messages(typed), "added", json.dumps(sorted([*k, n] for k, n in after.items())))


def taken_over_report(spark: SparkSession, base: str, path: str) -> KeyedTable:
    """The stored report of a consumer group that has stopped, with the offsets it had committed."""
    report = KeyedTable(spark, path, REPORT + ", added BIGINT", KEYS)
    report.create(read_table(spark, base, "account_aggregation").withColumn("added", F.lit(0).cast("bigint")),
                  committed_offsets(read_table(spark, base, "group_commits"), "report-job"))
    return report


def consumer_group_takeover(spark: SparkSession, base: str) -> DataFrame:
    """The report of a stopped consumer group, completed by the messages that it had not read; ``added`` counts these."""
    report = taken_over_report(spark, base, work_dir(spark, "takeover"))
    add_unread(report, read_table(spark, base, "feed_messages", [*IDENTITY, "msg_value"]))
    return report.read()


def continued_report_job(report: KeyedTable, log: DataFrame, checkpoint: str) -> None:
    """Add a stream of decoded transactions to the report; an epoch that is repeated adds nothing."""
    def write(batch: DataFrame, epoch: int) -> None:
        if int(report.note()) < epoch:
            add_to_report(report, batch, "from_topic", str(epoch))

    jobs.run_until_done(log.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint))


def archive_then_topic_report(spark: SparkSession, base: str, files_per_batch: int | None = None) -> DataFrame:
    """The minute report with its history from the archive, continued from the topic at a switch-over time."""
    root = work_dir(spark, "switch-over")
    before = F.concat("dt", "hr", "mi") < F.date_format(F.lit(SWITCH_OVER).cast("timestamp"), "yyyyMMddHHmm")
    history = minute_rows(read_table(spark, base, "txn_archive").where(before), "from_archive")
    report = KeyedTable(spark, f"{root}/report", REPORT + ", from_archive BIGINT, from_topic BIGINT", KEYS)
    report.create(history.withColumn("from_topic", F.lit(0).cast("bigint")), note="-1")
    topic = jobs.table_stream(spark, base, "txn_messages").where(F.col("broker_time") >= F.lit(SWITCH_OVER).cast("timestamp"))
    jobs.decoded_log_job(topic, f"{root}/log", f"{root}/quarantine", f"{root}/log-checkpoint")
    continued_report_job(report, jobs.log_stream(spark, f"{root}/log", files_per_batch), f"{root}/checkpoint")
    return report.read()


_MINUTE = "make_timestamp(epoch_us(transaction_time) - epoch_us(transaction_time) % 60000000)"
CONSUMER_GROUP_TAKEOVER_SQL = DECODED_CTE.replace("txn_messages", """(
    SELECT f.* FROM feed_messages f LEFT JOIN (
      SELECT DISTINCT ON (topic, topic_partition) * FROM group_commits WHERE group_id = 'report-job'
      ORDER BY topic, topic_partition, commit_seq DESC) c USING (topic, topic_partition)
    WHERE c.next_offset IS NULL OR f.msg_offset >= c.next_offset)""") + f""",
fresh AS (SELECT account_id, {_MINUTE} AS window_time, count(amount) AS n,
                 sum(amount::DECIMAL(38,10))::DOUBLE AS a, count(*) AS added
          FROM ok WHERE account_id IS NOT NULL GROUP BY 1, 2),
stored AS (SELECT DISTINCT ON (account_id, window_time) * FROM account_aggregation),
both_sides AS (SELECT account_id, window_time, coalesce(total_number, 0) + n AS number,
                      CASE WHEN total_amount IS NULL THEN a ELSE total_amount + coalesce(a, 0) END AS amount,
                      total_number, total_amount, average_amount, coalesce(added, 0) AS added
               FROM stored FULL JOIN fresh USING (account_id, window_time))
SELECT account_id, window_time, CASE WHEN added = 0 THEN total_number ELSE number END AS total_number,
       CASE WHEN added = 0 THEN total_amount ELSE amount END AS total_amount,
       CASE WHEN added = 0 THEN average_amount WHEN number > 0 THEN amount / number END AS average_amount, added
FROM both_sides
"""
ARCHIVE_THEN_TOPIC_REPORT_SQL = DECODED_CTE + f""",
sides AS (SELECT account_id, transaction_time, amount, 1 AS a, 0 AS t FROM txn_archive WHERE dt || hr || mi < '202403080000'
          UNION ALL SELECT account_id, transaction_time, amount, 0, 1 FROM ok WHERE broker_time >= TIMESTAMP '2024-03-08 00:00:00')
SELECT account_id, {_MINUTE} AS window_time, count(amount) AS total_number,
       sum(amount::DECIMAL(38,10))::DOUBLE AS total_amount,
       sum(amount::DECIMAL(38,10))::DOUBLE / count(amount) AS average_amount,
       sum(a)::BIGINT AS from_archive, sum(t)::BIGINT AS from_topic
FROM sides WHERE account_id IS NOT NULL AND transaction_time IS NOT NULL GROUP BY 1, 2
"""
