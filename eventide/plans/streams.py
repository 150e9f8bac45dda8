"""Queries that run the streaming jobs end to end over stored tables.

Each query streams a table with an ``availableNow`` trigger (every file
present now, then stop), writes through the job's real sink into a fresh
folder below the session's checkpoint root, and returns what a reader of
that sink sees. The same job functions run live with a processing-time
trigger against a topic or a landing folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions.time import duration_ms
from eventide.operators.process_window import running_totals
from eventide.session import work_dir
from eventide.sinks import files
from eventide.sinks.changelog import changelog_writer, latest_per_key, read_changelog
from eventide.sinks.epochs import epoch_writer, read_epochs
from eventide.sinks.stored import KeyedTable
from eventide.sources.tables import read_table
from eventide.streaming import jobs
from eventide.streaming.windows import closing_time, process_window_job, time_span

REPORT_KEYS = ["account_id", "window_time"]
TICK_SCHEMA = "arrival_seq BIGINT, schema_tag STRING, event_time BIGINT, bucket_path STRING, data_json STRING"


def crawl_result_ingestion_stream(spark: SparkSession, base: str, files_per_batch: int | None = None) -> DataFrame:
    """The ingestion as a stream: 30 s windows per path, heartbeat flush, text file sink.

    The closing tick is written once all input has been read, and the delay covers
    all of the input's times. So no row is lost, however the files are split into
    batches. Returns the payloads as written, one row each, whatever line breaks
    they hold.
    """
    root = work_dir(spark, "crawl-stream")
    env = jobs.table_stream(spark, base, "crawl_envelopes", files_per_batch)
    times = read_table(spark, base, "crawl_envelopes", ["event_time"])
    delay, _ = time_span(times, "event_time")
    jobs.create_folder(spark, f"{root}/ticks", TICK_SCHEMA)

    def run() -> None:
        jobs.ingestion_job(env, f"{root}/released", f"{root}/out", f"{root}/checkpoint",
                           ticks=jobs.folder_stream(spark, f"{root}/ticks", TICK_SCHEMA), delay=delay)

    run()
    jobs.flush_ticks(spark, times, f"{root}/ticks", delay=delay)
    run()
    return released_lines(spark, f"{root}/released")


def released_lines(spark: SparkSession, released: str) -> DataFrame:
    """Bucket path and payload of every row that the ingestion job has released."""
    rows = spark.read.schema(jobs.RELEASED_SCHEMA).parquet(released)
    return rows.select("bucket_path", F.col("data_json").alias("line"))


def heartbeat_window_flush(spark: SparkSession, base: str, interval: str = "10 seconds") -> DataFrame:
    """Rows released by data alone, then by heartbeat ticks once the input goes idle.

    Phase one streams every envelope; windows within the watermark delay of
    the newest event stay open. Phase two feeds only ticks, ``interval``
    apart, on the same checkpoint until every window has closed. Returns each
    released envelope with ``released_by`` = 'data' or 'heartbeat'.
    """
    root = work_dir(spark, "heartbeat")
    env = jobs.table_stream(spark, base, "crawl_envelopes")
    spark.createDataFrame([], TICK_SCHEMA).write.mode("append").parquet(f"{root}/ticks")
    ticks = jobs.folder_stream(spark, f"{root}/ticks", TICK_SCHEMA)

    def run(phase: str) -> None:
        released = jobs.ingestion_stream(env, ticks).withColumn("released_by", F.lit(phase))
        jobs.run_until_done(released.writeStream.format("parquet").option("path", f"{root}/rows")
                            .option("checkpointLocation", f"{root}/checkpoint"))

    run("data")
    # Ticks every interval after the newest event, until past the last window's close.
    step = duration_ms(interval)
    horizon = duration_ms("30 seconds") * 2 + step
    newest = read_table(spark, base, "crawl_envelopes", ["event_time"]).agg(F.max("event_time").alias("m"))
    tick_times = newest.where(F.col("m").isNotNull()).select(
        F.explode(F.sequence(F.col("m") + F.lit(step), F.col("m") + F.lit(horizon), F.lit(step)))
         .alias("event_time"))
    jobs.tick_envelopes(tick_times).write.mode("append").parquet(f"{root}/ticks")
    run("heartbeat")
    rows = spark.read.parquet(f"{root}/rows")
    return rows.select("bucket_path", "window_start", "arrival_seq", F.col("data_json").alias("line"),
                       "released_by")


#: Event times trail arrival by hours, so backfills wait a day: then their result
#: doesn't depend on how the input is cut into batches.
BACKFILL_DELAY = "1 day"


def _decoded_topic(spark: SparkSession, base: str, root: str) -> DataFrame:
    """Decode the landed topic once into a log below ``root``; the log as a stream."""
    topic = jobs.table_stream(spark, base, "txn_messages")
    jobs.decoded_log_job(topic, f"{root}/log", f"{root}/quarantine", f"{root}/log-checkpoint")
    return jobs.log_stream(spark, f"{root}/log")


STORED_REPORT = ("account_id STRING, window_time TIMESTAMP, window_start TIMESTAMP, window_end TIMESTAMP, "
                 "total_number BIGINT, total_amount DOUBLE, average_amount DOUBLE")


def minute_report_to_table(spark: SparkSession, base: str) -> DataFrame:
    """The report job end to end: topic stream, decode, quarantine, minute report, upsert into the stored table."""
    root = work_dir(spark, "report-job")
    table = KeyedTable(spark, f"{root}/table", STORED_REPORT, REPORT_KEYS)
    table.create(read_table(spark, base, "account_aggregation"))
    decoded = _decoded_topic(spark, base, root)
    jobs.minute_report_job(decoded, table.write, f"{root}/checkpoint", delay=BACKFILL_DELAY)
    return table.read()


RUNNING_TOTALS = ("account_id STRING, window_start TIMESTAMP, position BIGINT, transaction_time TIMESTAMP, "
                  "amount DOUBLE, running_amount DOUBLE")


def process_window_stream(spark: SparkSession, base: str, files_per_batch: int | None = None) -> DataFrame:
    """User code on the transaction stream: running totals within each account's ten-second windows."""
    root = work_dir(spark, "window-code")
    _decoded_topic(spark, base, root)
    delay, latest = time_span(spark.read.schema(jobs.LOG_SCHEMA).parquet(f"{root}/log"), "transaction_time")
    ticks = f"{root}/ticks"
    jobs.create_folder(spark, ticks, jobs.LOG_SCHEMA)

    def run() -> None:
        rows = jobs.log_stream(spark, f"{root}/log", files_per_batch).union(jobs.log_stream(spark, ticks))
        process_window_job(rows.drop("broker_time"), running_totals, RUNNING_TOTALS, epoch_writer(f"{root}/totals"),
                           f"{root}/checkpoint", "account_id", "transaction_time", "10 seconds", delay, "msg_offset",
                           frames=False)

    run()
    end = F.timestamp_millis(F.lit(closing_time(latest, "10 seconds", delay)))
    spark.range(1).select(*[(end if c == "transaction_time" else F.lit(None)).cast(t).alias(c) for c, t in (
        part.split() for part in jobs.LOG_SCHEMA.split(", "))]).write.mode("append").parquet(ticks)
    run()
    return read_epochs(spark, f"{root}/totals", RUNNING_TOTALS)


def transaction_archive_to_parquet(spark: SparkSession, base: str) -> DataFrame:
    """The archive job end to end: topic stream, decode, Parquet in dt/hr/mi folders; read back."""
    root = work_dir(spark, "archive-job")
    decoded = _decoded_topic(spark, base, root)
    jobs.archive_job(decoded, f"{root}/archive", f"{root}/checkpoint")
    return files.read_archive(spark, f"{root}/archive")


def archive_and_activity_fan_out(spark: SparkSession, base: str) -> DataFrame:
    """One decoded stream into an archive and ten-second activity; the activity rows."""
    root = work_dir(spark, "fan-out")
    decoded = _decoded_topic(spark, base, root)
    jobs.fan_out_jobs(decoded, f"{root}/archive", f"{root}/activity",
                      (f"{root}/archive-checkpoint", f"{root}/activity-checkpoint"), delay=BACKFILL_DELAY)
    log = read_changelog(spark, f"{root}/activity")
    return latest_per_key(log, ["account_id", "window_start"]).select(
        "account_id", "window_start", "window_end")


# DuckDB statements of the same results (decoding as in the topic queries).
def _sql():
    from eventide.plans.messages import DECODED_CTE
    new = """
new AS (SELECT account_id, w AS window_time, w AS window_start, w + INTERVAL 1 MINUTE AS window_end,
               count(amount) AS total_number, sum(amount::DECIMAL(38,10))::DOUBLE AS total_amount,
               sum(amount::DECIMAL(38,10))::DOUBLE / count(amount) AS average_amount
        FROM (SELECT account_id, amount,
                     make_timestamp(epoch_us(transaction_time) - epoch_us(transaction_time) % 60000000) AS w
              FROM ok WHERE account_id IS NOT NULL)
        GROUP BY 1, 2),
stored AS (SELECT DISTINCT ON (account_id, window_time) * FROM account_aggregation)"""
    report = DECODED_CTE + "," + new + """
SELECT * FROM stored s WHERE NOT EXISTS
  (SELECT 1 FROM new n WHERE n.account_id = s.account_id AND n.window_time = s.window_time)
UNION ALL SELECT * FROM new
"""
    archive = DECODED_CTE + """
SELECT account_id, transaction_time, amount, strftime(broker_time, '%Y%m%d') AS dt,
       strftime(broker_time, '%H') AS hr, strftime(broker_time, '%M') AS mi
FROM ok
"""
    activity = DECODED_CTE + """
SELECT DISTINCT account_id,
       make_timestamp(epoch_us(transaction_time) - epoch_us(transaction_time) % 10000000) AS window_start,
       make_timestamp(epoch_us(transaction_time) - epoch_us(transaction_time) % 10000000 + 10000000) AS window_end
FROM ok WHERE account_id IS NOT NULL
"""
    in_order = "PARTITION BY account_id, ws ORDER BY transaction_time, topic, topic_partition, msg_offset"
    totals = DECODED_CTE + f""",
kept AS (SELECT *, make_timestamp(epoch_us(transaction_time) - epoch_us(transaction_time) % 10000000) AS ws
         FROM ok WHERE account_id IS NOT NULL)
SELECT account_id, ws AS window_start, row_number() OVER ({in_order}) AS position, transaction_time, amount,
       sum(amount::DECIMAL(38,10)) OVER ({in_order} ROWS UNBOUNDED PRECEDING)::DOUBLE AS running_amount
FROM kept
"""
    return report, archive, activity, totals


(MINUTE_REPORT_TO_TABLE_SQL, TRANSACTION_ARCHIVE_TO_PARQUET_SQL, ARCHIVE_AND_ACTIVITY_FAN_OUT_SQL,
 PROCESS_WINDOW_STREAM_SQL) = _sql()


def account_activity_windows_stream(spark: SparkSession, base: str) -> DataFrame:
    """The activity job end to end: ten-second windows, 5 s delay plus 5 s lateness, update mode.

    Every firing (and every late revision) is upserted into a per-epoch
    changelog; the converged rows are each window's final count and total.
    """
    root = work_dir(spark, "activity-job")
    decoded = _decoded_topic(spark, base, root)
    jobs.activity_job(decoded, changelog_writer(f"{root}/changelog"), f"{root}/checkpoint", delay=BACKFILL_DELAY)
    final = latest_per_key(read_changelog(spark, f"{root}/changelog"), ["account_id", "window_start"])
    return final.select("account_id", "window_start", "window_end", "total_number", "total_amount")


def delimited_window_sums_stream(spark: SparkSession, base: str) -> DataFrame:
    """The text job as a stream: parse, quarantine, ascending watermark, upserted sums.

    The final sums are also written as ``result`` lines to a text folder.
    """
    root = work_dir(spark, "text-job")
    lines = jobs.table_stream(spark, base, "text_lines")
    jobs.delimited_sums_job(lines, f"{root}/changelog", f"{root}/quarantine", f"{root}/checkpoint")
    final = latest_per_key(read_changelog(spark, f"{root}/changelog"), ["record", "window_start"])
    final = final.select("record", "window_start", "total", "result")
    final.select("result").write.mode("append").text(f"{root}/results")
    return final
