"""Structured Streaming jobs: the report, activity, release, archive and ingestion jobs.

Every job is a function from a streaming DataFrame to a started query (or
to the streaming DataFrame it would write), built from the same operators as
the batch plans. Offsets, file lists and aggregation state live in the
query's checkpoint, so a stopped job restarted on the same checkpoint goes
on exactly where the last committed micro-batch ended: nothing is lost and
nothing is counted twice, as long as the sink is idempotent per epoch (the
file sink's commit log, a per-epoch changelog folder, or an upsert).

Event-time rules: a watermark of ``delay + lateness`` keeps a window's state
until its allowed lateness has passed. In ``update`` mode every late row
re-emits its window's revised value into an upsert sink, so the sink
converges to the final value per key and window. In ``append`` mode a window
is emitted once, when the watermark passes its end.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from eventide.functions.time import MAX_MS, duration_ms, spark_interval, window_start_ms
from eventide.operators import crawl as cr
from eventide.operators.decode import decode_transactions
from eventide.operators.reports import money_sum
from eventide.sinks.changelog import changelog_writer


# ---------------------------------------------------------------- sources

def table_stream(spark: SparkSession, base: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream ``<base>/<name>.parquet`` (a file, or a folder of files) from its first file on."""
    path = f"{base.rstrip('/')}/{name}.parquet"
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if os.path.isdir(path) or "://" in path:
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(base)


def folder_stream(spark: SparkSession, path: str, schema,
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream every Parquet file that appears in ``path``."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


def run_until_done(writer: DataStreamWriter) -> StreamingQuery:
    """Process everything available now (in as many batches as needed), then stop."""
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return query


# ---------------------------------------------------------------- watermarks

def bounded_watermark(df: DataFrame, time: str, delay: str | int,
                      lateness: str | int = 0) -> DataFrame:
    """Tolerate disorder up to ``delay``, and keep windows ``lateness`` longer."""
    return df.withWatermark(time, spark_interval(duration_ms(delay) + duration_ms(lateness)))


def ascending_watermark(df: DataFrame, time: str) -> DataFrame:
    """Event times are expected in order: no tolerated disorder."""
    return df.withWatermark(time, "0 seconds")


def with_event_time(df: DataFrame, ms: str, out: str = "event_ts") -> DataFrame:
    """Add a TIMESTAMP event-time column from epoch milliseconds."""
    return df.withColumn(out, F.timestamp_millis(F.col(ms)))


# ---------------------------------------------------------------- report job

def report_stream(txns: DataFrame, size: str | int = "1 minute", delay: str | int = "5 seconds",
                  lateness: str | int = 0, bounds: bool = True) -> DataFrame:
    """Per-account window statistics of a transaction stream (count, sum, average)."""
    wm = bounded_watermark(txns.where(F.col("transaction_time").isNotNull()),
                           "transaction_time", delay, lateness)
    agg = (wm.groupBy("account_id", F.window("transaction_time", spark_interval(size)).alias("w"))
             .agg(F.count("amount").alias("total_number"), money_sum("amount").alias("total_amount")))
    cols = [F.col("account_id"), F.col("w.start").alias("window_time")]
    if bounds:
        cols += [F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end")]
    return agg.select(*cols, "total_number", "total_amount",
                      (F.col("total_amount") / F.col("total_number")).alias("average_amount"))


IDENTITY = ["topic", "topic_partition", "msg_offset"]
_MESSAGE = "topic STRING, topic_partition INT, msg_offset BIGINT, broker_time TIMESTAMP"
LOG_SCHEMA = _MESSAGE + ", account_id STRING, transaction_time TIMESTAMP, amount DOUBLE"
QUARANTINE_SCHEMA = _MESSAGE + ", value_text STRING, error STRING"
VALUES_SCHEMA = _MESSAGE + ", value_text STRING"


def append_new_messages(rows: DataFrame, path: str, schema: str) -> None:
    """Append each message that the Parquet folder ``path`` doesn't hold yet, once.

    Copies of a message share their ``broker_time``, so only the folder's rows
    of the same time range are read (row groups outside it are skipped). A
    micro-batch that is replayed after a failure finds its own rows and adds
    only what is missing.
    """
    low, high = rows.agg(F.min("broker_time"), F.max("broker_time")).first()
    if low is None:
        return
    held = (rows.sparkSession.read.schema(schema).parquet(path)
            .where(F.col("broker_time").between(low, high)).select(*IDENTITY, "broker_time"))
    (rows.dropDuplicates(IDENTITY).join(held, [*IDENTITY, "broker_time"], "left_anti")
     .select(*[part.split()[0] for part in schema.split(", ")])
     .write.mode("append").parquet(path))


def started(writer: DataStreamWriter, once: bool, interval: str) -> StreamingQuery:
    """Process what is there and stop, or go on every ``interval``."""
    return run_until_done(writer) if once else writer.trigger(processingTime=interval).start()


def _tasks(df: DataFrame) -> int:
    """Tasks that write files. Given a number, Spark doesn't merge small partitions: files, not bytes, take the time."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))


def create_folder(spark: SparkSession, path: str, schema: str) -> None:
    """Give a folder its schema, so that it can be read before the first row."""
    spark.createDataFrame([], schema).write.mode("append").parquet(path)


def decoded_log_job(messages: DataFrame, log: str, quarantine: str, checkpoint: str,
                    once: bool = True, interval: str = "5 seconds") -> StreamingQuery:
    """Decode a topic once into a log of transactions that feeds every other job.

    Each message is logged once, however often and late it was delivered:
    copies are found by identity, not by a watermark, so no partition can lag
    too far. Undecodable messages go to ``quarantine`` in the same pass.
    """
    keep = [*IDENTITY, "broker_time", "msg_value"]
    create_folder(messages.sparkSession, log, LOG_SCHEMA)
    create_folder(messages.sparkSession, quarantine, QUARANTINE_SCHEMA)

    def write(batch: DataFrame, _epoch: int) -> None:
        typed = decode_transactions(batch.select(*keep), keep=keep).persist()
        append_new_messages(typed.where("error IS NULL"), log, LOG_SCHEMA)
        bad = typed.where("error IS NOT NULL").withColumn("value_text", F.col("msg_value").cast("string"))
        append_new_messages(bad, quarantine, QUARANTINE_SCHEMA)
        typed.unpersist()

    return started(messages.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint),
                    once, interval)


def log_stream(spark: SparkSession, log: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Transactions of a decoded log as a stream, each message once."""
    return folder_stream(spark, log, LOG_SCHEMA, max_files_per_trigger)


def minute_report_job(txns: DataFrame, write: Callable[[DataFrame, int], None], checkpoint: str,
                      delay: str | int = "5 seconds", once: bool = True,
                      interval: str = "5 seconds") -> StreamingQuery:
    """Upsert the minute report through ``write``; update mode, restartable.

    ``write`` takes a batch and its epoch: ``changelog_writer``,
    ``jdbc_upsert_writer`` or a function of your own that can repeat an epoch.
    ``delay`` bounds both the tolerated disorder and the state kept: a
    window's state is dropped once the newest event time passes its end by
    ``delay``. Runs every ``interval`` when live.
    """
    report = report_stream(txns.where(F.col("account_id").isNotNull()), "1 minute", delay)
    return started(report.writeStream.outputMode("update").foreachBatch(write)
                    .option("checkpointLocation", checkpoint), once, interval)


# ---------------------------------------------------------------- activity job

def activity_stream(txns: DataFrame, size: str | int = "10 seconds", delay: str | int = "5 seconds",
                    lateness: str | int = "5 seconds") -> DataFrame:
    """Per-account window row counts and totals, revised by late rows until lateness ends."""
    wm = bounded_watermark(txns.where(F.col("account_id").isNotNull()), "transaction_time",
                           delay, lateness)
    return (wm.groupBy("account_id", F.window("transaction_time", spark_interval(size)).alias("w"))
              .agg(F.count(F.lit(1)).alias("total_number"), money_sum("amount").alias("total_amount"))
              .select("account_id", F.col("w.start").alias("window_start"),
                      F.col("w.end").alias("window_end"), "total_number", "total_amount"))


def activity_job(txns: DataFrame, write: Callable[[DataFrame, int], None], checkpoint: str,
                 delay: str | int = "5 seconds", once: bool = True,
                 interval: str = "5 seconds") -> StreamingQuery:
    """Upsert ten-second account activity through ``write``, such as ``changelog_writer`` or ``kv_writer``."""
    return started(activity_stream(txns, delay=delay).writeStream.outputMode("update").foreachBatch(write)
                    .option("checkpointLocation", checkpoint), once, interval)


# ---------------------------------------------------------------- release job

def window_release_stream(txns: DataFrame, size: str | int = 10, delay: str | int = 5,
                          lateness: str | int = 3) -> DataFrame:
    """Hold transactions until their window closes, then emit one unit accumulator each."""
    wm = bounded_watermark(txns.where(F.col("transaction_time").isNotNull()),
                           "transaction_time", delay, lateness)
    held = F.collect_list(F.struct("account_id", "amount"))
    grouped = (wm.groupBy(F.window("transaction_time", spark_interval(size)).alias("w"),
                          F.pmod(F.xxhash64("account_id", "transaction_time", "amount"), F.lit(64))
                          .alias("_salt"))
                 .agg(held.alias("_rows")))
    return (grouped.select(F.col("w.start").alias("window_start"), F.explode("_rows").alias("r"))
                   .select(F.col("r.account_id").alias("account_id"), "window_start",
                           F.col("r.amount").alias("total_amount"),
                           F.lit(1).cast("bigint").alias("total_number")))


# ---------------------------------------------------------------- archive job

def archive_rows(decoded: DataFrame) -> DataFrame:
    """Decoded transactions with the UTC day, hour and minute of their arrival."""
    us = F.unix_micros("broker_time")
    day = F.date_add(F.lit("1970-01-01").cast("date"), F.floor(us / 86_400_000_000).cast("int"))
    minute_of_day = F.floor(F.pmod(us, F.lit(86_400_000_000)) / 60_000_000).cast("int")
    extra = [c for c in ("_salt",) if c in decoded.columns]
    return decoded.select(
        "account_id", "transaction_time", "amount", *extra,
        F.date_format(day, "yyyyMMdd").alias("dt"),
        F.lpad((minute_of_day / 60).cast("int").cast("string"), 2, "0").alias("hr"),
        F.lpad(F.pmod(minute_of_day, F.lit(60)).cast("string"), 2, "0").alias("mi"))


def archive_job(decoded: DataFrame, out: str, checkpoint: str, once: bool = True,
                files_per_folder: int = 1) -> StreamingQuery:
    """Archive decoded transactions as Parquet in dt/hr/mi folders of arrival time.

    Rows are shuffled by folder (plus a small hash salt) before the sink, so a
    micro-batch writes ``files_per_folder`` files per minute folder instead of
    one per task and folder, and a hot minute is still split across tasks.
    """
    rows = archive_rows(decoded.withColumn(
        "_salt", F.pmod(F.xxhash64("topic_partition", "msg_offset"), F.lit(files_per_folder))))
    rows = rows.repartition(_tasks(rows), "dt", "hr", "mi", "_salt").drop("_salt")
    writer = (rows.writeStream.format("parquet").partitionBy("dt", "hr", "mi")
              .option("path", out).option("checkpointLocation", checkpoint))
    if once:
        return run_until_done(writer)
    return writer.trigger(processingTime="1 minute").start()


def fan_out_jobs(decoded: DataFrame, archive_out: str, activity_log: str, checkpoints: tuple[str, str],
                 delay: str | int = "5 seconds") -> tuple[StreamingQuery, StreamingQuery]:
    """One decoded log, two queries with a checkpoint each: archive and activity."""
    q1 = archive_job(decoded, archive_out, checkpoints[0])
    return q1, activity_job(decoded, changelog_writer(activity_log), checkpoints[1], delay)


# ---------------------------------------------------------------- ingestion job

def heartbeat_ticks(spark: SparkSession, interval: str | int = "10 seconds") -> DataFrame:
    """A live tick every ``interval`` as envelopes tagged 'heartbeat' (never written out)."""
    every_s = max(1, duration_ms(interval) // 1000)
    rate = spark.readStream.format("rate").option("rowsPerSecond", "1").load()
    return tick_envelopes(rate.where(F.pmod("value", F.lit(every_s)) == 0)
                              .select(F.floor(F.unix_micros("timestamp") / 1000).cast("bigint")
                                      .alias("event_time")))


def tick_envelopes(ticks: DataFrame) -> DataFrame:
    """Shape ``event_time`` ticks as envelopes with the heartbeat tag and no path or payload."""
    return ticks.select(F.lit(None).cast("bigint").alias("arrival_seq"),
                        F.lit(cr.HEARTBEAT_TAG).alias("schema_tag"), "event_time",
                        F.lit(None).cast("string").alias("bucket_path"),
                        F.lit(None).cast("string").alias("data_json"))


def ingestion_stream(envelopes: DataFrame, ticks: DataFrame | None = None,
                     size: str | int = "30 seconds", delay: str | int = "30 seconds",
                     tag: str = cr.EXPECTED_TAG, salts: int = 16) -> DataFrame:
    """Envelopes released when their path's window closes: path, payload, window, arrival.

    Union first, watermark second, so ticks move the one shared watermark;
    the tag filter sits inside the window aggregate, after event-time handling.
    """
    merged = envelopes.select(*cr.ENVELOPE_COLUMNS)
    if ticks is not None:
        merged = merged.unionByName(ticks)
    timed = bounded_watermark(with_event_time(merged, "event_time"), "event_ts", delay)
    released = cr.release_on_close(timed, "bucket_path", "event_ts", size,
                                   cr.tag_matches("schema_tag", tag),
                                   ["arrival_seq", "data_json"], salts=salts, salt_by="arrival_seq")
    return released.select("bucket_path", "data_json", "window_start", "arrival_seq")


RELEASED_SCHEMA = "bucket_path STRING, data_json STRING, window_start TIMESTAMP, arrival_seq BIGINT"


def ingestion_job(envelopes: DataFrame, released: str, out: str, checkpoint: str,
                  ticks: DataFrame | None = None, max_lines: int = 100_000, once: bool = True,
                  roll_interval: str = "10 seconds", tag: str = cr.EXPECTED_TAG,
                  delay: str | int = "30 seconds", files_per_path: int = 4) -> tuple[StreamingQuery, StreamingQuery]:
    """Land released payloads as lines under their bucket path parts, each exactly once.

    Payloads of closed windows go to the Parquet table ``released`` as they are,
    line breaks and nulls included; a second query lands that table as text
    files below ``out``. A micro-batch writes up to ``files_per_path`` files for
    a path, so a hot path is still split. Both sinks commit each micro-batch's
    files in their log; readers see only committed files, so a stopped run's
    partial files are never read and a restart rewrites that batch once.
    """
    rows = ingestion_stream(envelopes, ticks, tag=tag, delay=delay)
    first = started(rows.writeStream.format("parquet").option("path", released)
                     .option("checkpointLocation", f"{checkpoint}/release"), once, roll_interval)
    lines = folder_stream(envelopes.sparkSession, released, RELEASED_SCHEMA).repartition(
        _tasks(envelopes), "bucket_path", F.pmod("arrival_seq", F.lit(files_per_path))).select(
        F.coalesce("data_json", F.lit("")).alias("value"), *cr.split_bucket_path("bucket_path"))
    second = started(lines.writeStream.format("text").partitionBy(*cr.PATH_PARTS).option("path", out)
                      .option("maxRecordsPerFile", str(max_lines))
                      .option("checkpointLocation", f"{checkpoint}/lines"), once, roll_interval)
    return first, second


def flush_ticks(spark: SparkSession, envelopes: DataFrame, folder: str,
                size: str | int = "30 seconds", delay: str | int = "30 seconds") -> None:
    """Write one tick past every window of a finite input so a backfill closes them all.

    The tick's time is ``max(event_time) + size + delay + 1`` ms, computed by
    Spark over the whole input. Never reuse such a checkpoint for live data.
    """
    end = F.max("event_time") + F.lit(duration_ms(size) + duration_ms(delay) + 1)
    ticks = envelopes.agg(end.alias("event_time")).where(F.col("event_time").isNotNull())
    tick_envelopes(ticks).write.mode("append").parquet(folder)



# ---------------------------------------------------------------- text job

def delimited_sums_stream(lines: DataFrame, size: str | int = "2 minutes") -> tuple[DataFrame, DataFrame]:
    """Parsed line stream into (two-minute sums, quarantined lines).

    The watermark is ascending (no tolerated disorder). Sums are BIGINT
    totals of the epoch-ms field per label and window, with their
    ``'label: total'`` result line.
    """
    from eventide.operators.delimited import format_result, parse_delimited
    parsed = parse_delimited(lines)
    bad = parsed.where(F.col("error").isNotNull()).select("line_no", "line_text", "error")
    # A streaming watermark starts at the epoch, so times before 1970 would
    # count as late. Only the watermark sees a copy that is shifted forward and
    # kept within the timestamp range; sums are grouped by the true window.
    clock = F.greatest(F.least(F.col("event_ms"), F.lit(MAX_MS - EPOCH_SHIFT_MS)), F.lit(-EPOCH_SHIFT_MS))
    start_ms = window_start_ms(F.greatest(F.least("event_ms", F.lit(MAX_MS)), F.lit(-MAX_MS)), size)
    ok = parsed.where(F.col("error").isNull()).select(
        "*", F.timestamp_millis(clock + F.lit(EPOCH_SHIFT_MS)).alias("event_ts"),
        F.when(F.col("event_ms").between(-MAX_MS, MAX_MS), F.timestamp_millis(start_ms)).alias("window_start"))
    sums = (ascending_watermark(ok, "event_ts")
            .groupBy("record", "window_start", F.window("event_ts", spark_interval(size)).alias("w"))
            .agg(F.sum("event_ms").alias("total"))
            .select("record", "window_start", "total", format_result("record", "total").alias("result")))
    return sums, bad


# The watermark tells times from the year 1422 on apart; earlier ones share its first instant.
EPOCH_SHIFT_MS = 200_000 * 86_400_000


def delimited_sums_job(lines: DataFrame, changelog: str, quarantine: str, checkpoint: str,
                       size: str | int = "2 minutes") -> None:
    """Run the text job: sums upserted per epoch, bad lines to their own folder."""
    sums, bad = delimited_sums_stream(lines, size)
    run_until_done(bad.writeStream.format("parquet").option("path", quarantine)
                   .option("checkpointLocation", checkpoint + "-quarantine"))
    run_until_done(sums.writeStream.outputMode("update").foreachBatch(changelog_writer(changelog))
                   .option("checkpointLocation", checkpoint))


# ---------------------------------------------------------------- topic read

def topic_read_job(topic: DataFrame, out: str, checkpoint: str, once: bool = True,
                   interval: str = "5 seconds") -> StreamingQuery:
    """Read a topic from its earliest offsets as text values into Parquet, once per message.

    Consumed offsets (or files) live in the checkpoint, so a restart resumes
    after the last committed batch.
    """
    create_folder(topic.sparkSession, out, VALUES_SCHEMA)

    def write(batch: DataFrame, _epoch: int) -> None:
        append_new_messages(batch.select(*IDENTITY, "broker_time", F.col("msg_value").cast("string").alias("value_text")),
                            out, VALUES_SCHEMA)

    return started(topic.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint), once, interval)
