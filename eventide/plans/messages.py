"""Queries over the landed transaction topic (``txn_messages``).

A landed topic holds each message once per delivery: a redelivered message
repeats its (topic, partition, offset) identity, while a producer retry is a
new message at a new offset. Every query here counts messages by identity.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions.time import epoch_ms, floor_hour
from eventide.operators import decode as dec
from eventide.operators import reports
from eventide.operators.trailing import trailing_totals
from eventide.session import work_dir
from eventide.sinks.kv import KeyValueClient, kv_writer
from eventide.sinks.stored import KeyedTable
from eventide.sources.tables import read_table
from eventide.sources.topic import declared_table

IDENTITY = ["topic", "topic_partition", "msg_offset"]


def landed_messages(spark: SparkSession, base: str, columns: list[str] | None = None) -> DataFrame:
    return read_table(spark, base, "txn_messages", columns)


def decoded_messages(spark: SparkSession, base: str,
                     extra: tuple[str, ...] = ()) -> DataFrame:
    """Every distinct message decoded, with its error kind.

    Decodes before removing repeated deliveries: copies decode identically,
    and the de-duplicating shuffle then moves narrow typed rows, not raw values.
    """
    cols = list(dict.fromkeys(IDENTITY + list(extra) + ["msg_value"]))
    raw = landed_messages(spark, base, cols)
    keep = [c for c in cols if c != "msg_value"]
    return dec.distinct_messages(dec.decode_transactions(raw, keep=keep))


def decoded_transactions(spark: SparkSession, base: str,
                         extra: tuple[str, ...] = ()) -> DataFrame:
    """Decoded rows of distinct messages that carry no error."""
    return decoded_messages(spark, base, extra).where(F.col("error").isNull())


def decode_transactions(spark: SparkSession, base: str) -> DataFrame:
    """Every distinct message as one canonical typed row with its error kind."""
    return decoded_messages(spark, base).select(
        "topic_partition", "msg_offset", "account_id", "transaction_time", "amount", "error")


def distinct_messages(spark: SparkSession, base: str) -> DataFrame:
    """The landed topic with repeated deliveries removed, all columns unchanged."""
    return dec.distinct_messages(landed_messages(spark, base))


def topic_value_read(spark: SparkSession, base: str) -> DataFrame:
    """Each distinct message's partition, offset, arrival time and UTF-8 value text."""
    raw = landed_messages(spark, base, IDENTITY + ["broker_time", "msg_value"])
    return (dec.distinct_messages(
                raw.select(*IDENTITY, "broker_time",
                           dec.message_text(F.col("msg_value")).alias("value_text")))
            .select("topic_partition", "msg_offset", "broker_time", "value_text"))


def message_quarantine(spark: SparkSession, base: str) -> DataFrame:
    """Messages that cannot be decoded, with their raw text and error kind."""
    raw = landed_messages(spark, base, IDENTITY + ["broker_time", "msg_value"])
    typed = dec.decode_transactions(raw, keep=IDENTITY + ["broker_time", "msg_value"])
    bad = typed.where(F.col("error").isNotNull())
    return (dec.distinct_messages(bad)
            .select("topic_partition", "msg_offset", "broker_time",
                    dec.message_text(F.col("msg_value")).alias("value_text"), "error"))


def message_error_summary(spark: SparkSession, base: str) -> DataFrame:
    """Distinct messages per broker hour and decode outcome ('ok' or the error kind)."""
    msgs = decoded_messages(spark, base, ("broker_time",))
    return (msgs.groupBy(floor_hour("broker_time").alias("broker_hour"),
                         F.coalesce(F.col("error"), F.lit("ok")).alias("outcome"))
                .agg(F.count(F.lit(1)).alias("messages")))


def arrival_lag_by_hour(spark: SparkSession, base: str) -> DataFrame:
    """How far event times trail arrival, per broker hour, in milliseconds."""
    txns = decoded_transactions(spark, base, ("broker_time",))
    lag = (epoch_ms("broker_time") - epoch_ms("transaction_time"))
    return (txns.groupBy(floor_hour("broker_time").alias("broker_hour"))
                .agg(F.count(F.lit(1)).alias("messages"),
                     F.max(lag).alias("max_lag_ms"),
                     F.min(lag).alias("min_lag_ms"),
                     F.avg(lag).alias("avg_lag_ms")))


def message_account_report(spark: SparkSession, base: str) -> DataFrame:
    """The minute report straight from the topic, both dialects decoded."""
    txns = decoded_transactions(spark, base).where(F.col("account_id").isNotNull())
    return reports.account_report(txns, "1 minute")


def account_activity_windows(spark: SparkSession, base: str) -> DataFrame:
    """Per account, each ten-second window with its row count and total (final values)."""
    txns = decoded_transactions(spark, base).where(F.col("account_id").isNotNull())
    return reports.window_reduce(txns, "10 seconds")


TOTALS_SCHEMA = "account_id STRING, window_start TIMESTAMP, total_number BIGINT, total_amount DOUBLE"


def account_totals_to_kv(spark: SparkSession, base: str,
                         client_factory: Callable[[], KeyValueClient] | None = None) -> DataFrame:
    """Per account, the count and total of its newest ten-second window, as a key-value store holds them.

    The entries go to a stored table keyed by account; with ``client_factory``,
    also to its key-value store. Entries written again stay as they are.
    """
    txns = decoded_transactions(spark, base).where(F.col("account_id").isNotNull())
    windows = reports.window_reduce(txns, "10 seconds", with_end=False)
    store = KeyedTable(spark, work_dir(spark, "account-totals"), TOTALS_SCHEMA, ["account_id"])
    store.create(newest_window_per_account(windows))
    if client_factory:
        kv_writer(client_factory)(store.read(), 0)
    return store.read()


def newest_window_per_account(windows: DataFrame) -> DataFrame:
    """Keep each account's newest window; partial ``max_by`` runs before the shuffle."""
    newest = F.max_by(F.struct("window_start", "total_number", "total_amount"), "window_start")
    return (windows.groupBy("account_id").agg(newest.alias("w"))
                   .select("account_id", "w.window_start", "w.total_number", "w.total_amount"))


def retry_overcount_by_account(spark: SparkSession, base: str) -> DataFrame:
    """Per account, messages that repeat another one of their topic byte for byte, and their amounts.

    Such producer retries have offsets of their own, so the reports count them.
    Values are compared by digest, and copies are counted before accounts are.
    """
    raw = landed_messages(spark, base, IDENTITY + ["msg_value"]).withColumn("digest", F.sha2("msg_value", 256))
    typed = dec.decode_transactions(raw, keep=[*IDENTITY, "digest"]).where(F.col("error").isNull())
    sent = dec.distinct_messages(typed).groupBy("topic", "digest", "account_id", "amount").agg(F.count("*").alias("n"))
    again = sent.withColumn("again", F.when(F.col("n") > 1, F.col("amount") * (F.col("n") - 1)))
    return again.groupBy("account_id").agg(
        F.sum("n").alias("messages"), F.sum(F.col("n") - 1).alias("retries"),
        reports.money_sum("again").alias("retried_amount")).where("retries > 0")


def transaction_velocity(spark: SparkSession, base: str) -> DataFrame:
    """Every transaction with the count and total of its account's last 24 hours, to spot bursts."""
    txns = decoded_transactions(spark, base).where(F.col("account_id").isNotNull()).select(
        *IDENTITY, "account_id", "transaction_time", "amount")
    totals = trailing_totals(txns, 24 * 60)
    return txns.withColumn("at_ms", epoch_ms("transaction_time")).join(totals, ["account_id", "at_ms"]).select(
        *txns.columns, F.col("trailing_count").alias("count_24h"), F.col("trailing_amount").alias("amount_24h"))


def declared_table_scan(spark: SparkSession, base: str) -> DataFrame:
    """The topic seen through the declared snake_case table."""
    raw = landed_messages(spark, base, IDENTITY + ["msg_value"])
    scanned = declared_table(raw, keep=IDENTITY)
    return (dec.distinct_messages(scanned.where(F.col("is_object")))
            .select("topic_partition", "msg_offset", "account_id", "transaction_time", "amount"))


def declared_table_report(spark: SparkSession, base: str) -> DataFrame:
    """The minute report as the declared table sees the topic (table-dialect times only)."""
    return reports.account_report(declared_table_scan(spark, base), "1 minute")


# DuckDB statement of decoding, used as a common prefix by the SQL checks:
# ``decoded`` holds one row per distinct message with its error kind.
DECODED_CTE = r"""
WITH msgs AS (
  SELECT DISTINCT ON (topic, topic_partition, msg_offset)
         topic, topic_partition, msg_offset, broker_time, msg_value
  FROM txn_messages),
txt AS (
  SELECT *, CASE WHEN json_valid(decode(msg_value)) THEN decode(msg_value) END AS vj FROM msgs),
obj AS (
  SELECT *, CASE WHEN json_type(vj) = 'OBJECT' THEN json_keys(vj) END AS keys FROM txt),
fields AS (
  SELECT *,
    coalesce(list_contains(keys, 'account_id') OR list_contains(keys, 'transaction_time'), false) AS is_table,
    coalesce(len(list_filter(keys, lambda k: k NOT IN ('accountId', 'transactionTime', 'amount'))) > 0, false) AS unknown,
    json_extract_string(vj, '$.accountId') AS o_acc, json_extract_string(vj, '$.transactionTime') AS o_time,
    json_extract_string(vj, '$.account_id') AS t_acc, json_extract_string(vj, '$.transaction_time') AS t_time,
    trim(json_extract_string(vj, '$.amount')) AS a_txt
  FROM obj),
parsed AS (
  SELECT *,
    CASE WHEN is_table THEN
           CASE WHEN regexp_full_match(t_time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?')
                THEN make_timestamp((epoch_us(try_cast(t_time AS TIMESTAMP)) // 1000) * 1000) END
         ELSE
           CASE WHEN regexp_full_match(o_time, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
                THEN make_timestamp(trunc(try_cast(o_time AS DECIMAL(38,6)))::BIGINT * 1000) END
    END AS t,
    CASE WHEN is_table THEN t_acc ELSE o_acc END AS acc,
    CASE WHEN regexp_full_match(a_txt, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
         THEN try_cast(a_txt AS DOUBLE) END AS amt
  FROM fields),
decoded AS (
  SELECT topic, topic_partition, msg_offset, broker_time, msg_value, err AS error,
         CASE WHEN err IS NULL THEN acc END AS account_id,
         CASE WHEN err IS NULL THEN t END AS transaction_time,
         CASE WHEN err IS NULL THEN amt END AS amount
  FROM (SELECT *, CASE WHEN keys IS NULL THEN 'malformed'
                       WHEN NOT is_table AND unknown THEN 'unknown_field'
                       WHEN t IS NULL THEN 'bad_event_time' END AS err FROM parsed)),
ok AS (SELECT * FROM decoded WHERE error IS NULL)
"""

DECODE_TRANSACTIONS_SQL = DECODED_CTE + """
SELECT topic_partition, msg_offset, account_id, transaction_time, amount, error FROM decoded
"""
MESSAGE_ERROR_SUMMARY_SQL = DECODED_CTE + """
SELECT date_trunc('hour', broker_time) AS broker_hour, coalesce(error, 'ok') AS outcome, count(*) AS messages
FROM decoded GROUP BY 1, 2
"""
MESSAGE_QUARANTINE_SQL = DECODED_CTE + """
SELECT topic_partition, msg_offset, broker_time, decode(msg_value) AS value_text, error
FROM decoded WHERE error IS NOT NULL
"""
ARRIVAL_LAG_BY_HOUR_SQL = DECODED_CTE + """
SELECT date_trunc('hour', broker_time) AS broker_hour, count(*) AS messages,
       max(epoch_ms(broker_time) - epoch_ms(transaction_time)) AS max_lag_ms,
       min(epoch_ms(broker_time) - epoch_ms(transaction_time)) AS min_lag_ms,
       avg(epoch_ms(broker_time) - epoch_ms(transaction_time)) AS avg_lag_ms
FROM ok GROUP BY 1
"""
MESSAGE_ACCOUNT_REPORT_SQL = DECODED_CTE + """
SELECT account_id, w AS window_time, count(amount) AS total_number,
       sum(amount::DECIMAL(38,10))::DOUBLE AS total_amount,
       sum(amount::DECIMAL(38,10))::DOUBLE / count(amount) AS average_amount
FROM (SELECT account_id, amount,
             make_timestamp(epoch_us(transaction_time) - epoch_us(transaction_time) % 60000000) AS w
      FROM ok WHERE account_id IS NOT NULL)
GROUP BY 1, 2
"""
ACCOUNT_ACTIVITY_WINDOWS_SQL = DECODED_CTE + """
SELECT account_id, w AS window_start, w + INTERVAL 10 SECOND AS window_end, count(*) AS total_number,
       sum(amount::DECIMAL(38,10))::DOUBLE AS total_amount
FROM (SELECT account_id, amount,
             make_timestamp(epoch_us(transaction_time) - epoch_us(transaction_time) % 10000000) AS w
      FROM ok WHERE account_id IS NOT NULL)
GROUP BY 1, 2
"""
ACCOUNT_TOTALS_TO_KV_SQL = DECODED_CTE + """
SELECT account_id, w AS window_start, n AS total_number, s AS total_amount
FROM (SELECT *, row_number() OVER (PARTITION BY account_id ORDER BY w DESC) AS rn
      FROM (SELECT account_id, w, count(*) AS n, sum(amount::DECIMAL(38,10))::DOUBLE AS s
            FROM (SELECT account_id, amount,
                         make_timestamp(epoch_us(transaction_time) - epoch_us(transaction_time) % 10000000) AS w
                  FROM ok WHERE account_id IS NOT NULL)
            GROUP BY 1, 2))
WHERE rn = 1
"""
DISTINCT_MESSAGES_SQL = """
SELECT DISTINCT msg_offset, topic_partition, msg_key, msg_value, topic, broker_time, time_type FROM txn_messages
"""
TOPIC_VALUE_READ_SQL = """
SELECT DISTINCT topic_partition, msg_offset, broker_time, decode(msg_value) AS value_text FROM txn_messages
"""
DECLARED_TABLE_SCAN_SQL = DECODED_CTE + """
SELECT topic_partition, msg_offset, t_acc AS account_id,
       CASE WHEN regexp_full_match(t_time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\\.[0-9]+)?')
            THEN make_timestamp((epoch_us(try_cast(t_time AS TIMESTAMP)) // 1000) * 1000) END AS transaction_time,
       amt AS amount
FROM parsed WHERE keys IS NOT NULL
"""
DECLARED_TABLE_REPORT_SQL = DECODED_CTE + r""",
scan AS (
  SELECT t_acc AS account_id, amt AS amount,
         CASE WHEN regexp_full_match(t_time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?')
              THEN make_timestamp((epoch_us(try_cast(t_time AS TIMESTAMP)) // 1000) * 1000) END AS tt
  FROM parsed WHERE keys IS NOT NULL)
SELECT account_id, w AS window_time, count(amount) AS total_number,
       sum(amount::DECIMAL(38,10))::DOUBLE AS total_amount,
       sum(amount::DECIMAL(38,10))::DOUBLE / count(amount) AS average_amount
FROM (SELECT account_id, amount, make_timestamp(epoch_us(tt) - epoch_us(tt) % 60000000) AS w
      FROM scan WHERE tt IS NOT NULL)
GROUP BY 1, 2
"""
RETRY_OVERCOUNT_BY_ACCOUNT_SQL = DECODED_CTE + """,
numbered AS (SELECT *, row_number() OVER (PARTITION BY topic, msg_value) > 1 AS retry FROM ok)
SELECT account_id, count(*) AS messages, count(*) FILTER (WHERE retry) AS retries,
       sum(amount::DECIMAL(38,10)) FILTER (WHERE retry)::DOUBLE AS retried_amount
FROM numbered GROUP BY account_id HAVING count(*) FILTER (WHERE retry) > 0
"""
TRANSACTION_VELOCITY_SQL = DECODED_CTE + """
SELECT topic, topic_partition, msg_offset, account_id, transaction_time, amount,
       count(*) OVER day AS count_24h, (sum(amount::DECIMAL(28, 10)) OVER day)::DOUBLE AS amount_24h
FROM ok WHERE account_id IS NOT NULL
WINDOW day AS (PARTITION BY account_id ORDER BY transaction_time
               RANGE BETWEEN INTERVAL '23:59:59.999' PRECEDING AND CURRENT ROW)
"""
