"""Decoding and encoding transaction messages.

Two JSON dialects travel on the transaction topic:

* object dialect: ``{"accountId": ..., "transactionTime": <epoch ms>, "amount": ...}``;
  any other key is an error, as a strict object mapper would report;
* table dialect: ``{"account_id": ..., "transaction_time": "yyyy-MM-dd HH:mm:ss[.fff]",
  "amount": ...}`` (UTC); other keys are ignored, as a declared table ignores them.

An object holding ``account_id`` or ``transaction_time`` is table dialect.
Decoding is one projection of JVM expressions (``json_object_keys`` to validate
and classify, ``from_json`` with text fields to extract, ``try_cast`` to
coerce), so it stays inside whole-stage codegen and never raises: bad messages
get an ``error`` kind instead and can be routed to a quarantine.

Error kinds, first match wins: ``malformed`` (null value, or not a JSON
object), ``unknown_field`` (object dialect only), ``bad_event_time`` (time
missing, null or unparseable). Missing amounts and accounts are nulls, not
errors. On error the three data columns are null.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Keys of the object dialect, as the transaction record names them.
OBJECT_KEYS = ["accountId", "transactionTime", "amount"]
# Keys of the table dialect, as the declared table names its columns.
TABLE_KEYS = ["account_id", "transaction_time", "amount"]

# The time is read as a variant, which keeps all digits of a number.
_EXTRACT_SCHEMA = ("accountId STRING, transactionTime VARIANT, amount STRING, "
                   "account_id STRING, transaction_time STRING")
# 'yyyy-MM-dd HH:mm:ss' with an optional fraction, nothing else.
TABLE_TIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?\z"
# An optional sign, digits, an optional fraction and exponent.
NUMBER_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
# Epoch milliseconds that fit a microsecond TIMESTAMP.
_MAX_MS = (2 ** 63 - 1) // 1000


def message_text(value: Column) -> Column:
    """A binary message value as UTF-8 text (null stays null)."""
    return value.cast("string")


def parse_table_time(text: Column) -> Column:
    """'yyyy-MM-dd HH:mm:ss[.fraction]' read as UTC, cut to the ms; else null."""
    ts = F.concat(text, F.lit("Z")).try_cast("timestamp")
    valid = text.rlike(TABLE_TIME_PATTERN)
    us = F.unix_micros(ts)
    return F.when(valid, F.timestamp_micros(us - F.pmod(us, F.lit(1000))))


def parse_epoch_ms(text: Column) -> Column:
    """Epoch-ms text (integer, or a fraction truncated toward zero) as TIMESTAMP; else null."""
    # Digits past the 18th place would be rounded, not cut.
    short = F.regexp_replace(text, r"(\.[0-9]{18})[0-9]+", "$1")
    ms = short.try_cast("decimal(38,18)").try_cast("bigint")
    ok = text.rlike(NUMBER_PATTERN) & ms.between(-_MAX_MS, _MAX_MS)
    return F.when(ok, F.timestamp_millis(ms))


def parse_amount(text: Column) -> Column:
    """A JSON number, or a string holding one, as DOUBLE; else null."""
    return F.when(F.trim(text).rlike(NUMBER_PATTERN), F.trim(text).try_cast("double"))


def is_one_object(text: Column, options: dict[str, str] | None = None) -> Column:
    """Whether the whole text is one JSON object, with nothing after it.

    The JSON functions stop at the end of the first value. So the text is read
    as the first element of a list that ends with the text's own digest: only
    if the text is exactly one value does the list have these two elements.
    ``options`` are those of Spark's JSON reader.
    """
    mark = F.md5(text)
    read = F.from_json(F.concat(F.lit("["), text, F.lit(',"'), mark, F.lit('"]')), "array<string>", options or {})
    return F.coalesce((F.size(read) == 2) & (F.try_element_at(read, F.lit(2)) == mark), F.lit(False))


def decode_transactions(df: DataFrame, value: str = "msg_value",
                        keep: list[str] | None = None, unknown_fields: bool = False) -> DataFrame:
    """Decode message values into ``account_id, transaction_time, amount, error``.

    ``keep`` lists input columns to carry along (default: every column but the
    value). With ``unknown_fields``, other keys of the object dialect are
    ignored instead of an error. Works unchanged on a streaming DataFrame.
    """
    if keep is None:
        keep = [c for c in df.columns if c != value]
    text = message_text(F.col(value))
    keys = F.when(is_one_object(text), F.json_object_keys(text))
    fields = F.from_json(text, _EXTRACT_SCHEMA)
    staged = df.select(*keep, keys.alias("_keys"), fields.alias("_f"))

    is_table = (F.array_contains("_keys", "account_id")
                | F.array_contains("_keys", "transaction_time"))
    unknown = F.size(F.array_except("_keys", F.array(*[F.lit(k) for k in OBJECT_KEYS]))) > 0
    time = F.when(is_table, parse_table_time(F.col("_f.transaction_time"))) \
        .otherwise(parse_epoch_ms(F.try_variant_get("_f.transactionTime", "$", "string")))
    account = F.when(is_table, F.col("_f.account_id")).otherwise(F.col("_f.accountId"))
    error = (F.when(F.col("_keys").isNull(), F.lit("malformed"))
              .when(~is_table & unknown & F.lit(not unknown_fields), F.lit("unknown_field"))
              .when(time.isNull(), F.lit("bad_event_time")))
    typed = staged.select(*keep, account.alias("_account"), time.alias("_time"),
                          parse_amount(F.col("_f.amount")).alias("_amount"),
                          error.alias("_error"))
    ok = F.col("_error").isNull()
    decoded = F.struct(F.when(ok, F.col("_account")).alias("account_id"),
                       F.when(ok, F.col("_time")).alias("transaction_time"),
                       F.when(ok, F.col("_amount")).alias("amount"),
                       F.col("_error").alias("error"))
    # The decoded columns come out of a one-row generator: a later filter on
    # them (say, error IS NULL) then runs above the parse instead of being
    # pushed below it with the parse inlined, which would parse every message
    # twice. Filters on the carried columns still reach the scan.
    return typed.select(*keep, F.inline(F.array(decoded)))


def distinct_messages(df: DataFrame) -> DataFrame:
    """One row per message identity (topic, partition, offset).

    Repeated deliveries of one message are identical rows, so any copy may be
    kept. A producer retry sits at a new offset and stays. Because copies are
    identical, a plain ``distinct`` is exact: one hash aggregation keyed on
    the rows themselves, with a map-side combine so copies collapse before the
    shuffle (no sort, unlike keeping the first row per identity).
    """
    return df.distinct()


def encode_object_json(account: Column, time: Column, amount: Column) -> Column:
    """Object-dialect JSON text; null fields are written as JSON null."""
    ms = F.floor(F.unix_micros(time) / 1000).cast("bigint")
    return F.to_json(
        F.struct(account.alias("accountId"), ms.alias("transactionTime"), amount.alias("amount")),
        {"ignoreNullFields": "false"})


def encode_table_json(account: Column, time: Column, amount: Column) -> Column:
    """Table-dialect JSON text with 'yyyy-MM-dd HH:mm:ss.SSS' UTC times; nulls written."""
    us = F.unix_micros(time)
    day = F.date_add(F.lit("1970-01-01").cast("date"), F.floor(us / 86_400_000_000).cast("int"))
    ms_of_day = F.floor(F.pmod(us, F.lit(86_400_000_000)) / 1000).cast("bigint")
    clock = F.format_string(
        "%s %02d:%02d:%02d.%03d", F.date_format(day, "yyyy-MM-dd"),
        (ms_of_day / 3_600_000).cast("int"), (F.pmod(ms_of_day, F.lit(3_600_000)) / 60_000).cast("int"),
        (F.pmod(ms_of_day, F.lit(60_000)) / 1000).cast("int"), F.pmod(ms_of_day, F.lit(1000)))
    return F.to_json(
        F.struct(account.alias("account_id"), F.when(time.isNotNull(), clock).alias("transaction_time"),
                 amount.alias("amount")),
        {"ignoreNullFields": "false"})


def encode_transactions(df: DataFrame, account: str = "account_id",
                        time: str = "transaction_time", amount: str = "amount") -> DataFrame:
    """Echo the three columns with ``object_json`` and ``table_json`` renderings."""
    a, t, m = F.col(account), F.col(time), F.col(amount)
    return df.select(a.alias("account_id"), t.alias("transaction_time"), m.alias("amount"),
                     encode_object_json(a, t, m).alias("object_json"),
                     encode_table_json(a, t, m).alias("table_json"))
