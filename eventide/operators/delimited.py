"""Parsing ``label,epoch_ms`` text lines and rendering ``label: sum`` results.

A line splits at every comma and trailing empty tokens are dropped (so
``"a,5,,"`` has two tokens, an empty line one empty token, and ``",,"`` none).
The label is the first token, unchanged. The time is the second token read as
a base-10 signed 64-bit integer: an optional sign then ASCII digits only.
Blanks, a carriage return, letters or overflow make it invalid. Later tokens
are ignored.

Errors: ``no_time`` with fewer than two tokens, ``bad_time`` when the second
token is invalid. All of it is column expressions, so parsing a text stream
or table costs one projection.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.operators.reports import keyed_window_sum

# An optional sign and ASCII digits, to the very end of the text.
LONG_PATTERN = r"^[+-]?[0-9]+\z"


def parse_long_strict(text: Column) -> Column:
    """BIGINT of a strictly formatted integer; null when invalid or out of range."""
    return F.when(text.rlike(LONG_PATTERN), text.try_cast("bigint"))


def parse_delimited(df: DataFrame, line: str = "line_text",
                    keep: list[str] | None = None) -> DataFrame:
    """Add ``record``, ``event_ms`` and ``error`` parsed from ``line``."""
    keep = keep if keep is not None else df.columns
    text = F.col(line)
    stripped = F.regexp_replace(text, r",+\z", "")
    tokens = F.split(stripped, ",", -1)
    # Only commas: every token is a trailing empty one, so none remain.
    n = F.when((stripped == "") & (text != ""), F.lit(0)).otherwise(F.size(tokens))
    second = F.get(tokens, 1)
    ms = parse_long_strict(second)
    error = (F.when(text.isNull() | (n < 2), F.lit("no_time"))
              .when(ms.isNull(), F.lit("bad_time")))
    return df.select(
        *keep,
        F.when(n >= 1, F.get(tokens, 0)).alias("record"),
        F.when(error.isNull(), ms).alias("event_ms"),
        error.alias("error"))


def format_result(key: str | Column, total: str | Column) -> Column:
    """``'<key>: <total>'`` with the total in plain base-10 digits."""
    k = F.col(key) if isinstance(key, str) else key
    t = F.col(total) if isinstance(total, str) else total
    return F.concat(k, F.lit(": "), t.cast("string"))


def delimited_sums(parsed: DataFrame, size: str | int = "2 minutes") -> DataFrame:
    """Sum of ``event_ms`` per record and window, with its ``'record: sum'`` line."""
    sums = keyed_window_sum(parsed.where(F.col("error").isNull()),
                            "record", "event_ms", "event_ms", size)
    return sums.select("record", "window_start", "total",
                       format_result("record", "total").alias("result"))
