"""Queries over delimited text lines (``text_lines``) and lines built from events.

The text job parses ``label,epoch_ms`` lines, quarantines the ones that do not
parse, and sums the epoch-ms field per label and two-minute window. Its
watermark is ascending (no tolerated disorder): with ``M`` the largest time
seen before a line, ``W = M - 1``, and a line whose window already closed
(``W >= end - 1``) is dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.operators import delimited as dl
from eventide.operators import lateness as lt
from eventide.sources.events import events_as_lines
from eventide.sources.tables import read_table

WINDOW = "2 minutes"


def parsed_lines(spark: SparkSession, base: str) -> DataFrame:
    return dl.parse_delimited(read_table(spark, base, "text_lines", ["line_no", "line_text"]))


def parse_delimited(spark: SparkSession, base: str) -> DataFrame:
    """Each line's label, event time and parse error."""
    return parsed_lines(spark, base).select("line_no", "record", "event_ms", "error")


def line_quarantine(spark: SparkSession, base: str) -> DataFrame:
    """Lines that cannot be parsed, unchanged, with the reason."""
    return parsed_lines(spark, base).where(F.col("error").isNotNull()) \
        .select("line_no", "line_text", "error")


def delimited_window_sums(spark: SparkSession, base: str) -> DataFrame:
    """Per label and two-minute window, the sum of event times and its result line."""
    return dl.delimited_sums(parsed_lines(spark, base), WINDOW)


def _line_status(spark: SparkSession, base: str) -> DataFrame:
    ok = parsed_lines(spark, base).where(F.col("error").isNull()) \
        .select("line_no", "record", "event_ms", "error")
    return lt.classify(ok, ["line_no"], "event_ms", WINDOW, 0, 0, offset=1)


def delimited_late_lines(spark: SparkSession, base: str) -> DataFrame:
    """Each parsed line as on time or dropped under the ascending watermark."""
    return _line_status(spark, base).select("line_no", "record", "status")


def delimited_sums_after_drop(spark: SparkSession, base: str) -> DataFrame:
    """The two-minute sums as the streaming job finalises them, dropped lines left out."""
    kept = _line_status(spark, base).where(F.col("status") == lt.ON_TIME)
    return dl.delimited_sums(kept, WINDOW)


def events_delimited_sums(spark: SparkSession, base: str) -> DataFrame:
    """The two-minute sum job over ``event_type,epoch_ms`` lines built from events."""
    return dl.delimited_sums(dl.parse_delimited(events_as_lines(spark, base)), WINDOW)


# DuckDB statements of the same results.
PARSED_CTE = r"""
WITH toks AS (
  SELECT line_no, line_text,
         CASE WHEN line_text <> '' AND regexp_replace(line_text, ',+$', '') = '' THEN []
              ELSE string_split(regexp_replace(line_text, ',+$', ''), ',') END AS t
  FROM text_lines),
parsed AS (
  SELECT line_no, line_text, t[1] AS record,
         CASE WHEN len(t) >= 2 AND regexp_full_match(t[2], '[+-]?[0-9]+') THEN try_cast(t[2] AS BIGINT) END AS ms,
         len(t) AS n
  FROM toks),
lines AS (
  SELECT line_no, line_text, record,
         CASE WHEN n < 2 THEN NULL ELSE ms END AS event_ms,
         CASE WHEN n < 2 THEN 'no_time' WHEN ms IS NULL THEN 'bad_time' END AS error
  FROM parsed)
"""
PARSE_DELIMITED_SQL = PARSED_CTE + "SELECT line_no, record, event_ms, error FROM lines"
LINE_QUARANTINE_SQL = PARSED_CTE + "SELECT line_no, line_text, error FROM lines WHERE error IS NOT NULL"


def _sums_sql(source: str) -> str:
    return f"""
SELECT record, make_timestamp(s * 1000) AS window_start, sum(event_ms)::BIGINT AS total,
       record || ': ' || sum(event_ms)::BIGINT AS result
FROM (SELECT record, event_ms, event_ms - (((event_ms % 120000) + 120000) % 120000) AS s FROM {source})
GROUP BY record, s
"""


DELIMITED_WINDOW_SUMS_SQL = PARSED_CTE + _sums_sql("(SELECT * FROM lines WHERE error IS NULL)")
_STATUS_CTE = PARSED_CTE + """,
ok AS (SELECT *, max(event_ms) OVER (ORDER BY line_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS m
       FROM lines WHERE error IS NULL),
st AS (SELECT *, CASE WHEN m IS NULL THEN 'on_time'
                      WHEN m - 1 >= event_ms - (((event_ms % 120000) + 120000) % 120000) + 120000 - 1
                      THEN 'dropped' ELSE 'on_time' END AS status FROM ok)
"""
DELIMITED_LATE_LINES_SQL = _STATUS_CTE + "SELECT line_no, record, status FROM st"
DELIMITED_SUMS_AFTER_DROP_SQL = _STATUS_CTE + _sums_sql("(SELECT * FROM st WHERE status = 'on_time')")
EVENTS_DELIMITED_SUMS_SQL = """
SELECT event_type AS record, make_timestamp(s * 1000) AS window_start, sum(ms)::BIGINT AS total,
       event_type || ': ' || sum(ms)::BIGINT AS result
FROM (SELECT event_type, (epoch_us(ts) // 1000) AS ms, (epoch_us(ts) // 1000) - (epoch_us(ts) // 1000) % 120000 AS s
      FROM events WHERE ts IS NOT NULL AND event_type IS NOT NULL)
GROUP BY 1, s
"""
