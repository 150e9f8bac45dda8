"""Crawl envelopes: tag filtering, bucket paths, page wrapping, window release.

An envelope carries a schema tag, an event time (epoch ms), a target bucket
path ``ds/spider/platform/pipeline/data_type/`` (trailing slash included) and
an opaque payload that is landed verbatim and never parsed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.functions.time import duration_ms

# The schema tag the ingestion keeps; anything else (null included) is discarded.
EXPECTED_TAG = "crawl.result.v1"
# Tag of heartbeat ticks merged into the stream to close idle windows.
HEARTBEAT_TAG = "heartbeat"
# Names of the five directory parts of a bucket path, in order.
PATH_PARTS = ["ds", "spider", "platform", "pipeline", "data_type"]
ENVELOPE_COLUMNS = ["arrival_seq", "schema_tag", "event_time", "bucket_path", "data_json"]


def tag_matches(tag: str | Column, expected: str = EXPECTED_TAG) -> Column:
    """Exact (case- and blank-sensitive) tag equality; a null tag never matches."""
    c = F.col(tag) if isinstance(tag, str) else tag
    return F.coalesce(c == F.lit(expected), F.lit(False))


def kept_envelopes(df: DataFrame, expected: str = EXPECTED_TAG) -> DataFrame:
    return df.where(tag_matches("schema_tag", expected))


def split_bucket_path(path: str | Column) -> list[Column]:
    """The five texts between slashes of a bucket path, unchanged."""
    c = F.col(path) if isinstance(path, str) else path
    parts = F.split(c, "/", -1)
    return [F.get(parts, i).alias(name) for i, name in enumerate(PATH_PARTS)]


def join_bucket_path(*parts: Column) -> Column:
    """Inverse of :func:`split_bucket_path`: the parts joined, with a trailing slash.

    Null when any part is null, so a row landed without a path reads back without one.
    """
    pieces = []
    for part in parts:
        pieces += [part, F.lit("/")]
    return F.concat(*pieces)


def window_start_of(event_ms: str, size: str | int) -> Column:
    size_ms = duration_ms(size)
    t = F.col(event_ms)
    return F.timestamp_millis(t - F.pmod(t, F.lit(size_ms)))


def url_tld(url: str | Column) -> Column:
    """Text after the last dot of the URL's host (host: after '://' up to '/', ':', '?' or '#')."""
    c = F.col(url) if isinstance(url, str) else url
    host = F.regexp_extract(c, r"://([^/:?#]*)", 1)
    return F.substring_index(host, ".", -1)


def envelopes_from_pages(pages: DataFrame, t0_ms: int = 1_704_067_200_000,
                         ds: str = "2024-01-01", tag: str = "crawl.v1",
                         other_tag: str = "other.v1", other_every: int = 10) -> DataFrame:
    """Wrap web pages as crawl envelopes.

    event_time = t0 + page_id seconds; bucket_path =
    ``<ds>/spider_<page_id % 2>/<tld>/pages/html/``; payload =
    ``<page_id>: <html>`` with every CR and LF replaced by a space; the tag is
    ``other_tag`` for every ``other_every``-th page id, else ``tag``.
    """
    pid = F.col("page_id")
    path = F.concat(F.lit(f"{ds}/spider_"), F.pmod(pid, F.lit(2)).cast("string"), F.lit("/"),
                    url_tld("url"), F.lit("/pages/html/"))
    payload = F.concat(pid.cast("string"), F.lit(": "), F.translate(F.col("html"), "\r\n", "  "))
    return pages.select(
        pid.alias("page_id"),
        F.when(F.pmod(pid, F.lit(other_every)) == 0, F.lit(other_tag)).otherwise(F.lit(tag))
         .alias("schema_tag"),
        (F.lit(t0_ms) + pid * F.lit(1000)).alias("event_time"),
        path.alias("bucket_path"),
        payload.alias("data_json"))


def release_on_close(df: DataFrame, key: str, time: str, size: str | int, keep: Column,
                     payload: list[str], salts: int = 1, salt_by: str | None = None) -> DataFrame:
    """Hold rows per key and window until the window closes, then emit each kept row.

    ``time`` must be a watermarked TIMESTAMP on a stream (append mode emits a
    window once, when the watermark passes its end). The keep condition sits
    inside the aggregate, so rows that are not kept (heartbeat ticks, other
    tags) still move the watermark. ``salts`` > 1 spreads one hot key's window
    over several state rows (by a hash of ``salt_by``); the released rows are
    the same.
    """
    group = [F.col(key), F.window(time, f"{duration_ms(size)} milliseconds").alias("window")]
    if salts > 1:
        group.append(F.pmod(F.xxhash64(F.col(salt_by)), F.lit(salts)).alias("_salt"))
    held = F.collect_list(F.when(keep, F.struct(*[F.col(c) for c in payload])))
    return (df.groupBy(*group).agg(held.alias("_rows"))
              .select(F.col(key), F.col("window.start").alias("window_start"),
                      F.explode("_rows").alias("_r"))
              .select(key, "window_start", *[F.col(f"_r.{c}").alias(c) for c in payload]))
