"""Crawl-result ingestion queries over ``crawl_envelopes`` and envelopes built from ``pages``.

The ingestion keeps envelopes whose tag equals the expected one exactly,
holds them per bucket path in 30 s event-time windows with a 30 s delay, and
lands each payload verbatim as one line under its bucket path. Queries that
land files write to a fresh folder below the session's checkpoint root and
return what a reader of those files sees.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.operators import crawl as cr
from eventide.operators import lateness as lt
from eventide.session import work_dir
from eventide.sinks import files
from eventide.sources.tables import read_table

WINDOW = "30 seconds"
DELAY = "30 seconds"


def envelopes(spark: SparkSession, base: str, columns: list[str] | None = None) -> DataFrame:
    return read_table(spark, base, "crawl_envelopes", columns or cr.ENVELOPE_COLUMNS)


def envelope_tag_counts(spark: SparkSession, base: str) -> DataFrame:
    """Envelopes per schema tag, and whether the ingestion keeps that tag."""
    env = envelopes(spark, base, ["schema_tag"])
    return (env.groupBy("schema_tag").agg(F.count(F.lit(1)).alias("envelopes"))
               .select("schema_tag", "envelopes", cr.tag_matches("schema_tag").alias("kept")))


def crawl_bucket_line_counts(spark: SparkSession, base: str) -> DataFrame:
    """Lines and bytes (UTF-8 plus newline) the ingestion writes per bucket path."""
    kept = cr.kept_envelopes(envelopes(spark, base, ["schema_tag", "bucket_path", "data_json"]))
    size = F.coalesce(F.octet_length("data_json"), F.lit(0)) + F.lit(1)
    return kept.groupBy("bucket_path").agg(F.count(F.lit(1)).alias("envelopes"),
                                           F.sum(size).cast("bigint").alias("bytes"))


def crawl_window_counts(spark: SparkSession, base: str) -> DataFrame:
    """Kept envelopes per bucket path and 30 s event-time window."""
    kept = cr.kept_envelopes(envelopes(spark, base, ["schema_tag", "bucket_path", "event_time"]))
    return (kept.groupBy("bucket_path", cr.window_start_of("event_time", WINDOW).alias("window_start"))
                .agg(F.count(F.lit(1)).alias("envelopes")))


def crawl_released_rows(spark: SparkSession, base: str) -> DataFrame:
    """Each kept envelope unchanged, with the 30 s window it is released with."""
    kept = cr.kept_envelopes(envelopes(spark, base))
    return kept.select(*cr.ENVELOPE_COLUMNS,
                       cr.window_start_of("event_time", WINDOW).alias("window_start"))


def crawl_path_partitions(spark: SparkSession, base: str) -> DataFrame:
    """Each kept envelope's five bucket-path parts and its line, landed partitioned by them."""
    kept = cr.kept_envelopes(envelopes(spark, base, ["arrival_seq", "schema_tag", "bucket_path",
                                                     "data_json"]))
    files.write_bucketed_lines(kept, work_dir(spark, "path-partitions"), order="arrival_seq")
    return kept.select("arrival_seq", *cr.split_bucket_path("bucket_path"),
                       F.col("data_json").alias("line"))


def land(spark: SparkSession, rows: DataFrame, purpose: str, order: str) -> DataFrame:
    """Land ``bucket_path, data_json`` rows as line files; the payloads as written, one row each."""
    files.write_bucketed_lines(rows, work_dir(spark, purpose), order=order)
    return rows.select("bucket_path", F.col("data_json").alias("line"))


def crawl_result_ingestion(spark: SparkSession, base: str) -> DataFrame:
    """Land kept payloads as lines under their bucket paths."""
    kept = cr.kept_envelopes(envelopes(spark, base))
    return land(spark, kept, "crawl-ingestion", order="arrival_seq")


def rolled_crawl_files(spark: SparkSession, base: str, max_lines: int = 100_000) -> DataFrame:
    """Land kept payloads in files of at most ``max_lines`` payloads; one row per file."""
    kept = cr.kept_envelopes(envelopes(spark, base))
    return files.write_rolled_lines(kept, work_dir(spark, "rolled-files"), "arrival_seq", max_lines)


def pages_to_envelopes(spark: SparkSession, base: str) -> DataFrame:
    """Every shared web page wrapped as a crawl envelope."""
    return cr.envelopes_from_pages(read_table(spark, base, "pages", ["page_id", "url", "html"]))


def pages_crawl_landing(spark: SparkSession, base: str) -> DataFrame:
    """The ingestion over envelopes built from pages, keeping tag 'crawl.v1'."""
    env = pages_to_envelopes(spark, base)
    kept = env.where(cr.tag_matches("schema_tag", "crawl.v1"))
    return land(spark, kept, "pages-landing", order="page_id")


def _replay_status(spark: SparkSession, base: str, *columns: str) -> DataFrame:
    """arrival_seq, event_time and ``columns`` with each envelope's status; payloads aren't shuffled for it."""
    env = envelopes(spark, base, ["arrival_seq", "event_time", *columns])
    return lt.classify(env, ["arrival_seq"], "event_time", WINDOW, DELAY, 0, offset=0,
                       kept_label="kept", late_label="dropped")


def crawl_late_envelopes(spark: SparkSession, base: str) -> DataFrame:
    """Each envelope as kept or dropped when replayed in arrival order (30 s windows and delay)."""
    st = _replay_status(spark, base)
    return st.select("arrival_seq", cr.window_start_of("event_time", WINDOW).alias("window_start"),
                     "status")


def crawl_replay_landing(spark: SparkSession, base: str) -> DataFrame:
    """Lines the ingestion writes on an arrival-order replay: late envelopes are lost.

    Payloads are joined back by arrival number, after the late ones are known.
    """
    kept = _replay_status(spark, base, "schema_tag").where(
        (F.col("status") == "kept") & cr.tag_matches("schema_tag")).select("arrival_seq")
    payloads = envelopes(spark, base, ["arrival_seq", "bucket_path", "data_json"])
    return land(spark, payloads.join(kept, "arrival_seq", "left_semi"), "replay-landing", order="arrival_seq")


# DuckDB statements of the same results.
_KEPT = "schema_tag = 'crawl.result.v1'"
ENVELOPE_TAG_COUNTS_SQL = f"""
SELECT schema_tag, count(*) AS envelopes, coalesce({_KEPT}, false) AS kept
FROM crawl_envelopes GROUP BY schema_tag
"""
CRAWL_BUCKET_LINE_COUNTS_SQL = f"""
SELECT bucket_path, count(*) AS envelopes, sum(coalesce(octet_length(encode(data_json)), 0) + 1) AS bytes
FROM crawl_envelopes WHERE {_KEPT} GROUP BY 1
"""
CRAWL_WINDOW_COUNTS_SQL = f"""
SELECT bucket_path, make_timestamp((event_time - event_time % 30000) * 1000) AS window_start, count(*) AS envelopes
FROM crawl_envelopes WHERE {_KEPT} GROUP BY 1, 2
"""
CRAWL_RELEASED_ROWS_SQL = f"""
SELECT arrival_seq, schema_tag, event_time, bucket_path, data_json,
       make_timestamp((event_time - event_time % 30000) * 1000) AS window_start
FROM crawl_envelopes WHERE {_KEPT}
"""
CRAWL_PATH_PARTITIONS_SQL = f"""
SELECT arrival_seq, split_part(bucket_path, '/', 1) AS ds, split_part(bucket_path, '/', 2) AS spider,
       split_part(bucket_path, '/', 3) AS platform, split_part(bucket_path, '/', 4) AS pipeline,
       split_part(bucket_path, '/', 5) AS data_type, data_json AS line
FROM crawl_envelopes WHERE {_KEPT}
"""
CRAWL_RESULT_INGESTION_SQL = f"""
SELECT bucket_path, data_json AS line FROM crawl_envelopes WHERE {_KEPT}
"""
_PAGES = """
SELECT page_id,
       CASE WHEN page_id % 10 = 0 THEN 'other.v1' ELSE 'crawl.v1' END AS schema_tag,
       1704067200000 + page_id * 1000 AS event_time,
       '2024-01-01/spider_' || (page_id % 2) || '/' ||
         regexp_extract(regexp_extract(url, '://([^/:?#]*)', 1), '([^.]*)$', 1) || '/pages/html/' AS bucket_path,
       page_id || ': ' || translate(html, chr(13) || chr(10), '  ') AS data_json
FROM pages
"""
PAGES_TO_ENVELOPES_SQL = _PAGES
PAGES_CRAWL_LANDING_SQL = f"""
SELECT bucket_path, data_json AS line FROM ({_PAGES}) WHERE schema_tag = 'crawl.v1'
"""
_REPLAY_CTE = """
WITH arr AS (SELECT *, max(event_time) OVER (ORDER BY arrival_seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS m
             FROM crawl_envelopes),
st AS (SELECT *, CASE WHEN m IS NOT NULL AND m - 30000 >= event_time - event_time % 30000 + 30000 - 1
                      THEN 'dropped' ELSE 'kept' END AS status FROM arr)
"""
CRAWL_LATE_ENVELOPES_SQL = _REPLAY_CTE + """
SELECT arrival_seq, make_timestamp((event_time - event_time % 30000) * 1000) AS window_start, status FROM st
"""
CRAWL_REPLAY_LANDING_SQL = _REPLAY_CTE + f"""
SELECT bucket_path, data_json AS line FROM st WHERE status = 'kept' AND {_KEPT}
"""


def late_envelopes_by_path(spark: SparkSession, base: str) -> DataFrame:
    """Per bucket path: kept-tag envelopes, and how many an arrival-order replay drops.

    Sizes the ingestion delay per spider: a path whose envelopes lag arrival
    shows a high dropped share at the 30 s delay.
    """
    st = _replay_status(spark, base, "schema_tag", "bucket_path").where(cr.tag_matches("schema_tag"))
    return st.groupBy("bucket_path").agg(
        F.count(F.lit(1)).alias("envelopes"),
        F.count_if(F.col("status") == "dropped").alias("dropped"))


LATE_ENVELOPES_BY_PATH_SQL = _REPLAY_CTE + f"""
SELECT bucket_path, count(*) AS envelopes, count(*) FILTER (WHERE status = 'dropped') AS dropped
FROM st WHERE {_KEPT} GROUP BY 1
"""
