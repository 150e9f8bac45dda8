import pytest
from pyspark.sql import functions as F

from compare import assert_same
from conftest import data_dir
from eventide.operators import crawl as cr
from eventide.plans import crawl
from eventide.sinks import files

CASES = [
    (crawl.envelope_tag_counts, crawl.ENVELOPE_TAG_COUNTS_SQL),
    (crawl.crawl_bucket_line_counts, crawl.CRAWL_BUCKET_LINE_COUNTS_SQL),
    (crawl.crawl_window_counts, crawl.CRAWL_WINDOW_COUNTS_SQL),
    (crawl.crawl_released_rows, crawl.CRAWL_RELEASED_ROWS_SQL),
    (crawl.crawl_path_partitions, crawl.CRAWL_PATH_PARTITIONS_SQL),
    (crawl.crawl_result_ingestion, crawl.CRAWL_RESULT_INGESTION_SQL),
    (crawl.pages_to_envelopes, crawl.PAGES_TO_ENVELOPES_SQL),
    (crawl.pages_crawl_landing, crawl.PAGES_CRAWL_LANDING_SQL),
    (crawl.crawl_late_envelopes, crawl.CRAWL_LATE_ENVELOPES_SQL),
    (crawl.crawl_replay_landing, crawl.CRAWL_REPLAY_LANDING_SQL),
]


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, folder, query, sql):
    base = data_dir(folder)
    assert_same(query(spark, base), base, sql)


def test_rolled_files_hold_one_bucket_and_bounded_lines(spark):
    base = data_dir("sf0.01")
    out = crawl.rolled_crawl_files(spark, base, max_lines=7)
    assert out.where(~F.col("file_path").endswith(".csv")).count() == 0
    assert out.where("lines > 7").count() == 0
    assert out.select("file_path").distinct().count() == out.count()
    per_path = {r.bucket_path: r.lines for r in
                out.groupBy("bucket_path").agg(F.sum("lines").alias("lines")).collect()}
    expected = {r.bucket_path: r.envelopes for r in crawl.crawl_bucket_line_counts(spark, base).collect()}
    assert per_path == expected


def test_payloads_round_trip_verbatim(spark, scratch):
    # Made-up payloads for the test: blanks, quotes, an empty one, non-ASCII, a 'null' path part.
    payloads = ['1: {"a": "b, c"}', "", "  lead and trail  ", 'quote " inside', "ünï €", "x" * 30000]
    rows = [(i, f"2024-01-01/sp/{'null' if i % 2 else 'site'}/pipe/raw/", p) for i, p in enumerate(payloads)]
    df = spark.createDataFrame(rows, "arrival_seq long, bucket_path string, data_json string")
    files.write_bucketed_lines(df, scratch + "/out", order="arrival_seq")
    back = files.read_bucketed_lines(spark, scratch + "/out").collect()
    assert sorted((r.bucket_path, r.line) for r in back) == sorted((r[1], r[2]) for r in rows)


def test_tag_filter_is_exact(spark):
    df = spark.createDataFrame([("crawl.result.v1",), ("Crawl.Result.V1",), ("crawl.result.v1 ",), (None,)],
                               "schema_tag string")
    assert [r.k for r in df.select(cr.tag_matches("schema_tag").alias("k")).collect()] == [True, False, False, False]


def test_url_tld(spark):
    urls = ["http://a.example.com/x", "https://m.b.example.net:8080/y", "http://c.example.org?q=1",
            "http://d.example.io#top", "nohost"]
    df = spark.createDataFrame([(u,) for u in urls], "url string")
    assert [r.t for r in df.select(cr.url_tld("url").alias("t")).collect()] == ["com", "net", "org", "io", ""]


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_late_envelopes_by_path(spark, folder):
    base = data_dir(folder)
    assert_same(crawl.late_envelopes_by_path(spark, base), base, crawl.LATE_ENVELOPES_BY_PATH_SQL)
