import pytest

from compare import assert_same
from conftest import data_dir
from eventide.operators import delimited as dl
from eventide.plans import text

CASES = [
    (text.parse_delimited, text.PARSE_DELIMITED_SQL),
    (text.line_quarantine, text.LINE_QUARANTINE_SQL),
    (text.delimited_window_sums, text.DELIMITED_WINDOW_SUMS_SQL),
    (text.delimited_late_lines, text.DELIMITED_LATE_LINES_SQL),
    (text.delimited_sums_after_drop, text.DELIMITED_SUMS_AFTER_DROP_SQL),
    (text.events_delimited_sums, text.EVENTS_DELIMITED_SUMS_SQL),
]


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, folder, query, sql):
    base = data_dir(folder)
    assert_same(query(spark, base), base, sql)


def test_parse_edge_cases(spark):
    rows = [(0, "RecordA,1631301700000"), (1, "RecordA,1631301710000,x"), (2, "RecordE"),
            (3, "RecordE,abc"), (4, ""), (5, ",,,"), (6, "a, 12"), (7, "a,12\r"), (8, "a,+7,,"),
            (9, "a,-60000"), (10, "a,99999999999999999999"), (11, "ünï,5")]
    df = spark.createDataFrame(rows, "line_no bigint, line_text string")
    got = {r.line_no: (r.record, r.event_ms, r.error) for r in dl.parse_delimited(df).collect()}
    assert got[0] == ("RecordA", 1631301700000, None)
    assert got[1] == ("RecordA", 1631301710000, None)
    assert got[2] == ("RecordE", None, "no_time")
    assert got[3] == ("RecordE", None, "bad_time")
    assert got[4] == ("", None, "no_time")
    assert got[5] == (None, None, "no_time")
    assert got[6][2] == "bad_time" and got[7][2] == "bad_time"
    assert got[8] == ("a", 7, None)
    assert got[9] == ("a", -60000, None)
    assert got[10][2] == "bad_time"
    assert got[11] == ("ünï", 5, None)


def test_two_minute_sums_of_the_example_lines(spark):
    lines = ["RecordA,1631301700000", "RecordA,1631301710000,x", "RecordB,1631301800000",
             "RecordC,1631301900000", "RecordD,1631302000000"]
    df = spark.createDataFrame(list(enumerate(lines)), "line_no bigint, line_text string")
    out = {r.result for r in dl.delimited_sums(dl.parse_delimited(df)).collect()}
    assert out == {"RecordA: 3262603410000", "RecordB: 1631301800000",
                   "RecordC: 1631301900000", "RecordD: 1631302000000"}


def test_pre_epoch_times_floor_down(spark):
    df = spark.createDataFrame([(0, "x,-1"), (1, "x,-120000"), (2, "x,-120001")],
                               "line_no bigint, line_text string")
    got = {(r.window_start.timestamp() * 1000, r.total)
           for r in dl.delimited_sums(dl.parse_delimited(df)).collect()}
    assert got == {(-120000.0, -120001), (-240000.0, -120001)}
