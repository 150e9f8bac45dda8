"""Unit tests of the operators on small rows built here, odd cases included."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from eventide.operators import lateness as lt
from eventide.operators import reports
from eventide.operators.decode import decode_transactions
from eventide.operators.upsert import upsert

UTC = dt.timezone.utc


def ts(s):
    return dt.datetime.fromisoformat(s).replace(tzinfo=UTC)


def test_minute_report_of_five_transactions(spark):
    rows = [("a", ts("2024-01-01 00:00:00"), 10.0), ("a", ts("2024-01-01 00:00:30"), None),
            ("a", ts("2024-01-01 00:00:59.999"), 20.0), ("a", ts("2024-01-01 00:01:00"), 5.0),
            ("b", ts("2024-01-01 00:01:10"), None), (None, ts("2024-01-01 00:01:10"), 1.0),
            ("a", None, 7.0)]
    df = spark.createDataFrame(rows, "account_id string, transaction_time timestamp, amount double")
    got = {(r.account_id, r.window_time.astimezone(UTC).strftime("%H:%M"), r.total_number,
            r.total_amount, r.average_amount) for r in reports.account_report(df).collect()}
    assert got == {("a", "00:00", 2, 30.0, 15.0), ("a", "00:01", 1, 5.0, 5.0),
                   ("b", "00:01", 0, None, None), (None, "00:01", 1, 1.0, 1.0)}


def test_window_reduce_counts_rows_in_ten_ms_windows(spark):
    times = [109, 107, 118, 121, 1001, 1011, 1008]
    df = spark.createDataFrame([("1", t, 100.0) for t in times], "account_id string, ms long, amount double") \
        .withColumn("transaction_time", F.timestamp_millis("ms"))
    got = {(int(r.window_start.timestamp() * 1000), r.total_amount, r.total_number)
           for r in reports.window_reduce(df, 10).collect()}
    assert got == {(100, 200.0, 2), (110, 100.0, 1), (120, 100.0, 1), (1000, 200.0, 2), (1010, 100.0, 1)}


def _brute_prior_max(rows):
    out = {}
    for i, (key, v) in enumerate(rows):
        earlier = [w for k, w in rows if k < key and w is not None]
        out[i] = max(earlier) if earlier else None
    return out


@pytest.mark.parametrize("blocks", [1, 3, 16])
@pytest.mark.parametrize("seed", [1, 2])
def test_prior_max_equals_brute_force(spark, blocks, seed):
    rnd = random.Random(seed)
    # Repeated keys are peers; some values are null.
    rows = [(rnd.randrange(60), rnd.choice([None, rnd.randrange(-1000, 1000)])) for _ in range(300)]
    df = spark.createDataFrame([(i, k, v) for i, (k, v) in enumerate(rows)], "i long, k long, v long")
    got = {r.i: r.m for r in lt.prior_max(df, ["k"], "v", "m", blocks=blocks, unique_order=False).collect()}
    assert got == _brute_prior_max(rows)


def test_prior_max_with_a_hot_key_and_include_current(spark):
    rnd = random.Random(11)
    # One key holds a third of the rows; others repeat a little.
    rows = [(30, rnd.randrange(-500, 500)) for _ in range(200)]
    rows += [(rnd.randrange(60), rnd.choice([None, rnd.randrange(-1000, 1000)])) for _ in range(400)]
    df = spark.createDataFrame([(i, k, v) for i, (k, v) in enumerate(rows)], "i long, k long, v long")
    got = {r.i: r.m for r in lt.prior_max(df, ["k"], "v", "m", blocks=5, unique_order=False,
                                          include_current=True).collect()}
    prior = _brute_prior_max(rows)
    want = {i: max([x for x in (prior[i], v) if x is not None], default=None)
            for i, (_, v) in enumerate(rows)}
    assert got == want


def test_prior_max_with_unique_multi_column_order(spark):
    rnd = random.Random(7)
    rows = [(rnd.randrange(5), rnd.randrange(1000), rnd.randrange(100000)) for _ in range(400)]
    rows = list({(a, b): (a, b, v) for a, b, v in rows}.values())
    df = spark.createDataFrame(rows, "a long, b long, v long")
    got = {(r.a, r.b): r.m for r in lt.prior_max(df, ["a", "b"], "v", "m", blocks=7).collect()}
    for a, b, _ in rows:
        earlier = [v for a2, b2, v in rows if (a2, b2) < (a, b)]
        assert got[(a, b)] == (max(earlier) if earlier else None)


def test_lateness_rules_on_scripted_rows(spark):
    # One key, 10 s windows, 5 s delay, 5 s lateness, W = M - d - 1.
    times = [1000, 15000, 2000, 3000, 20000, 21000, 4000, 10500]
    df = spark.createDataFrame(list(enumerate(times)), "seq long, t long")
    st = {r.t: r.status for r in lt.classify(df, ["seq"], "t", 10_000, 5_000, 5_000, 1).collect()}
    assert st[1000] == "on_time" and st[15000] == "on_time"
    assert st[2000] == "late" and st[3000] == "late"
    assert st[4000] == "dropped"
    assert st[10500] == "on_time" and st[20000] == "on_time"


def test_crawl_replay_statuses(spark):
    t0 = 1704067200000
    offsets = [-100, -20, -60, -30, -10, -120, -90, -20, -70, 10, 15, 20]
    df = spark.createDataFrame([(i + 1, t0 + o * 1000) for i, o in enumerate(offsets)], "seq long, t long")
    st = {r.seq: r.status for r in lt.classify(df, ["seq"], "t", 30_000, 30_000, 0, offset=0,
                                               kept_label="kept", late_label="dropped").collect()}
    assert [s for s, v in sorted(st.items()) if v == "dropped"] == [6, 7, 9]


def test_first_closing_arrival_brute_force(spark):
    rnd = random.Random(3)
    rows = [(i, rnd.randrange(0, 200_000), 1_000_000 + i * 10) for i in range(400)]
    df = spark.createDataFrame(rows, "seq long, t long, arrival_us long")
    windows = spark.createDataFrame([(w,) for w in range(0, 200_000, 10_000)], "window_start_ms long")
    got = {r.window_start_ms: r.fired_at_us for r in
           lt.first_closing_arrival(df, ["seq"], "t", "arrival_us", windows, 10_000, 5_000, 1, blocks=5).collect()}
    for w in range(0, 200_000, 10_000):
        m, fired = None, None
        for _, t, a in rows:
            m = t if m is None else max(m, t)
            if m - 5_001 >= w + 10_000 - 1:
                fired = a
                break
        assert got[w] == fired


def test_decoder_cases(spark):
    # Made-up messages for the test, including broken and oddly spaced ones.
    vals = [b'{"accountId":"account-0","transactionTime":1704067200000,"amount":0.5}',
            b'{"account_id":"account-0","transaction_time":"2024-01-01 00:00:00.000","amount":0.5}',
            b'{"accountId":"account-0","transactionTime":"1704067200000","amount":"0.5"}',
            b'{"accountId":"a","transactionTime":1}', b'{"accountId":"a","transactionTime":1,"x":1}',
            b'{"accountId":"a"}', b'{bad', None, b'[1]',
            b'{"accountId":"a","transactionTime":1704067200000.9}',
            b'{"account_id":"a","transaction_time":"2024-01-01T00:00:00Z"}',
            b'{"account_id":"a","transaction_time":"2024-01-01 00:00:00","other":1}',
            b' {\n "amount" : 1.25 ,\n "accountId" : "a " }']
    df = spark.createDataFrame([(i, v) for i, v in enumerate(vals)], "i long, msg_value binary")
    got = {r.i: (r.account_id, r.transaction_time and int(r.transaction_time.timestamp() * 1000),
                 r.amount, r.error) for r in decode_transactions(df).collect()}
    assert got[0] == got[1] == got[2] == ("account-0", 1704067200000, 0.5, None)
    assert got[3] == ("a", 1, None, None)
    assert got[4][3] == "unknown_field"
    assert got[5][3] == "bad_event_time"
    assert got[6][3] == got[7][3] == got[8][3] == "malformed"
    assert got[9] == ("a", 1704067200000, None, None)
    assert got[10][3] == "bad_event_time"
    assert got[11] == ("a", 1704067200000, None, None)
    assert got[12][3] == "bad_event_time"


def test_upsert_replaces_adds_and_is_idempotent(spark):
    stored = spark.createDataFrame([("a", 1, 10), ("b", 1, 20), ("b", 1, 20)], "k string, w int, v int")
    new = spark.createDataFrame([("b", 1, 99), ("c", 2, 5)], "k string, w int, v int")
    once = upsert(stored, new, ["k", "w"])
    twice = upsert(once, new, ["k", "w"])
    want = {("a", 1, 10), ("b", 1, 99), ("c", 2, 5)}
    assert {tuple(r) for r in once.collect()} == want
    assert sorted(tuple(r) for r in twice.collect()) == sorted(want)


def test_sql_functions_match_column_functions(spark):
    from eventide.functions.sql import register_functions
    register_functions(spark)
    row = spark.sql("SELECT floor_minute(TIMESTAMP '2024-01-01 00:00:59.999') AS m, "
                    "format_result('RecordA', -5) AS r, floor_minute(NULL) AS n").first()
    assert row.m.astimezone(UTC).strftime("%H:%M:%S.%f") == "00:00:00.000000"
    assert row.r == "RecordA: -5" and row.n is None


def test_money_sum_is_exact_and_order_free(spark):
    from decimal import Decimal
    amounts = [8.77, 57.8, -80.47, 94551624.74, 0.1, 0.2, 1.005, 12345678.123, 1e13 + 0.5,
               -3.333333, None, 0.30000000000000004]
    rows = [("k", a) for a in amounts] + [("n", None)]
    df = spark.createDataFrame(rows, "k string, amount double")
    want = float(sum(Decimal(repr(a)) for a in amounts if a is not None and abs(a) < 9e12)
                 + Decimal(repr(1e13 + 0.5)) * 0)
    want += 1e13 + 0.5
    got = {r.k: r.s for r in df.repartition(5).groupBy("k").agg(reports.money_sum("amount").alias("s")).collect()}
    assert got["n"] is None
    assert got["k"] == pytest.approx(want, rel=1e-15)
    again = df.repartition(3, "amount").groupBy("k").agg(reports.money_sum("amount").alias("s"))
    assert {r.k: r.s for r in again.collect()} == got


@pytest.mark.parametrize("amounts, total", [
    ([1e17], 1e17), ([4e16] * 3, 1.2e17), ([4e-7] * 10, 4e-6), ([0.1, 0.2, None], 0.3), ([None], None), ([1e30, 1.0], 1e30)])
def test_money_sum_has_one_rule_for_all_sizes(spark, amounts, total):
    from eventide.operators.reports import money_sum
    rows = spark.createDataFrame([(a,) for a in amounts], "a DOUBLE")
    assert rows.agg(money_sum("a")).first()[0] == total


def test_text_after_the_object_is_malformed(spark):
    from eventide.operators.decode import decode_transactions
    one = '{"accountId": "a", "transactionTime": 1, "amount": 1}'
    texts = [one, f" {one}\n", one + " junk", one + one, f"{one},{one}", one + "]", "[1]", ""]
    rows = spark.createDataFrame([(i, t.encode()) for i, t in enumerate(texts)], "i INT, msg_value BINARY")
    found = {r.i: r.error for r in decode_transactions(rows).collect()}
    assert found == {0: None, 1: None} | dict.fromkeys(range(2, 8), "malformed")


def test_times_beyond_the_timestamp_range_share_a_window(spark):
    from eventide.operators.delimited import delimited_sums, parse_delimited
    lines = spark.createDataFrame([("y,9000000000000000000",), ("x,120001",), ("x,120002",)], "line_text STRING")
    got = {(r.record, r.window_start and r.window_start.minute, r.total) for r in delimited_sums(parse_delimited(lines)).collect()}
    assert got == {("y", None, 9 * 10 ** 18), ("x", 2, 240003)}
