"""Trailing totals of accounts, and how far consumer groups trail their topics."""

import datetime as dt
import random

import pytest

from compare import assert_same
from conftest import data_dir
from eventide.operators.trailing import trailing_totals
from eventide.plans import consumers, messages

CASES = [(messages.transaction_velocity, messages.TRANSACTION_VELOCITY_SQL),
         (consumers.consumer_lag_by_hour, consumers.CONSUMER_LAG_BY_HOUR_SQL)]


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_queries_match_sql(spark, query, sql, folder):
    assert_same(query(spark, data_dir(folder)), data_dir(folder), sql, digits=9)


def test_trailing_totals_match_a_scan_of_all_rows(spark):
    rng = random.Random(5)
    start = dt.datetime(1969, 12, 31, 23, 58, tzinfo=dt.timezone.utc)  # times on both sides of 1970
    rows = [(rng.choice(["a", "A", "b "]), start + dt.timedelta(milliseconds=rng.choice([1, 500, 60_000]) * rng.randrange(600)),
             rng.choice([None, 0.1, -0.1, 1e8, -1e8, 12.3])) for _ in range(400)]
    odd = [(None, start, 1.0), ("a", None, 1.0), ("only null", start, None)]
    table = spark.createDataFrame(rows + odd, "account_id STRING, transaction_time TIMESTAMP, amount DOUBLE")
    got = {(r.account_id, r.at_ms): (r.trailing_count, r.trailing_amount) for r in trailing_totals(table, 3).collect()}
    epoch = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
    expected = {}
    for account, time, _ in rows + odd[2:]:
        near = [v for a, t, v in rows + odd[2:] if a == account and time - dt.timedelta(minutes=3) < t <= time]
        amounts = [round(v * 10) for v in near if v is not None]
        expected[account, (time - epoch) // dt.timedelta(milliseconds=1)] = (len(near), sum(amounts) / 10 if amounts else None)
    assert got == expected
