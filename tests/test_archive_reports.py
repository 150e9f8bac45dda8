import pytest

from compare import assert_same
from conftest import data_dir
from eventide.plans import archive

CASES = [
    (archive.account_report, archive.ACCOUNT_REPORT_SQL),
    (archive.account_report_bounds, archive.ACCOUNT_REPORT_BOUNDS_SQL),
    (archive.daily_account_report, archive.DAILY_ACCOUNT_REPORT_SQL),
    (archive.hourly_truncated_report, archive.HOURLY_TRUNCATED_REPORT_SQL),
    (archive.events_account_report, archive.EVENTS_ACCOUNT_REPORT_SQL),
    (archive.account_window_sum, archive.ACCOUNT_WINDOW_SUM_SQL),
    (archive.window_reduce_10s, archive.WINDOW_REDUCE_10S_SQL),
    (archive.active_accounts_10s, archive.ACTIVE_ACCOUNTS_10S_SQL),
    (archive.archive_bucket_counts, archive.ARCHIVE_BUCKET_COUNTS_SQL),
]


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, folder, query, sql):
    base = data_dir(folder)
    assert_same(query(spark, base), base, sql)


def test_events_report_row_count(spark):
    assert archive.events_account_report(spark, data_dir("sf0.01")).count() == 9993


def test_report_law_counts_add_up(spark):
    from pyspark.sql import functions as F
    base = data_dir("odd")
    total = archive.account_report(spark, base).agg(F.sum("total_number")).first()[0]
    rows = (archive.archived_transactions(spark, base)
            .where("transaction_time IS NOT NULL AND amount IS NOT NULL").count())
    assert total == rows
