from datetime import date, datetime, timedelta

from walletlake.plans import pipeline as P
from walletlake.plans.backfill import backfill_missed_days
from walletlake.plans.folder_jobs import dashboard_tables_job
from walletlake.plans.landed_run import run_landed_files
from walletlake.sources.landed import read_lines, write_csv
from walletlake.sources.store import TableStore

from .conftest import data_dir
from .rows import feed_frame, feed_row
from .test_pipeline import H, _feed, _seed, _tables


def test_csv_files_and_a_feed_give_the_same_tables(spark, scratch):
    as_of, feed = H + timedelta(hours=4), _feed(spark)
    write_csv(feed.drop("ingest_seq", "received_at").coalesce(1), f"{scratch}/landed")
    from_feed, from_files = _seed(spark, f"{scratch}/feed"), _seed(spark, f"{scratch}/files")
    P.rolling_etl_run(from_feed, feed, as_of)
    run_landed_files(from_files, read_lines(spark, f"{scratch}/landed"), as_of)
    assert _tables(from_files) == _tables(from_feed)
    run_landed_files(from_files, read_lines(spark, f"{scratch}/landed"), as_of)
    assert _tables(from_files) == _tables(from_feed)


def test_missed_days_are_added_once_with_rising_keys(spark, scratch):
    rows = [("b", 29), ("a", 30), ("a", 29), ("c", 31), ("early", 27), ("today", 32)]
    feed = feed_frame(spark, [feed_row(n, name, ts=datetime(2026, 3, 1, 10, n) + timedelta(days=day - 1)) for n, (name, day) in enumerate(rows)])
    store, as_of = TableStore(spark, scratch), datetime(2026, 4, 1, 12)
    for _ in range(2):
        backfill_missed_days(store, feed, date(2026, 3, 28), as_of)
        facts = store.read("facts").orderBy("transaction_key").collect()
        assert [(r.transaction_key, r.transaction_id, r.date_part_date.day) for r in facts] == [(1, "b", 29), (2, "a", 29), (3, "c", 31)]
        assert {r.summary_date.day: r.total_transactions for r in store.read("daily").collect()} == {29: 2, 31: 1}


def test_dashboard_job_returns_every_row_of_every_dataset(spark):
    rows = {r.dataset: r.n for r in dashboard_tables_job(spark, data_dir("sf0.001")).groupBy("dataset").count().withColumnRenamed("count", "n").collect()}
    assert rows["view"] == rows["amount_vs_risk"] > 0
    assert rows["kpi_summary"] == 1 and len(rows) >= 11
