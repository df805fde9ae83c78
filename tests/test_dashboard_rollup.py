"""Kept dashboard counts against the datasets computed from all facts."""

from datetime import date, datetime, timedelta

import pytest

from walletlake.operators import analytics as A
from walletlake.plans import dashboard_rollup as D
from walletlake.plans import folder_jobs as J
from walletlake.plans.pipeline import rolling_etl_run
from walletlake.sources.store import TableStore

from .conftest import data_dir
from .frames import diff
from .rows import feed_frame, feed_row

AS_OF = datetime(2026, 4, 1)


def plain(frame):
    return sorted((tuple(round(v, 6) if isinstance(v, float) else v for v in row) for row in frame.collect()), key=repr)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_kept_counts_give_the_same_datasets(spark, folder):
    f = J.Folder(spark, data_dir(folder))
    rollup = D.DashboardRollup(f.new_store("rollup-test"))
    assert rollup.refresh()
    view = A.analytics_view(f.facts(), f.daily(), AS_OF)
    assert plain(rollup.box_stats(AS_OF)) == plain(A.amount_box_stats(view))
    assert plain(rollup.kpis(AS_OF)) == plain(A.kpi_summary(view))
    kept = rollup.values(AS_OF)
    assert plain(kept.where("dimension = 'channel'").select("value", "transaction_count")) == plain(A.count_by(view, "channel"))
    assert rollup.refresh() == []


def test_only_days_with_new_facts_are_counted_again(spark, scratch):
    store = TableStore(spark, scratch)
    rollup = D.DashboardRollup(store)
    assert rollup.refresh() == []
    empty = rollup.kpis(AS_OF).first()
    assert (empty.total_transactions, empty.busiest_hour, empty.transaction_types) == (0, None, 0)

    days = [AS_OF - timedelta(days=n) for n in (1, 2, 3)]
    rows = [feed_row(n, f"t{n}", ts=day) for n, day in enumerate(days)]
    rolling_etl_run(store, feed_frame(spark, rows), AS_OF)
    assert rollup.refresh() == sorted(day.date() for day in days)
    rolling_etl_run(store, feed_frame(spark, [*rows, feed_row(9, "t9", ts=days[1])]), AS_OF + timedelta(hours=1))
    assert rollup.refresh() == [date(2026, 3, 30)]
    counts = {row.value: row.transaction_count for row in rollup.values(AS_OF).where("dimension = 'date_part_date'").collect()}
    assert counts == {"2026-03-31": 1, "2026-03-30": 2, "2026-03-29": 1}


def test_refreshed_dashboard_equals_its_statement(spark):
    folder = data_dir("sf0.01")
    assert diff(D.refreshed_dashboard(spark, folder), folder, D.REFRESHED_VALUES_SQL) is None
