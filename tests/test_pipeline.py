from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from walletlake import schemas
from walletlake.plans import pipeline as P
from walletlake.plans.backfill import backfill_date
from walletlake.sources.store import TableStore, write_table

from .rows import feed_frame, feed_row

H = datetime(2026, 3, 30, 10, 0)


def _feed(spark):
    """Four arrival hours with resends, a late row, a NULL id, a hot sender and high scores."""
    rows = [
        feed_row(1, "a", sender="hot", ts=H + timedelta(minutes=5), received=H + timedelta(minutes=6), score=80),
        feed_row(2, "b", sender="hot", ts=H + timedelta(minutes=7), received=H + timedelta(minutes=8)),
        feed_row(3, None, sender="x", ts=H + timedelta(minutes=9), received=H + timedelta(minutes=9), amount=None),
        feed_row(4, "c", sender="x", ts=H + timedelta(minutes=30), received=H + timedelta(minutes=31), location=None),
        # Hour 2: resend of "a" with another amount, a new row of the hot sender.
        feed_row(5, "a", sender="hot", ts=H + timedelta(minutes=5), received=H + timedelta(hours=1, minutes=1), amount="999.00", score=80),
        feed_row(6, "d", sender="hot", ts=H + timedelta(hours=1, minutes=2), received=H + timedelta(hours=1, minutes=3), score=90),
        feed_row(7, None, sender="y", ts=H + timedelta(hours=1, minutes=4), received=H + timedelta(hours=1, minutes=5)),
        # Hour 3: a late row that happened before "b", and a negative amount.
        feed_row(8, "e", sender="hot", ts=H + timedelta(minutes=6), received=H + timedelta(hours=2, minutes=10), score=75),
        feed_row(9, "f", sender="x", ts=H + timedelta(hours=2, minutes=11), received=H + timedelta(hours=2, minutes=12), amount="-4.00"),
        # Hour 4: a row older than the seven-day horizon and one exactly at a gap of 4 minutes to "d".
        feed_row(10, "g", sender="hot", ts=H - timedelta(days=8), received=H + timedelta(hours=3, minutes=1)),
        feed_row(11, "h", sender="hot", ts=H + timedelta(hours=1, minutes=6), received=H + timedelta(hours=3, minutes=2), status="FAILED"),
    ]
    return feed_frame(spark, rows)


def _seed(spark, root):
    store = TableStore(spark, root)
    stored = feed_frame(spark, [feed_row(100, "z", sender="hot", ts=H - timedelta(minutes=1), score=95)])
    facts = P.transform_rows(P.recent_slice(stored, H), batch_cols=P.BATCH_KEYS, keep=["ingest_seq"], materialize=False)
    facts = facts.withColumn("transaction_key", F.lit(41).cast("long")).withColumn("load_timestamp", F.lit(H).cast("timestamp_ntz"))
    alerts = spark.createDataFrame(
        [(7, "old", H, 99, "High Risk", "CLOSED", "analyst_1", "made-up note for the test", H)], schemas.ALERT_SCHEMA)
    return store.bootstrap(facts=schemas.conform(facts, schemas.FACT_SCHEMA), alerts=alerts)


def _tables(store):
    out = {}
    for name in ("facts", "audit", "daily", "alerts"):
        out[name] = sorted(map(tuple, store.read(name).collect()), key=repr)
    return out


@pytest.mark.parametrize("history", [None, 7])
def test_many_hours_at_once_equal_one_hour_at_a_time(spark, scratch, history):
    slices = P.hourly_batches(_feed(spark))
    together = _seed(spark, f"{scratch}/together")
    P.run_batches(together, slices, stored_history_days=history)
    one_by_one = _seed(spark, f"{scratch}/one_by_one")
    for label in sorted(r[0] for r in slices.select(P.BATCH).distinct().collect()):
        P.run_batches(one_by_one, slices.filter(F.col(P.BATCH) == label), stored_history_days=history)
    assert _tables(together) == _tables(one_by_one)


def test_stored_history_reaches_back_to_earlier_hours(spark, scratch):
    store = _seed(spark, scratch)
    P.run_batches(store, P.hourly_batches(_feed(spark)), stored_history_days=7)
    facts = {r.transaction_id: r for r in store.read("facts").collect()}
    # "a" follows the stored "z" one minute earlier... six minutes later: not suspicious.
    assert facts["a"].time_since_prev_transaction == 6.0
    # "d" (hour 2) reaches back to "b" stored by hour 1.
    assert facts["d"].time_since_prev_transaction == 55.0
    # The late "e" (hour 3) sees "a", stored earlier, one minute before it.
    assert facts["e"].time_since_prev_transaction == 1.0 and facts["e"].is_suspicious_velocity == 1


def test_rolling_run_twice_changes_nothing_and_keeps_closed_alerts(spark, scratch):
    store = _seed(spark, scratch)
    feed = _feed(spark)
    as_of = H + timedelta(hours=4)
    P.rolling_etl_run(store, feed, as_of)
    first = _tables(store)
    P.rolling_etl_run(store, feed, as_of)
    assert _tables(store) == first
    alerts = {r.transaction_id: r for r in store.read("alerts").collect()}
    assert alerts["old"].status == "CLOSED" and alerts["old"].analyst_assigned == "analyst_1"
    assert alerts["z"].status == "OPEN" and alerts["z"].alert_id > 7
    assert {"a", "d", "e"} <= set(alerts)
    keys = [r.transaction_key for r in store.read("facts").collect()]
    assert len(keys) == len(set(keys)) and min(k for k in keys if k != 41) == 42


def test_backfill_adds_missing_day_rows_and_is_repeatable(spark, scratch):
    store = _seed(spark, scratch)
    feed = _feed(spark)
    assert backfill_date(store, feed, H.date(), H + timedelta(days=2))
    first = _tables(store)
    backfill_date(store, feed, H.date(), H + timedelta(days=2))
    assert _tables(store) == first
    day = [r for r in first["daily"] if r[0] == H.date()]
    assert len(day) == 1 and day[0][1] == len([r for r in first["facts"] if r[8] == H.date()])
    assert not backfill_date(store, feed, H.date() - timedelta(days=30), H)


def test_write_table_modes(spark, scratch):
    df = spark.createDataFrame([(1, "x")], "a int, b string")
    assert write_table(df, scratch, "t_1", "fail")
    assert write_table(df, scratch, "t_1", "append")
    assert not write_table(df.limit(0), scratch, "t_1", "replace")
    assert spark.read.parquet(f"{scratch}/t_1").count() == 2
    with pytest.raises(Exception):
        write_table(df, scratch, "t_1", "fail")
    with pytest.raises(ValueError):
        write_table(df, scratch, "t_1; drop", "append")


def test_transform_keeps_at_most_one_null_id(spark):
    result = P.transform(_feed(spark), report_counts=True)
    ids = [r.transaction_id for r in result.frame.collect()]
    assert ids.count(None) == 1 and len(ids) == len(set(ids))
    assert result.clean_counts["rows_in"] == 11
    report = {(r.check, r.column_name): r.value for r in result.report.collect()}
    assert report[("duplicate_ids", "transaction_id")] == "2" and report[("negative_amounts", "amount")] == "1"


def test_next_run_alerts_facts_a_backfill_loaded(spark, scratch):
    store = _seed(spark, scratch)
    day = H.date() + timedelta(days=1)
    late = feed_frame(spark, [feed_row(50, "bf", sender="q", ts=H + timedelta(days=1, hours=2), score=88)])
    assert backfill_date(store, late, day, H + timedelta(days=1, hours=5))
    assert "bf" not in {r.transaction_id for r in store.read("alerts").collect()}
    P.rolling_etl_run(store, _feed(spark), H + timedelta(days=2))
    alerts = {r.transaction_id: r for r in store.read("alerts").collect()}
    assert alerts["bf"].status == "OPEN" and alerts["bf"].risk_score == 88
    ids = [r.alert_id for r in store.read("alerts").collect()]
    assert len(ids) == len(set(ids))


def _ids(store, name="facts"):
    return sorted(r.transaction_id or "" for r in store.read(name).collect())


def _unique(store):
    keys = [r.transaction_key for r in store.read("facts").collect()]
    alerts = [r.alert_id for r in store.read("alerts").collect()]
    return len(keys) == len(set(keys)) and len(alerts) == len(set(alerts))


def test_an_hour_split_over_two_loads_keeps_both_parts(spark, scratch):
    store = TableStore(spark, scratch)
    hour = P.hourly_batches(feed_frame(spark, [feed_row(n, name, ts=H, received=H + timedelta(minutes=n)) for n, name in enumerate("abc", 1)]))
    P.run_batches(store, hour.filter("ingest_seq < 3"))
    P.run_batches(store, hour.filter("ingest_seq = 3"))
    assert _ids(store) == _ids(store, "audit") == ["a", "b", "c"] and _unique(store)


def test_runs_out_of_order_add_nothing_twice(spark, scratch):
    store, feed = TableStore(spark, scratch), feed_frame(spark, [feed_row(1, "a", ts=H, received=H, score=90)])
    backfill_date(store, feed, H.date(), H + timedelta(days=2))
    P.rolling_etl_run(store, feed, H + timedelta(days=2))
    P.rolling_etl_run(store, feed, H + timedelta(days=1))
    assert _ids(store) == _ids(store, "audit") == _ids(store, "alerts") == ["a"]
    assert [r.total_transactions for r in store.read("daily").collect()] == [1]


def test_backfills_in_either_order_never_repeat_keys(spark, scratch):
    rows = [feed_row(1, "a", ts=H, received=H), feed_row(2, "b", ts=H + timedelta(days=1), received=H)]
    store = TableStore(spark, scratch)
    for day in (1, 0):
        backfill_date(store, feed_frame(spark, rows), H.date() + timedelta(days=day), H + timedelta(days=3))
    assert _ids(store) == ["a", "b"] and _unique(store)


def test_a_closed_alert_survives_a_repeated_run(spark, scratch):
    store, feed = TableStore(spark, scratch), feed_frame(spark, [feed_row(1, "a", ts=H, received=H, score=90)])
    P.rolling_etl_run(store, feed, H)
    closed = store.read("alerts", with_batch=True).withColumn("status", F.lit("CLOSED"))
    store.write_batches("alerts", P._materialize(closed))
    P.rolling_etl_run(store, feed, H)
    assert [r.status for r in store.read("alerts").collect()] == ["CLOSED"]


def test_a_run_stopped_halfway_is_repaired_after_another_run(spark, scratch):
    store = TableStore(spark, scratch)
    first = P.recent_slice(feed_frame(spark, [feed_row(1, "a", ts=H, received=H, score=90)]), H)
    later = P.recent_slice(feed_frame(spark, [feed_row(2, "b", ts=H, received=H, score=90)]), H + timedelta(hours=1))

    def stop(step):
        if step == "facts":
            raise RuntimeError("stopped")

    with pytest.raises(RuntimeError):
        P.run_batches(store, first, after_step=stop)
    P.run_batches(store, later)
    P.run_batches(store, first)
    assert _ids(store) == _ids(store, "audit") == _ids(store, "alerts") == ["a", "b"] and _unique(store)


def test_runs_that_start_at_the_same_moment_keep_their_rows(spark, scratch):
    stores = [TableStore(spark, scratch), TableStore(spark, scratch)]
    stores[0].create_tables()
    for store in stores:
        store.top_ids("none")  # both list the runs before either has begun
    for store, name in zip(stores, "ab"):
        run = store.begin_run(f"run {name}")
        assert run.startswith("000000000001")
        audit = feed_frame(spark, [feed_row(1, name, ts=H)]).withColumn("load_timestamp", F.lit(H).cast("timestamp_ntz"))
        store.write_batches("audit", audit.withColumn("load_batch", F.lit(run)))
    assert _ids(TableStore(spark, scratch), "audit") == ["a", "b"]
    assert TableStore(spark, scratch).begin_run("next").startswith("000000000002")


def test_a_run_that_stopped_after_its_facts_does_not_transform_them_again(spark, scratch):
    rows = P.recent_slice(feed_frame(spark, [feed_row(1, "a", ts=H, received=H, score=90), feed_row(2, "b", ts=H, received=H)]), H)
    whole, stopped, steps = TableStore(spark, f"{scratch}/whole"), TableStore(spark, f"{scratch}/stopped"), []
    P.run_batches(whole, rows)

    def stop(step):
        if step == "facts":
            raise RuntimeError("stopped")

    with pytest.raises(RuntimeError):
        P.run_batches(stopped, rows, after_step=stop, purpose="load", same_rows=True)
    P.run_batches(stopped, rows, after_step=steps.append, purpose="load", same_rows=True)
    assert steps == ["top ids", "daily", "alert scope", "alerts", "run log"]
    assert _tables(stopped) == _tables(whole)
