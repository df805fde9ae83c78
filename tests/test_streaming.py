import os
from datetime import timedelta, timezone

from pyspark.sql import functions as F

from walletlake.plans import pipeline as P
from walletlake.sources.store import TableStore
from walletlake.streaming import ingest
from walletlake.streaming.ingest import run_ingest_stream

from .rows import feed_frame, feed_row
from .test_pipeline import H, _feed, _seed, _tables


def _land(spark, feed, folder):
    """One Parquet file per arrival hour, its modification time set to the hour."""
    hours = sorted({r[0] for r in feed.select(F.date_trunc("hour", "received_at")).collect()})
    for i, hour in enumerate(hours):
        out = f"{folder}/hour_{i:03d}"
        feed.filter(F.date_trunc("hour", "received_at") == F.lit(hour)).coalesce(1).write.parquet(out)
        stamp = hour.replace(tzinfo=timezone.utc).timestamp()
        for name in os.listdir(out):
            if name.endswith(".parquet"):
                os.utime(os.path.join(out, name), (stamp, stamp))
    return folder


class Stop(RuntimeError):
    pass


def test_stream_resumes_after_a_stop_inside_a_batch(spark, scratch):
    feed = _feed(spark)
    landing = _land(spark, feed, f"{scratch}/landing")
    path = f"{landing}/*"

    whole = _seed(spark, f"{scratch}/whole")
    run_ingest_stream(spark, path, whole, f"{scratch}/ck_whole", files_per_trigger=1)

    stopped = _seed(spark, f"{scratch}/stopped")
    fired = []

    def stop_once(epoch, step):
        if epoch == 2 and step == "facts" and not fired:
            fired.append(epoch)
            raise Stop("stop after the fact write")

    try:
        run_ingest_stream(spark, path, stopped, f"{scratch}/ck_stopped", files_per_trigger=1, after_step=stop_once)
    except Exception:
        assert fired
    run_ingest_stream(spark, path, stopped, f"{scratch}/ck_stopped", files_per_trigger=2)
    assert _tables(stopped) == _tables(whole)

    at_once = _seed(spark, f"{scratch}/at_once")
    P.run_batches(at_once, P.hourly_batches(feed))
    assert _tables(at_once) == _tables(whole)

    # Replaying everything from a fresh checkpoint adds nothing.
    run_ingest_stream(spark, path, whole, f"{scratch}/ck_replay", files_per_trigger=4)
    assert _tables(at_once) == _tables(whole)
    assert {r.load_timestamp for r in whole.read("facts").filter("transaction_key > 41").collect()} <= {
        H + timedelta(hours=k) for k in range(1, 5)}


def test_the_split_of_an_hour_into_files_changes_nothing(spark, scratch):
    # Amounts are missing in a file of their own: only the whole hour has a median to fill them with.
    rows = [
        feed_row(1, "a", ts=H, received=H + timedelta(minutes=1), amount="10.00"),
        feed_row(2, "b", ts=H, received=H + timedelta(minutes=2), amount="30.00"),
        feed_row(3, "c", ts=H, received=H + timedelta(minutes=3), amount=None),
        feed_row(4, "d", ts=H, received=H + timedelta(hours=1), amount=None),
        feed_row(5, "e", ts=H, received=H + timedelta(hours=1, minutes=1), amount="50.00"),
    ]
    for row in rows:
        out = f"{scratch}/landing/file_{row[0]}"
        feed_frame(spark, [row]).coalesce(1).write.parquet(out)
        for name in os.listdir(out):
            os.utime(os.path.join(out, name), (1_700_000_000 + row[0], 1_700_000_000 + row[0]))
    found = []
    for files in (1, 2, 48):
        store = TableStore(spark, f"{scratch}/store_{files}")
        run_ingest_stream(spark, f"{scratch}/landing/*", store, f"{scratch}/checkpoint_{files}", files_per_trigger=files)
        found.append(_tables(store))
    assert found[0] == found[1] == found[2]
    amounts = {row["transaction_id"]: str(row["amount"]) for row in store.read("facts").collect()}
    assert amounts == {"a": "10.00", "b": "30.00", "c": "20.00", "d": "50.00", "e": "50.00"}


def test_many_files_in_any_order_leave_hours_whole(spark, scratch):
    # The first hour's row without an amount lies in the last of 50 files, after rows of a later hour.
    rows = [feed_row(1, "a", ts=H, received=H, amount="10.00")]
    rows += [feed_row(n, f"t{n}", ts=H, received=H + timedelta(hours=1), amount="70.00") for n in range(2, 50)]
    rows += [feed_row(50, "z", ts=H, received=H + timedelta(minutes=5), amount=None)]
    landing = f"{scratch}/landing"
    feed_frame(spark, rows).coalesce(1).sortWithinPartitions("ingest_seq").write.option("maxRecordsPerFile", 1).parquet(landing)
    for n, name in enumerate(sorted(name for name in os.listdir(landing) if name.endswith(".parquet"))):
        os.utime(os.path.join(landing, name), (1_700_000_000 + n, 1_700_000_000 + n))
    store = TableStore(spark, f"{scratch}/store")
    run_ingest_stream(spark, landing, store, f"{scratch}/checkpoint")
    amounts = {row["transaction_id"]: str(row["amount"]) for row in store.read("facts").collect()}
    assert len(amounts) == 50 and amounts["a"] == amounts["z"] == "10.00"


def test_an_open_hour_waits_for_the_rest_of_its_rows(spark, scratch):
    store, landing = TableStore(spark, f"{scratch}/store"), f"{scratch}/landing"

    def land(*rows):
        feed_frame(spark, list(rows)).coalesce(1).write.mode("append").parquet(landing)
        run_ingest_stream(spark, landing, store, f"{scratch}/checkpoint", as_of=H + timedelta(hours=1, minutes=30))
        return {row["transaction_id"]: str(row["amount"]) for row in store.read("facts").collect()}

    assert land(feed_row(1, "a", ts=H, received=H, amount="10.00"), feed_row(2, "b", ts=H, received=H + timedelta(hours=1), amount=None)) == {"a": "10.00"}
    assert land(feed_row(3, "c", ts=H, received=H + timedelta(hours=1, minutes=5), amount="8.00")) == {"a": "10.00"}
    assert land(feed_row(4, "d", ts=H, received=H + timedelta(hours=2), amount="9.00")) == {"a": "10.00", "b": "8.00", "c": "8.00"}


def test_steps_of_a_micro_batch_read_only_the_columns_they_need(spark, scratch, monkeypatch, capsys):
    _feed(spark).write.parquet(f"{scratch}/landing")
    applied = []

    def explain(rows, *args, **kwargs):
        rows.select("amount").explain()
        applied.append(rows.count())

    monkeypatch.setattr(ingest, "process_arrivals", explain)
    run_ingest_stream(spark, f"{scratch}/landing", _seed(spark, f"{scratch}/store"), f"{scratch}/ck")
    plans = capsys.readouterr().out
    assert sum(applied) == _feed(spark).count()
    assert plans.count("FileScan parquet [amount#") == plans.count("Scan") == len(applied)
