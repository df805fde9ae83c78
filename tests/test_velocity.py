import random
from datetime import datetime, timedelta

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from walletlake.operators import velocity
from walletlake.operators.ordering import _sorted_ranges, latest_of_earlier_rows, with_global_position
from walletlake.operators.velocity import add_velocity, latest_earlier_of_lower_rank, previous_time, sender_timeline

from .rows import feed_frame, feed_row

T0 = datetime(2026, 3, 30, 10, 0)


def test_gap_and_flag_edges(spark):
    rows = [feed_row(0, "a", ts=T0), feed_row(1, "b", ts=T0), feed_row(2, "c", ts=T0 + timedelta(seconds=299.5)),
            feed_row(3, "d", ts=T0 + timedelta(seconds=599.5)), feed_row(4, "e", ts=None), feed_row(5, "f", ts=None),
            feed_row(6, "g", sender=None, ts=T0)]
    out = {r.transaction_id: r for r in add_velocity(feed_frame(spark, rows)).collect()}
    assert out["a"].prev_transaction_time is None and out["a"].is_suspicious_velocity == 0
    assert out["b"].time_since_prev_transaction == 0 and out["b"].is_suspicious_velocity == 1
    assert abs(out["c"].time_since_prev_transaction - 299.5 / 60) < 1e-12 and out["c"].is_suspicious_velocity == 1
    assert out["d"].time_since_prev_transaction == 5.0 and out["d"].is_suspicious_velocity == 0
    assert out["e"].prev_transaction_time == T0 + timedelta(seconds=599.5)
    assert out["f"].prev_transaction_time is None
    assert out["g"].prev_transaction_time is None


def _random_feed(spark, n=400, seed=7):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        sender = "hot" if rnd.random() < 0.4 else (None if rnd.random() < 0.05 else f"s{rnd.randint(0, 9)}")
        ts = None if rnd.random() < 0.05 else T0 + timedelta(minutes=rnd.randint(0, 3000), microseconds=rnd.choice([0, 0, 17]))
        rows.append(feed_row(i, f"t{i}", sender=sender, ts=ts))
    return feed_frame(spark, rows)


@pytest.mark.parametrize("partitions", [1, 3, 40])
def test_lag_over_ranges_equals_one_window(spark, partitions):
    df = _random_feed(spark)
    w = Window.partitionBy("sender_phone").orderBy(F.col("transaction_date").asc_nulls_last(), "ingest_seq")
    naive = df.select("ingest_seq", F.when(F.col("sender_phone").isNotNull(), F.lag("transaction_date").over(w)).alias("p"))
    got = previous_time(df, partitions=partitions).select("ingest_seq", F.col("prev_transaction_time").alias("p"))
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, naive.collect()))


def test_global_position_equals_row_number(spark):
    df = _random_feed(spark).repartition(5)
    order = [F.col("sender_phone").asc_nulls_last(), F.col("transaction_date").asc_nulls_last(), F.col("ingest_seq")]
    naive = df.select("ingest_seq", F.row_number().over(Window.orderBy(*order)).alias("pos"))
    got = with_global_position(df, order, name="pos", start=1, partitions=3).select("ingest_seq", "pos")
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, naive.collect()))
    timeline = sender_timeline(df).select("ingest_seq", "timeline_pos")
    assert sorted(map(tuple, timeline.collect())) == sorted(map(tuple, naive.collect()))


def test_latest_earlier_of_lower_rank_matches_brute_force(spark):
    rnd = random.Random(3)
    cands = [(rnd.choice(["hot", "hot", "a", "b"]), T0 + timedelta(minutes=rnd.randint(0, 500)), rnd.randint(0, 12)) for _ in range(300)]
    queries = [(q, rnd.choice(["hot", "a", "b", "c"]), T0 + timedelta(minutes=rnd.randint(0, 500)), rnd.randint(0, 12)) for q in range(200)]
    cdf = spark.createDataFrame(cands, "sender_phone string, transaction_date timestamp_ntz, _rank int")
    qdf = spark.createDataFrame(queries, "_qid long, sender_phone string, transaction_date timestamp_ntz, _rank int")
    got = dict(map(tuple, latest_earlier_of_lower_rank(cdf, qdf, levels=4).collect()))
    for qid, s, t, r in queries:
        want = max((ct for cs, ct, cr in cands if cs == s and ct <= t and cr < r), default=None)
        assert got.get(qid) == want, (qid, s, t, r)


@pytest.mark.parametrize("partitions", [1, 4, 60])
def test_values_are_carried_over_many_ranges_of_one_key(spark, partitions):
    rnd = random.Random(11)
    rows = [(rnd.choice("aabbbbbbbbbbc"), n, rnd.choice([None, None, None, rnd.randint(0, 1000)])) for n in range(300)]
    df = spark.createDataFrame(rows, "k string, n int, v int")
    got = latest_of_earlier_rows(df, ["k"], [F.col("n")], "v", "best", partitions).collect()
    assert len(got) == len(rows)
    for row in got:
        assert row.best == max((v for k, n, v in rows if k == row.k and n < row.n and v is not None), default=None)


def test_one_sender_in_one_hour_is_spread_over_tasks(spark):
    rows = [feed_row(n, f"t{n}", sender="hot", ts=T0 + timedelta(milliseconds=n)) for n in range(2000)]
    times = feed_frame(spark, rows).select("sender_phone", "transaction_date")
    found = latest_of_earlier_rows(times, ["sender_phone"], [F.col("transaction_date")], "transaction_date", "earlier", partitions=8)
    assert found.where("earlier IS NULL").count() == 1
    largest = _sorted_ranges(times, [F.col("sender_phone"), F.col("transaction_date")], 8).groupBy("_range").count().agg(F.max("count")).first()[0]
    assert largest < 2000 / 4


@pytest.mark.parametrize("partitions", [1, 30])
def test_each_row_is_sorted_once_however_many_ranks_there_are(spark, monkeypatch, partitions):
    rnd = random.Random(5)

    def rows(n):
        return [(rnd.choice(["hot", "hot", "hot", "a"]), T0 + timedelta(minutes=rnd.randint(0, 90)), rnd.randint(0, 700)) for _ in range(n)]

    cands, queries, sorted_rows = rows(300), rows(200), []

    def counted(df, *args):
        ranges = _sorted_ranges(df, *args)
        sorted_rows.append(ranges.count())
        return ranges

    monkeypatch.setattr(velocity, "_sorted_ranges", counted)
    cdf = spark.createDataFrame(cands, "sender_phone string, transaction_date timestamp_ntz, _rank int")
    qdf = spark.createDataFrame([(i, *q) for i, q in enumerate(queries)], "_qid long, sender_phone string, transaction_date timestamp_ntz, _rank int")
    got = dict(map(tuple, latest_earlier_of_lower_rank(cdf, qdf, levels=10, partitions=partitions).collect()))
    assert sorted_rows == [500]
    for i, (s, t, r) in enumerate(queries):
        assert got.get(i) == max((ct for cs, ct, cr in cands if cs == s and ct <= t and cr < r), default=None)
