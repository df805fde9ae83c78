"""Per-sender sequence features: previous transaction time, gap and velocity flag.

A sender's rows are ordered by time (NULL times last), then by arrival
sequence. A plain ``Window.partitionBy(sender)`` would put a very active
sender (a tenth of all rows, say) into one task. Instead each sender's distinct
times are looked through in ranges of equal row counts (see
``latest_of_earlier_rows``): of the rows at one time, the first follows the
sender's time before it, and the others follow a row of the same time.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .. import rules
from .ordering import _sorted_ranges, latest_of_earlier_rows, with_global_position


def previous_time(
    df: DataFrame,
    sender_col: str = "sender_phone",
    ts_col: str = "transaction_date",
    seq_col: str = "ingest_seq",
    batch_cols: Sequence[str] = (),
    out_col: str = "prev_transaction_time",
    partitions: int | None = None,
) -> DataFrame:
    """Add the time of the same sender's previous row (NULL for the first row
    and for a NULL sender). ``batch_cols`` keep independent batches apart.

    ``seq_col`` is unique. Only distinct times are sorted; the rows themselves
    are shuffled once, by sender and time, and find theirs by hash.
    """
    keys = [*batch_cols, sender_col]
    times = df.where(F.col(sender_col).isNotNull()).groupBy(*keys, ts_col).agg(F.min(seq_col).alias("_first_seq"))
    times = latest_of_earlier_rows(times, keys, [F.col(ts_col).asc_nulls_last()], ts_col, "_earlier", partitions)
    times = times.withColumnsRenamed({name: f"_of_{name}" for name in [*keys, ts_col]})
    same = F.col(ts_col).eqNullSafe(F.col(f"_of_{ts_col}"))
    for key in keys:
        same = same & (F.col(key) == F.col(f"_of_{key}"))
    prev = F.when(F.col(seq_col) == F.col("_first_seq"), F.col("_earlier")).when(F.col("_first_seq").isNotNull(), F.col(ts_col))
    return df.join(times.hint("shuffle_hash"), same, "left").withColumn(out_col, prev.cast("timestamp_ntz")).drop(*times.columns)


def minutes_between(earlier, later) -> Column:
    """Fractional minutes from ``earlier`` to ``later``, exact to the microsecond."""
    e = F.col(earlier) if isinstance(earlier, str) else earlier
    l_ = F.col(later) if isinstance(later, str) else later
    return (F.timestamp_diff("MICROSECOND", e, l_).cast("double") / F.lit(60_000_000.0))


def velocity_flag(gap, minutes: float = rules.VELOCITY_MINUTES) -> Column:
    """1 when the gap is strictly below ``minutes``, otherwise 0 (NULL gap too)."""
    g = F.col(gap) if isinstance(gap, str) else gap
    return F.when(g < F.lit(minutes), F.lit(1)).otherwise(F.lit(0))


def add_velocity(df: DataFrame, batch_cols: Sequence[str] = (), **kwargs) -> DataFrame:
    """Add prev_transaction_time, time_since_prev_transaction and is_suspicious_velocity."""
    out = previous_time(df, batch_cols=batch_cols, **kwargs)
    ts_col = kwargs.get("ts_col", "transaction_date")
    out = out.withColumn("time_since_prev_transaction", minutes_between("prev_transaction_time", ts_col))
    return out.withColumn("is_suspicious_velocity", velocity_flag("time_since_prev_transaction"))


def sender_timeline(df: DataFrame, sender_col: str = "sender_phone", ts_col: str = "transaction_date", seq_col: str = "ingest_seq") -> DataFrame:
    """Number rows 1..n by sender (NULL last), then time (NULL last), then sequence."""
    order = [F.col(sender_col).asc_nulls_last(), F.col(ts_col).asc_nulls_last(), F.col(seq_col).asc()]
    return with_global_position(df.select(seq_col, sender_col, ts_col), order, name="timeline_pos")


def _put(ranks: list, times: list, rank: int, time: int) -> None:
    """Add a candidate. Later rows no longer look for those before it of the same or a higher rank."""
    while ranks and ranks[-1] >= rank:
        ranks.pop()
        times.pop()
    ranks.append(rank)
    times.append(time)


def _columns(batch: pa.RecordBatch) -> list[list]:
    """Time in microseconds, rank and query id of each row."""
    return [batch.column("transaction_date").cast(pa.int64()).to_pylist(), batch.column("_rank").to_pylist(), batch.column("_qid").to_pylist()]


def _open_candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per range: the candidates of its last sender that a later range may look for."""
    place = first = sender = None
    ranks, times = [], []
    for batch in batches:
        if not batch.num_rows:
            continue
        senders = batch.column("sender_phone")
        if place is None:
            place, first = batch.column("_range")[0].as_py(), senders[0].as_py()
        if senders[-1].as_py() != sender:
            sender, ranks, times = senders[-1].as_py(), [], []
        mine = batch.filter(pc.and_(pc.equal(senders, pa.scalar(sender, senders.type)), pc.is_null(batch.column("_qid"))))
        for time, rank, _ in zip(*_columns(mine)):
            _put(ranks, times, rank, time)
    if place is not None:
        row = {"_range": place, "one_sender": first == sender, "sender": sender, "ranks": ranks, "times": times}
        yield pa.RecordBatch.from_pylist([row], pa.schema([
            ("_range", pa.int32()), ("one_sender", pa.bool_()), ("sender", pa.string()), ("ranks", pa.list_(pa.int32())), ("times", pa.list_(pa.int64())),
        ]))


def _carried(ends: list) -> dict[int, tuple]:
    """For each range, the sender that the range before it ended with and that sender's candidates so far."""
    carried, sender, ranks, times = {}, None, [], []
    for end in sorted(ends, key=lambda end: end["_range"]):
        carried[end["_range"]] = (sender, ranks, times)
        goes_on = end["one_sender"] and end["sender"] == sender
        sender, ranks, times = end["sender"], [*ranks] if goes_on else [], [*times] if goes_on else []
        for rank, time in zip(end["ranks"], end["times"]):
            _put(ranks, times, rank, time)
    return carried


def latest_earlier_of_lower_rank(candidates: DataFrame, queries: DataFrame, levels: int, partitions: int | None = None) -> DataFrame:
    """For each query, the latest candidate time not after it among candidates
    of the same sender with a lower rank.

    ``candidates``: (sender_phone, transaction_date, _rank);
    ``queries``: (_qid, sender_phone, transaction_date, _rank), ranks in
    [0, 2**levels). Returns (_qid, _latest), without queries that have none.

    All rows are sorted once by sender, time and rank, in ranges of about equal
    row counts, so a very active sender is spread over many tasks. One pass over
    a range keeps the candidates that no later one of the same or a lower rank
    hides: at most one per rank, in which a query finds its own by bisection.
    Each range gets those of the sender that it continues from the ranges
    before it; only these, one short list per range, are gathered.
    """
    known = F.col("sender_phone").isNotNull() & F.col("transaction_date").isNotNull()
    columns = ["sender_phone", "transaction_date", F.col("_rank").cast("int").alias("_rank")]
    asked = queries.where(known & F.col("_qid").isNotNull()).select(*columns, F.col("_qid").cast("long").alias("_qid"))
    rows = candidates.where(known).select(*columns, F.lit(None).cast("long").alias("_qid")).unionByName(asked)
    ranges = _sorted_ranges(rows, [F.col("sender_phone"), F.col("transaction_date"), F.col("_rank")], partitions)
    ends = ranges.mapInArrow(_open_candidates, "_range int, one_sender boolean, sender string, ranks array<int>, times array<bigint>")
    carried = _carried(ends.collect())

    def look_back(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sender = ranks = times = None
        for batch in batches:
            if ranks is None and batch.num_rows:
                sender, ranks, times = carried[batch.column("_range")[0].as_py()]
            asked, found = [], []
            for of, time, rank, qid in zip(batch.column("sender_phone").to_pylist(), *_columns(batch)):
                if of != sender:
                    sender, ranks, times = of, [], []
                if qid is None:
                    _put(ranks, times, rank, time)
                elif lower := bisect_left(ranks, rank):
                    asked.append(qid)
                    found.append(times[lower - 1])
            yield pa.RecordBatch.from_arrays([pa.array(asked, pa.int64()), pa.array(found, pa.int64()).cast(pa.timestamp("us"))], ["_qid", "_latest"])

    return ranges.mapInArrow(look_back, "_qid bigint, _latest timestamp_ntz").groupBy("_qid").agg(F.max("_latest").alias("_latest"))
