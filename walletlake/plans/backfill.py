"""Backfill: re-run calendar days from the feed, any number of them in one run."""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.columns import ntz_literal
from ..operators.summaries import daily_summary
from ..sources.store import TableStore, batch_label
from . import pipeline as P


def backfill_date(store: TableStore, feed: DataFrame, day: date | None, as_of: datetime) -> bool:
    """Transform one day alone, add its missing facts and replace its summary.

    Without a day, it is the one before ``as_of``. Returns False, changing
    nothing, when the feed has no row on that day.
    """
    day = day or (as_of - timedelta(days=1)).date()
    return bool(backfill_missed_days(store, feed, day, as_of, day))


def backfill_missed_days(store: TableStore, feed: DataFrame, first_day: date, as_of: datetime, last_day: date | None = None) -> list[date]:
    """Backfill each day, up to the one before ``as_of`` if no last day is given.

    Each day is a batch of its own: fill values and gaps see only that day, and
    an id belongs to the first day that has it. All days are loaded together,
    with the same result as one after another. Stored facts are never
    rewritten; no audit rows and no alerts are written. Returns the days that
    had feed rows. Repeating it changes nothing.
    """
    last_day = last_day or (as_of - timedelta(days=1)).date()
    store.create_tables()
    start, end = (ntz_literal(datetime.combine(day, datetime.min.time())) for day in (first_day, last_day + timedelta(days=1)))
    rows = feed.where((F.col("transaction_date") >= start) & (F.col("transaction_date") < end))
    day = F.to_date("transaction_date")
    touched = rows.select(day.alias("date_part_date")).distinct()
    days = sorted(row[0] for row in touched.collect())
    if not days:
        return []
    purpose = f"backfill of {first_day} to {last_day} at {batch_label(as_of)}"
    run = store.begin_run(purpose)
    batch = F.year(day) * 10**4 + F.month(day) * 100 + F.dayofmonth(day)
    slices = rows.withColumn(P.BATCH, batch.cast("long")).withColumn(P.AS_OF, ntz_literal(as_of))
    transformed = P._materialize(P.transform_rows(slices, batch_cols=P.BATCH_KEYS, keep=["ingest_seq"]))
    top = store.top_ids(run)
    store.write_batches("facts", P.with_keys(P.unstored_rows(store, transformed, run), top[0]), run)
    facts = store.read("facts").where(F.col("date_part_date").between(F.lit(days[0]), F.lit(days[-1])))
    store.write_daily(daily_summary(facts, touched))
    store.finish_run(run, purpose, top)
    return days
