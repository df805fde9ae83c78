"""Case export and money passed on, on small made-up rows; and days backfilled together."""

from datetime import date, datetime, timedelta
from decimal import Decimal

from pyspark.sql import functions as F

from walletlake import schemas
from walletlake.plans.account_flows import pass_through
from walletlake.plans.backfill import backfill_date, backfill_missed_days
from walletlake.plans.case_export import export_cases
from walletlake.plans.repairs import without_repeats
from walletlake.sources.store import TableStore

from .rows import feed_frame, feed_row

T = datetime(2026, 3, 5, 9, 30)


def _facts(spark, rows):
    """(key, id, sender, receiver, minutes after T, amount, status) as stored facts; other columns are NULL."""
    schema = "transaction_key bigint, transaction_id string, sender_phone string, receiver_phone string, transaction_date timestamp_ntz, amount decimal(15,2), status string"
    made = [(k, i, s, r, T + timedelta(minutes=m), a and Decimal(a), status) for k, i, s, r, m, a, status in rows]
    missing = [F.lit(None).cast(f.dataType).alias(f.name) for f in schemas.FACT_SCHEMA.fields if f.name not in schema]
    return spark.createDataFrame(made, schema).select("*", *missing)


def test_money_passed_on_within_the_hour(spark):
    done = "COMPLETED"
    facts = _facts(spark, [
        (1, "a", "x", "y", 0, "10.00", done),
        (2, "b", "y", "z", 60, "4.00", done),  # exactly an hour after
        (3, "b", "y", "z", 60, "4.00", done),  # stored again
        (4, "c", "y", "z", 61, "5.00", done),  # too late
        (5, None, "z", "x", 60, None, done),  # at the instant of a receipt, without an amount
        (6, "d", "z", "x", 59, "7.00", done),  # before its first receipt
        (7, "e", "y", "z", 1, "9.00", "FAILED"),
        (8, "f", "z", "z", 62, "1.00", done),  # to itself
    ])
    got = {row["phone"]: tuple(map(str, row[1:])) for row in pass_through(facts).collect()}
    assert got == {"y": ("10.00", "9.00", "1", "4.00"), "z": ("9.00", "7.00", "1", "0.00"), "x": ("7.00", "10.00", "0", "0.00")}


def test_exported_cases_keep_notes_of_several_lines(spark, scratch):
    notes = ['"first"\r\n\n second, "quoted" ', None, "", "\\"]
    alerts = spark.createDataFrame([(n, "ab"[n % 2], T, 90, None, "OPEN", None, text, None) for n, text in enumerate(notes)], schemas.ALERT_SCHEMA)
    facts = _facts(spark, [(2, "a", "late", "y", 0, "2.00", "X"), (1, "a", "first", "y", 0, "1.00", "X")])
    got = {row["alert_id"]: (row["case_notes"], row["sender_phone"], row["alert_timestamp"]) for row in export_cases(alerts, facts, f"{scratch}/cases").collect()}
    assert got == {n: (text, "first" if n % 2 == 0 else None, T) for n, text in enumerate(notes)}


def test_only_dates_with_repeated_facts_are_stored_anew(spark, scratch):
    rows = [(1, "a", 0), (2, "b", 0), (3, "a", 0), (4, "c", 1440), (5, "b", None), (6, "d", None)]
    facts = _facts(spark, [(key, name, "x", "y", minutes or 0, "1.00", "X") for key, name, minutes in rows])
    undated = F.col("transaction_key") >= 5
    facts = facts.withColumn("date_part_date", F.when(~undated, F.to_date("transaction_date"))).select(*schemas.FACT_COLUMNS)
    repaired, dates = without_repeats(facts, scratch)
    assert set(dates) == {T.date(), None}
    assert sorted(row["transaction_key"] for row in repaired.collect()) == [1, 2, 4, 6]
    assert sorted(row[0] for row in spark.read.parquet(f"{scratch}/facts").select("transaction_key").collect()) == [1, 2, 6]
    again, dates = without_repeats(repaired, f"{scratch}/again")
    assert dates == [] and again.count() == 4


def test_days_backfilled_together_equal_one_after_another(spark, scratch):
    feed = feed_frame(spark, [
        feed_row(1, "a", ts=T, received=T, amount="10.00"),
        feed_row(2, "b", ts=T, received=T, amount=None),
        feed_row(3, "a", ts=T + timedelta(days=1), received=T, amount="70.00"),
        feed_row(4, "c", ts=T + timedelta(days=1), received=T, amount=None),
        feed_row(5, "d", ts=T + timedelta(days=3), received=T, amount="-1.00"),
    ])
    together, in_turn = (TableStore(spark, f"{scratch}/{name}") for name in ("together", "in_turn"))
    days = [date(2026, 3, 5), date(2026, 3, 6), date(2026, 3, 8)]
    assert backfill_missed_days(together, feed, days[0], T + timedelta(days=5)) == days
    assert [backfill_date(in_turn, feed, days[0] + timedelta(days=n), T + timedelta(days=5)) for n in range(5)] == [True, True, False, True, False]
    for name in ("facts", "daily"):
        assert sorted(map(tuple, together.read(name).collect()), key=repr) == sorted(map(tuple, in_turn.read(name).collect()), key=repr)
    assert {row["transaction_id"]: str(row["amount"]) for row in together.read("facts").collect()} == {"a": "10.00", "b": "10.00", "c": "70.00"}
