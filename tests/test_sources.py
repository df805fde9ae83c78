from datetime import datetime
from decimal import Decimal
import os
import uuid

import pytest

from walletlake import schemas
from walletlake.sources.landed import MissingColumnsError, read_csv, read_csv_files, write_csv

from .rows import feed_frame, feed_row

HEADER = ",".join(schemas.TRANSACTION_COLUMNS)


def _write(folder, name, lines):
    with open(os.path.join(folder, name), "w", encoding="utf-8") as fh:
        fh.write("\n".join(lines) + "\n")


def test_csv_binds_by_header_and_rejects_incomplete_files(spark, scratch):
    reordered = ["amount", "transaction_id", "note"] + [c for c in schemas.TRANSACTION_COLUMNS if c not in ("amount", "transaction_id")]
    _write(scratch, "a.csv", [
        ",".join(reordered),
        '15.50,T1,hello,2547001,2547002,P2P_TRANSFER,0.31,2026-03-05 14:02:11,"Nairobi, CBD",KES,COMPLETED,15.0,NA,r1,APP,Cash In',
        '15.50,T1,hello,2547001,2547002,P2P_TRANSFER,0.31,2026-03-05 14:02:11,"Nairobi, CBD",KES,COMPLETED,15.0,NA,r1,APP,Cash In',
        "NaN,T2,,2547001,2547002,DEPOSIT,,2026-03-05,null, KES ,N/A,,,r2,APP,",
    ])
    _write(scratch, "b.csv", [HEADER.replace("amount,", ""), "T3,1,2,DEPOSIT,0.1,2026-03-05,Nairobi,KES,COMPLETED,1,,r3,APP,x"])
    rows, rejected = read_csv(spark, scratch)
    got = {(r.file_name, r.line_no): r for r in rows.collect()}
    assert sorted(got) == [("a.csv", 2), ("a.csv", 3), ("a.csv", 4)]
    first = got[("a.csv", 2)]
    assert (first.transaction_id, first.amount, first.fraud_risk_score, first.location, first.merchant_id) == (
        "T1", Decimal("15.50"), 15, "Nairobi, CBD", None)
    third = got[("a.csv", 4)]
    assert third.amount is None and third.location is None and third.currency == " KES " and third.status is None
    assert third.transaction_date == datetime(2026, 3, 5)
    assert [tuple(r) for r in rejected.collect()] == [("b.csv", "amount")]
    with pytest.raises(MissingColumnsError, match="b.csv: amount"):
        read_csv(spark, scratch, strict=True)


def test_csv_round_trip_keeps_text_exact(spark, scratch):
    # Made-up values chosen to stress quoting: commas, quotes, spaces, non-ASCII, empty text.
    rows = [
        feed_row(1, 'T,1', location='Murang’a', reference_number='say "hi"', ts=datetime(2026, 3, 5, 1, 2, 3, 456789)),
        feed_row(2, "T2", location="  spaced  ", reference_number="", merchant_id=None, amount=None),
        feed_row(3, "T3", location="Kisumu ", reference_number="x" * 300, score=None, ts=None),
    ]
    df = feed_frame(spark, rows)
    path = f"{scratch}/out"
    write_csv(df, path)
    back = read_csv_files(spark, path, schemas.FEED_SCHEMA)
    assert back.schema == schemas.FEED_SCHEMA
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(map(tuple, df.collect()), key=repr)
    first_line = open([os.path.join(path, f) for f in os.listdir(path) if f.endswith(".csv")][0], encoding="utf-8").readline()
    assert first_line.strip() == ",".join(schemas.FEED_COLUMNS)


def test_sql_query_rows_and_statement_count(spark, scratch):
    from walletlake.sources.store import sql_query

    spark.createDataFrame([(1, "a"), (2, "b"), (3, "a")], "n int, k string").createOrReplaceTempView("sql_src")
    rows = sql_query(spark, "SELECT k, count(*) AS c FROM sql_src WHERE n >= :low GROUP BY k", {"low": 2})
    assert sorted(map(tuple, rows.collect())) == [("a", 1), ("b", 1)]
    spark.sql(f"CREATE TABLE sql_dst (n INT, k STRING) USING parquet LOCATION '{scratch}/sql_dst'")
    try:
        done = sql_query(spark, "SELECT n, k FROM sql_src WHERE k = :k", {"k": "a"}, target="sql_dst")
        assert done.collect()[0].num_affected_rows == 2
        assert spark.table("sql_dst").count() == 2
        none = sql_query(spark, "SELECT n, k FROM sql_src WHERE k = :k", {"k": "z"}, target="sql_dst")
        assert none.collect()[0].num_affected_rows == 0
        for low, written in ((2, 2), (9, 0)):
            inserted = sql_query(spark, "INSERT INTO sql_dst SELECT n, k FROM sql_src WHERE n >= :low", {"low": low})
            assert [tuple(row) for row in inserted.collect()] == [(written,)]
        assert spark.table("sql_dst").count() == 4
    finally:
        spark.sql("DROP TABLE IF EXISTS sql_dst")


def test_a_header_of_75_columns_keeps_every_named_field(spark):
    from walletlake.sources.landed import landed_fields

    names = [f"extra{n}" for n in range(73)] + ["amount", "location"]
    lines = [("f", 1, ",".join(names)), ("f", 2, ",".join(["x"] * 73 + ["5.00", "Nairobi"]))]
    rows = landed_fields(spark.createDataFrame(lines, "file_name string, line_no int, line string"), ["amount", "location"]).collect()
    assert [(r.amount, r.location) for r in rows] == [("5.00", "Nairobi")]


def test_csv_keeps_line_breaks_over_file_splits(spark, scratch):
    # Made-up values with every kind of line break, quotes, backslashes and spaces, beside each other.
    values = ["a\rb", "a\r\nb", "a\nb", " x ", 'q"q', "b\\s", "", None, "\n", '"', '""\n"', "end\r", "end\\", "\r", ",", "é\n\n日本", '\\"x', "\t", "NA"]
    rows = [(a, b) for a in values for b in values]
    schema = "number string, text string, more string"
    frame = spark.createDataFrame([(str(n), *row) for n, row in enumerate(rows)], schema)
    write_csv(frame.coalesce(2), f"{scratch}/notes")
    whole = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "300")
    try:
        back = read_csv_files(spark, f"{scratch}/notes", frame.schema).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", whole)
    assert sorted(((int(row["number"]), row["text"], row["more"]) for row in back), key=lambda row: row[0]) == [(n, *row) for n, row in enumerate(rows)]
