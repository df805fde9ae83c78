from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from walletlake.functions import columns as C


def _one_col(spark, values, dtype):
    return spark.createDataFrame([(i, v) for i, v in enumerate(values)], T.StructType([
        T.StructField("i", T.IntegerType()), T.StructField("v", dtype)]))


def _apply(df, expr):
    return [r[0] for r in df.orderBy("i").select(expr).collect()]


def test_amount_band_edges(spark):
    values = [Decimal(x) for x in ["0", "0.01", "100", "100.01", "500", "2000", "10000", "10000.01"]] + [None, Decimal("-5")]
    df = _one_col(spark, values, T.DecimalType(15, 2))
    assert _apply(df, C.amount_band("v")) == [
        None, "Very Small", "Very Small", "Small", "Small", "Medium", "Large", "Very Large", None, None]


def test_clip_and_risk_band(spark):
    df = _one_col(spark, [None, -5, 0, 1, 30, 31, 70, 71, 150], T.IntegerType())
    clipped = C.clip_risk(F.coalesce("v", F.lit(0)))
    assert _apply(df, C.risk_band(clipped)) == [
        None, None, None, "Low Risk", "Low Risk", "Medium Risk", "Medium Risk", "High Risk", "High Risk"]
    assert _apply(df, C.clip_risk("v")) == [None, 0, 0, 1, 30, 31, 70, 71, 100]
    assert _apply(df, C.risk_band("v")) == [None, None, None, "Low Risk", "Low Risk", "Medium Risk", "Medium Risk", "High Risk", None]


def test_rule_risk_score_tiers(spark):
    rows = [(0, Decimal("5000"), "DEPOSIT"), (1, Decimal("5000.01"), "DEPOSIT"), (2, Decimal("10000.01"), "DEPOSIT"),
            (3, Decimal("50000.01"), "DEPOSIT"), (4, Decimal("100"), "P2P_TRANSFER"), (5, None, "P2P_TRANSFER")]
    df = spark.createDataFrame(rows, "i int, amount decimal(15,2), t string")
    assert _apply(df, C.rule_risk_score("amount", "t")) == [0, 10, 20, 30, 5, 5]
    capped = df.withColumn("flag", F.lit(1)).withColumn("noise", F.lit(40))
    assert _apply(capped, C.rule_risk_score("amount", "t", "flag", "noise"))[3] == 100


def test_fee_rounds_half_away_from_zero(spark):
    df = _one_col(spark, [Decimal("1500.50"), Decimal("-1500.50"), Decimal("2500"), None], T.DecimalType(15, 2))
    assert _apply(df, C.transaction_fee("v")) == [Decimal("29.86"), Decimal("-29.86"), Decimal("49.75"), None]


def test_lookups_match_exactly(spark):
    df = _one_col(spark, ["Nairobi", "nairobi", "Nairobi, CBD", " Nairobi", "Kitale", None, "Lamu"], T.StringType())
    assert _apply(df, C.region_lookup("v")) == [
        "Central Kenya", "Other Region", "Other Region", "Other Region", "Rift Valley", "Other Region", "Other Region"]
    types = _one_col(spark, ["P2P_TRANSFER", "REVERSAL", None, "deposit"], T.StringType())
    assert _apply(types, C.business_category("v")) == ["Person-to-Person", "Other", "Other", "Other"]


def test_calendar_parts_monday_zero(spark):
    df = _one_col(spark, [datetime(2024, 1, 1, 10, 30), datetime(2024, 1, 7, 23, 59), None], T.TimestampNTZType())
    parts = C.calendar_parts("v")
    got = df.orderBy("i").select(*[c.alias(n) for n, c in parts.items()], C.weekend_flag("v")).collect()
    assert tuple(got[0])[1:] == (2024, 1, 0, 10, 0)
    assert tuple(got[1])[1:] == (2024, 1, 6, 23, 1)
    assert tuple(got[2]) == (None, None, None, None, None, 0)


def test_labels(spark):
    df = spark.createDataFrame([(0, Decimal("1234.5"), 12345, 23)], "i int, a decimal(20,2), n bigint, h int")
    row = df.select(C.money_label("a"), C.count_label("n"), C.hour_range_label("h")).first()
    assert tuple(row) == ("KES 1,234.50", "12,345", "23:00-24:00")


def test_parse_timestamp_forms(spark):
    texts = ["2026-03-05 14:02:11", "2026-03-05 14:02:11.123456", "2026-03-05T14:02:11", "2026-03-05", "NA", "", None, "N/A", "NaN", "null", "2026-03-05 14:02:11.5"]
    df = _one_col(spark, texts, T.StringType())
    got = _apply(df, C.parse_timestamp("v"))
    assert got[:4] == [datetime(2026, 3, 5, 14, 2, 11), datetime(2026, 3, 5, 14, 2, 11, 123456),
                       datetime(2026, 3, 5, 14, 2, 11), datetime(2026, 3, 5)]
    assert got[4:10] == [None] * 6
    assert got[10] == datetime(2026, 3, 5, 14, 2, 11, 500000)


def test_parse_timestamp_rejects_other_text(spark):
    df = _one_col(spark, ["2026-03-05 14:02:11", "yesterday"], T.StringType())
    with pytest.raises(Exception, match="yesterday"):
        df.select(C.parse_timestamp("v")).collect()
