from datetime import datetime
from decimal import Decimal

from pyspark.sql import functions as F

from walletlake.operators import cleaning as CL
from walletlake.operators import quality as Q
from walletlake.operators.summaries import alert_candidates, daily_summary

from .rows import feed_frame, feed_row


def test_duplicate_count_counts_surplus_rows_and_null_ids(spark):
    rows = [feed_row(i, t) for i, t in enumerate(["a", "a", "a", None, None, "b"])]
    assert Q.duplicate_id_count(feed_frame(spark, rows)).first()[0] == 3


def test_dedup_keeps_smallest_sequence_whatever_the_order(spark):
    rows = [feed_row(5, "a", amount="1.00"), feed_row(2, "a", amount="2.00"), feed_row(9, None), feed_row(3, None), feed_row(7, "b")]
    df = feed_frame(spark, rows).repartition(3)
    kept = sorted((r.ingest_seq, r.amount) for r in CL.dedup_keep_first(df).collect())
    assert kept == [(2, Decimal("2.00")), (3, Decimal("100.00")), (7, Decimal("100.00"))]


def test_median_fill_counts_negatives_then_drops_them(spark):
    rows = [feed_row(i, f"t{i}", amount=a) for i, a in enumerate(["-100", "10", "20", None])]
    out = CL.clean(feed_frame(spark, rows))
    assert sorted(r.amount for r in out.collect()) == [Decimal("10.00"), Decimal("10.00"), Decimal("20.00")]


def test_median_of_even_count_rounds_half_cent_up(spark):
    rows = [feed_row(i, f"t{i}", amount=a) for i, a in enumerate(["1.13", "1.14", None])]
    out = CL.impute_median(feed_frame(spark, rows))
    assert [r.amount for r in out.orderBy("ingest_seq").collect()] == [Decimal("1.13"), Decimal("1.14"), Decimal("1.14")]


def test_approx_median_is_a_middle_value(spark):
    rows = [feed_row(i, f"t{i}", amount=str(i)) for i in range(1, 100)] + [feed_row(100, "t100", amount=None)]
    out = CL.approx_impute_median(feed_frame(spark, rows)).filter("ingest_seq = 100").first()
    assert Decimal("49") <= out.amount <= Decimal("51")


def test_mode_fill_ties_take_smallest_and_all_null_stays_null(spark):
    rows = [feed_row(i, f"t{i}", location=loc, merchant_id=None) for i, loc in enumerate(["b", "a", "b", "a", None])]
    out = CL.impute_mode(feed_frame(spark, rows)).orderBy("ingest_seq").collect()
    assert [r.location for r in out] == ["b", "a", "b", "a", "a"]
    assert all(r.merchant_id is None for r in out)


def test_mode_fill_is_case_and_space_exact(spark):
    rows = [feed_row(i, f"t{i}", location=loc) for i, loc in enumerate(["Nairobi", "Nairobi ", "Nairobi ", "nairobi", None])]
    out = CL.impute_mode(feed_frame(spark, rows)).filter("ingest_seq = 4").first()
    assert out.location == "Nairobi "


def test_clean_clamps_scores_and_keeps_zero_amounts(spark):
    rows = [feed_row(0, "a", score=150), feed_row(1, "b", score=-5), feed_row(2, "c", score=None, amount="0")]
    out = {r.transaction_id: r for r in CL.clean(feed_frame(spark, rows)).collect()}
    assert (out["a"].fraud_risk_score, out["b"].fraud_risk_score, out["c"].fraud_risk_score) == (100, 0, 0)
    assert out["c"].amount == Decimal("0.00")


def test_clean_reports_rows_in_and_out(spark):
    rows = [feed_row(0, "a"), feed_row(1, "a"), feed_row(2, "b", amount="-1")]
    out, report = CL.clean(feed_frame(spark, rows), report=True)
    assert out.count() == 1
    assert report.counts() == {"rows_in": 3, "rows_out": 1}


def test_clean_ignores_partitioning(spark):
    rows = [feed_row(i, f"t{i % 7}", sender=f"s{i % 3}", amount=None if i % 5 == 0 else f"{i}.50",
                     location=None if i % 4 == 0 else f"c{i % 2}") for i in range(60)]
    one = sorted(map(tuple, CL.clean(feed_frame(spark, rows).coalesce(1)).collect()))
    many = sorted(map(tuple, CL.clean(feed_frame(spark, rows).repartition(7)).collect()))
    assert one == many


def test_recent_filter_keeps_cutoff_and_future_rows(spark):
    as_of = datetime(2026, 4, 1)
    rows = [feed_row(0, "at", ts=datetime(2026, 3, 25)), feed_row(1, "before", ts=datetime(2026, 3, 24, 23, 59, 59, 999999)),
            feed_row(2, "after", ts=datetime(2026, 4, 2)), feed_row(3, "null", ts=None)]
    kept = {r.transaction_id for r in CL.filter_recent(feed_frame(spark, rows), as_of).collect()}
    assert kept == {"at", "after"}


def test_conform_schema_defaults(spark):
    out = CL.conform_schema(feed_frame(spark, [feed_row(0, "a")]).drop("fee", "fraud_risk_score"))
    row = out.first()
    assert len(out.columns) == 26
    assert row.fee == 0 and row.fraud_risk_score == 0 and row.fraud_category == "" and row.year is None


def test_alert_threshold_and_fraud_count(spark):
    facts = spark.createDataFrame(
        [("a", 70, "COMPLETED"), ("b", 71, "COMPLETED"), ("c", 71, "FAILED")], "transaction_id string, fraud_risk_score int, status string"
    ).withColumn("transaction_date", F.lit(datetime(2026, 3, 1)).cast("timestamp_ntz")).withColumn(
        "fraud_category", F.lit("High Risk")).withColumn("date_part_date", F.to_date("transaction_date")).withColumn(
        "amount", F.lit(Decimal("10.00"))).withColumn("fee", F.lit(Decimal("0.20"))).withColumn("sender_phone", F.lit("x"))
    assert [r.transaction_id for r in alert_candidates(facts).collect()] == ["b"]
    assert daily_summary(facts).first().fraud_attempts == 2


def test_daily_summary_average_rounds_exactly(spark):
    facts = spark.createDataFrame(
        [(Decimal("0.01"),), (Decimal("0.02"),), (Decimal("0.02"),), (None,)], "amount decimal(15,2)"
    ).withColumn("date_part_date", F.lit("2026-03-01").cast("date")).withColumn("fee", F.lit(None).cast("decimal(10,2)")).withColumns(
        {"sender_phone": F.lit("s"), "fraud_risk_score": F.lit(0), "status": F.lit("PENDING")})
    row = daily_summary(facts).first()
    assert (row.total_transactions, row.avg_transaction_amount, row.successful_transactions) == (4, Decimal("0.02"), 0)
