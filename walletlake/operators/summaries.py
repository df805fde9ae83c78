"""Daily summaries, run summaries and alert candidates over fact rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .. import rules, schemas


def avg_to_cents(total: Column, count: Column) -> Column:
    """total / count rounded half up to cents, in exact decimal arithmetic.

    ``avg`` on decimals would round to six places first and can round twice.
    """
    return F.round(F.try_divide(total, count.cast("decimal(20,0)")), 2).cast(schemas.MONEY)


def daily_measures(status_col: str = "status", score_col: str = "fraud_risk_score") -> list[Column]:
    """The nine daily measures as aggregate expressions."""
    total = F.sum("amount")
    return [
        F.count(F.lit(1)).cast("long").alias("total_transactions"),
        total.cast(schemas.TOTAL_MONEY).alias("total_amount"),
        F.sum("fee").cast(schemas.TOTAL_FEES).alias("total_fees"),
        avg_to_cents(total, F.count("amount")).alias("avg_transaction_amount"),
        F.max("amount").cast(schemas.MONEY).alias("max_transaction_amount"),
        F.count_distinct("sender_phone").cast("long").alias("unique_users"),
        F.count_if(F.col(score_col) > rules.HIGH_RISK_THRESHOLD).cast("long").alias("fraud_attempts"),
        F.count_if(F.col(status_col) == rules.COMPLETED_STATUS).cast("long").alias("successful_transactions"),
        F.count_if(F.col(status_col) == rules.FAILED_STATUS).cast("long").alias("failed_transactions"),
    ]


def daily_summary(facts: DataFrame, dates=None) -> DataFrame:
    """One summary row per non-NULL transaction date.

    With ``dates``, only those dates are summarised: a list of dates becomes
    an IN filter pushed to the scan, a frame with a ``date_part_date`` column
    a semi join; either way the aggregate sees only the touched days.
    """
    rows = facts.filter(F.col("date_part_date").isNotNull())
    if isinstance(dates, list):
        rows = rows.filter(F.col("date_part_date").isin(dates))
    elif dates is not None:
        rows = rows.join(dates.select("date_part_date").distinct(), "date_part_date", "left_semi")
    out = rows.groupBy(F.col("date_part_date").alias("summary_date")).agg(*daily_measures())
    return schemas.conform(out, schemas.DAILY_SUMMARY_SCHEMA)


def touched_dates(cleaned: DataFrame, batch_cols: Sequence[str] = ()) -> DataFrame:
    """Distinct transaction dates of a cleaned batch: the summaries to refresh."""
    return cleaned.select(*batch_cols, F.to_date("transaction_date").alias("date_part_date")).distinct()


def run_summary(transformed: DataFrame) -> DataFrame:
    """Row count, first and last time, distinct types and total amount of a run."""
    return transformed.agg(
        F.count(F.lit(1)).cast("long").alias("total_transactions"),
        F.min("transaction_date").alias("earliest_date"),
        F.max("transaction_date").alias("latest_date"),
        F.count_distinct("transaction_type").cast("long").alias("transaction_types"),
        F.sum("amount").cast(schemas.TOTAL_MONEY).alias("total_amount"),
    )


def alert_condition(score_col: str = "fraud_risk_score", status_col: str = "status") -> Column:
    """Score strictly above the threshold and status exactly COMPLETED."""
    return (F.col(score_col) > rules.HIGH_RISK_THRESHOLD) & (F.col(status_col) == rules.ALERT_STATUS)


def alert_candidates(facts: DataFrame) -> DataFrame:
    """Fact rows that warrant an alert, shaped as alerts (one per stored row)."""
    return facts.filter(alert_condition()).select(
        "transaction_id",
        F.col("transaction_date").alias("alert_timestamp"),
        F.col("fraud_risk_score").alias("risk_score"),
        F.col("fraud_category").alias("alert_type"),
    )
