"""Enrichment of cleaned transactions: calendar, bands, regions and velocity."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import columns as C
from .velocity import add_velocity

ENRICHED_COLUMNS = [
    "date_part_date",
    "year",
    "month",
    "day_of_week",
    "hour_of_day",
    "is_weekend",
    "transaction_volume_category",
    "fraud_category",
    "sender_region",
    "receiver_region",
    "prev_transaction_time",
    "time_since_prev_transaction",
    "is_suspicious_velocity",
]


def enrich(df: DataFrame, batch_cols: Sequence[str] = (), include_lowest: bool = False) -> DataFrame:
    """Add calendar parts, weekend flag, amount and risk bands, regions and velocity.

    Row-wise columns are one projection; the velocity columns need one
    shuffle on (batch, sender, hour).
    """
    if "location" not in df.columns:
        df = df.withColumn("location", F.lit(""))
    if "fraud_risk_score" not in df.columns:
        df = df.withColumn("fraud_risk_score", F.lit(0))
    ts = F.col("transaction_date")
    region = C.region_lookup("location")
    row_wise = {
        **C.calendar_parts(ts),
        "is_weekend": C.weekend_flag(ts),
        "transaction_volume_category": C.amount_band("amount", include_lowest),
        "fraud_category": C.risk_band("fraud_risk_score", include_lowest),
        "sender_region": region,
        "receiver_region": region,
    }
    return add_velocity(df.withColumns(row_wise), batch_cols=batch_cols)
