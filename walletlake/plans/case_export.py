"""Fraud cases as CSV files for investigators outside the platform."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .. import schemas
from ..sources.landed import read_csv_files, write_csv

TRANSACTION_DETAILS = ["sender_phone", "receiver_phone", "transaction_type", "amount", "location"]
CASE_SCHEMA = T.StructType([
    *[T.StructField("case_notes", f.dataType) if f.name == "resolution_notes" else f for f in schemas.ALERT_SCHEMA.fields],
    *[schemas.FACT_SCHEMA[name] for name in TRANSACTION_DETAILS],
])


def case_rows(alerts: DataFrame, facts: DataFrame) -> DataFrame:
    """Every alert with its notes and the details of its transaction.

    Of a transaction that was stored repeatedly, the row with the smallest key
    counts. Alerts without a stored transaction have NULL details.
    """
    stored = facts.where("transaction_id IS NOT NULL").groupBy("transaction_id").agg(F.min_by(F.struct(*TRANSACTION_DETAILS), "transaction_key").alias("stored"))
    cases = alerts.withColumnRenamed("resolution_notes", "case_notes").join(stored, "transaction_id", "left").select("*", "stored.*")
    return schemas.conform(cases, CASE_SCHEMA)


def export_cases(alerts: DataFrame, facts: DataFrame, path: str) -> DataFrame:
    """Writes the cases as headed CSV under ``path`` and returns them as the files hold them."""
    write_csv(case_rows(alerts, facts), path)
    return read_csv_files(alerts.sparkSession, path, CASE_SCHEMA)
