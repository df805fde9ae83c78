"""Declared schemas of the transaction tables.

Every boundary of the library uses one of these layouts; nothing is inferred.
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(15, 2)
FEE = T.DecimalType(10, 2)
TOTAL_MONEY = T.DecimalType(20, 2)
TOTAL_FEES = T.DecimalType(15, 2)

# The fifteen columns of a delivered transaction, in delivery order.
TRANSACTION_FIELDS = [
    T.StructField("transaction_id", T.StringType()),
    T.StructField("sender_phone", T.StringType()),
    T.StructField("receiver_phone", T.StringType()),
    T.StructField("transaction_type", T.StringType()),
    T.StructField("amount", MONEY),
    T.StructField("fee", FEE),
    T.StructField("transaction_date", T.TimestampNTZType()),
    T.StructField("location", T.StringType()),
    T.StructField("currency", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("fraud_risk_score", T.IntegerType()),
    T.StructField("merchant_id", T.StringType()),
    T.StructField("reference_number", T.StringType()),
    T.StructField("channel", T.StringType()),
    T.StructField("category", T.StringType()),
]
TRANSACTION_COLUMNS = [f.name for f in TRANSACTION_FIELDS]

# Columns an input must carry to be loadable at all.
REQUIRED_COLUMNS = [
    "transaction_id",
    "sender_phone",
    "receiver_phone",
    "transaction_type",
    "amount",
    "transaction_date",
]

# A delivered batch: arrival order, the transaction, and its arrival time.
FEED_SCHEMA = T.StructType(
    [T.StructField("ingest_seq", T.LongType())]
    + TRANSACTION_FIELDS
    + [T.StructField("received_at", T.TimestampNTZType())]
)
FEED_COLUMNS = FEED_SCHEMA.fieldNames()

# Text columns that cleaning fills with the batch mode (the id is never filled).
MODE_FILLED_COLUMNS = [
    "sender_phone",
    "receiver_phone",
    "transaction_type",
    "location",
    "currency",
    "status",
    "merchant_id",
    "reference_number",
    "channel",
    "category",
]
# Money columns that cleaning fills with the batch median.
MEDIAN_FILLED_COLUMNS = ["amount", "fee"]

# The enriched transaction as stored, in its fixed order.
TRANSFORMED_SCHEMA = T.StructType(
    [
        T.StructField("transaction_id", T.StringType()),
        T.StructField("sender_phone", T.StringType()),
        T.StructField("receiver_phone", T.StringType()),
        T.StructField("transaction_type", T.StringType()),
        T.StructField("amount", MONEY),
        T.StructField("fee", FEE),
        T.StructField("transaction_date", T.TimestampNTZType()),
        T.StructField("date_part_date", T.DateType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("month", T.IntegerType()),
        T.StructField("day_of_week", T.IntegerType()),
        T.StructField("hour_of_day", T.IntegerType()),
        T.StructField("location", T.StringType()),
        T.StructField("currency", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("fraud_risk_score", T.IntegerType()),
        T.StructField("fraud_category", T.StringType()),
        T.StructField("merchant_id", T.StringType()),
        T.StructField("reference_number", T.StringType()),
        T.StructField("channel", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("sender_region", T.StringType()),
        T.StructField("receiver_region", T.StringType()),
        T.StructField("transaction_volume_category", T.StringType()),
        T.StructField("is_suspicious_velocity", T.IntegerType()),
        T.StructField("time_since_prev_transaction", T.DoubleType()),
    ]
)
TRANSFORMED_COLUMNS = TRANSFORMED_SCHEMA.fieldNames()

# The stored fact row: surrogate key, the enriched transaction, load time.
FACT_SCHEMA = T.StructType(
    [T.StructField("transaction_key", T.LongType())]
    + TRANSFORMED_SCHEMA.fields
    + [T.StructField("load_timestamp", T.TimestampNTZType())]
)
FACT_COLUMNS = FACT_SCHEMA.fieldNames()

# The raw audit row: the delivered transaction plus the load time.
AUDIT_SCHEMA = T.StructType(
    TRANSACTION_FIELDS + [T.StructField("load_timestamp", T.TimestampNTZType())]
)
AUDIT_COLUMNS = AUDIT_SCHEMA.fieldNames()

DAILY_SUMMARY_SCHEMA = T.StructType(
    [
        T.StructField("summary_date", T.DateType()),
        T.StructField("total_transactions", T.LongType()),
        T.StructField("total_amount", TOTAL_MONEY),
        T.StructField("total_fees", TOTAL_FEES),
        T.StructField("avg_transaction_amount", MONEY),
        T.StructField("max_transaction_amount", MONEY),
        T.StructField("unique_users", T.LongType()),
        T.StructField("fraud_attempts", T.LongType()),
        T.StructField("successful_transactions", T.LongType()),
        T.StructField("failed_transactions", T.LongType()),
    ]
)
DAILY_SUMMARY_COLUMNS = DAILY_SUMMARY_SCHEMA.fieldNames()

ALERT_SCHEMA = T.StructType(
    [
        T.StructField("alert_id", T.LongType()),
        T.StructField("transaction_id", T.StringType()),
        T.StructField("alert_timestamp", T.TimestampNTZType()),
        T.StructField("risk_score", T.IntegerType()),
        T.StructField("alert_type", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("analyst_assigned", T.StringType()),
        T.StructField("resolution_notes", T.StringType()),
        T.StructField("resolved_timestamp", T.TimestampNTZType()),
    ]
)
ALERT_COLUMNS = ALERT_SCHEMA.fieldNames()

# Landed CSV files held as text lines.
DROPS_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("line", T.StringType()),
    ]
)


def conform(df, schema: T.StructType):
    """Select exactly the columns of ``schema`` in order, cast to its types."""
    from pyspark.sql import functions as F

    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
