"""Data-quality profiles of a raw batch.

Every profile is one or two aggregates over the batch; none blocks a run.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .. import rules
from ..functions.columns import ntz_literal


def _null_counts(df: DataFrame) -> list[Column]:
    return [F.count_if(F.col(c).isNull()).alias(c) for c in df.columns]


def null_profile(df: DataFrame) -> DataFrame:
    """(column_name, null_count) for each column holding at least one NULL."""
    long = df.agg(*_null_counts(df)).unpivot([], df.columns, "column_name", "null_count")
    return long.filter(F.col("null_count") > 0).select(
        "column_name", F.col("null_count").cast("long").alias("null_count")
    )


def type_profile(df: DataFrame) -> DataFrame:
    """(ordinal, column_name, data_type) for each column, types as Spark SQL names."""
    rows = [(i + 1, name, dtype) for i, (name, dtype) in enumerate(df.dtypes)]
    schema = T.StructType(
        [
            T.StructField("ordinal", T.IntegerType()),
            T.StructField("column_name", T.StringType()),
            T.StructField("data_type", T.StringType()),
        ]
    )
    return df.sparkSession.createDataFrame(rows, schema)


def distinct_with_null(col: str):
    """Distinct values of ``col`` counting all NULLs as one value."""
    return F.count_distinct(F.col(col)) + F.max(F.col(col).isNull().cast("int"))


def _duplicates(id_col: str) -> Column:
    return (F.count(F.lit(1)) - F.coalesce(distinct_with_null(id_col), F.lit(0))).cast("long").alias("duplicate_ids")


def duplicate_id_count(df: DataFrame, id_col: str = "transaction_id") -> DataFrame:
    """One row: rows minus distinct ids, all NULL ids counting as one id."""
    return df.agg(_duplicates(id_col))


def _negatives(amount_col: str) -> Column:
    return F.count_if(F.col(amount_col) < 0).cast("long").alias("negative_amounts")


def negative_amount_count(df: DataFrame, amount_col: str = "amount") -> DataFrame:
    """One row: the number of rows with a negative amount."""
    return df.agg(_negatives(amount_col))


def validate(df: DataFrame, id_col: str = "transaction_id", amount_col: str = "amount") -> DataFrame:
    """The batch report as (check, column_name, value) rows; it never fails a job.

    All counts come from one aggregate, so the batch is read once. Types come
    from the schema alone.
    """
    def line(check: str, column: str, count: Column) -> Column:
        return F.struct(F.lit(check).alias("check"), F.lit(column).alias("column_name"), count.cast("string").alias("value"))

    nulls = F.struct(*_null_counts(df)).alias("nulls")
    counts = df.agg(nulls, _duplicates(id_col), _negatives(amount_col))
    missing = [F.when(F.col("nulls")[c] > 0, line("null_values", c, F.col("nulls")[c])) for c in df.columns]
    found = [line("duplicate_ids", id_col, F.col("duplicate_ids")), line("negative_amounts", amount_col, F.col("negative_amounts"))]
    report = counts.select(F.explode(F.array_compact(F.array(*missing, *found))).alias("line")).select("line.*")
    dtypes = type_profile(df).select(
        F.lit("dtypes").alias("check"), "column_name", F.col("data_type").alias("value")
    )
    return report.unionByName(dtypes)


def freshness_check(facts: DataFrame, as_of: datetime, hours: int = rules.FRESHNESS_HOURS) -> DataFrame:
    """Count and time range of facts loaded since ``as_of - hours``.

    The one output row fails the job on evaluation when no row qualifies.
    """
    cutoff = as_of - timedelta(hours=hours)
    recent = facts.filter(F.col("load_timestamp") >= ntz_literal(cutoff))
    summary = recent.agg(
        F.count(F.lit(1)).alias("total_records"),
        F.min("transaction_date").alias("earliest_date"),
        F.max("transaction_date").alias("latest_date"),
    )
    return summary.select(
        F.when(
            F.col("total_records") == 0,
            F.raise_error(F.lit(f"freshness check failed: no new records loaded since {cutoff.isoformat(sep=' ')}")),
        )
        .otherwise(F.col("total_records"))
        .cast("long")
        .alias("total_records"),
        F.col("earliest_date").cast("timestamp_ntz").alias("earliest_date"),
        F.col("latest_date").cast("timestamp_ntz").alias("latest_date"),
    )
