"""Cleaning steps of a raw batch: dedup, imputation, filters, projection.

Fill values (medians, modes) are batch statistics. They are computed by
distributed aggregates with map-side combine and then applied as literals or,
when several batches are cleaned at once, joined on the batch key.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .. import rules, schemas
from ..functions.columns import clip_risk, ntz_literal
from ..session import checkpoint_root
from .quantiles import exact_quantiles


def dedup_keep_first(df: DataFrame, id_col: str = "transaction_id", seq_col: str = "ingest_seq", batch_cols: Sequence[str] = ()) -> DataFrame:
    """Keep, for each id (all NULL ids as one), the row with the smallest sequence.

    The smallest sequence per id is a hash aggregate with map-side combine,
    so an id repeated a huge number of times costs one partial row per task;
    the rows are then kept with a semi join on the unique sequence number.
    """
    firsts = df.groupBy(*batch_cols, id_col).agg(F.min(seq_col).alias(seq_col)).select(seq_col)
    return df.join(firsts, seq_col, "left_semi")


def _fill_by_group(df: DataFrame, fills: DataFrame, cols: Sequence[str], batch_cols: Sequence[str]) -> DataFrame:
    """Replace NULLs in ``cols`` by the per-group values of ``fills``.

    The fill table has one row per batch, a bound the caller sets, so it is
    collected once: without batches its values become literals, otherwise it
    is broadcast back as a small table instead of being recomputed.
    """
    rows = fills.collect()
    if not batch_cols:
        values = {c: (rows[0][f"_fill_{c}"] if rows else None) for c in cols}
        out = df
        for c in cols:
            if values[c] is not None:
                out = out.withColumn(c, F.coalesce(F.col(c), F.lit(values[c]).cast(df.schema[c].dataType)))
        return out
    small = df.sparkSession.createDataFrame(rows, fills.schema)
    joined = df.join(F.broadcast(small), list(batch_cols), "left")
    for c in cols:
        joined = joined.withColumn(c, F.coalesce(F.col(c), F.col(f"_fill_{c}").cast(df.schema[c].dataType)))
    return joined.drop(*[f"_fill_{c}" for c in cols])


def _cents(c: str) -> Column:
    return (F.col(c) * F.lit(100)).cast("long")


def _from_cents(cents: Column, dtype: T.DataType) -> Column:
    """Round a (possibly half-cent) cent value half up and rescale to money."""
    return (F.round(cents, 0).cast("decimal(38,0)") / F.lit(100)).cast(dtype)


def median_fills(df: DataFrame, cols: Sequence[str] = schemas.MEDIAN_FILLED_COLUMNS, batch_cols: Sequence[str] = (), exact: bool = True, accuracy: int = 10000) -> DataFrame:
    """Per group, the median of each column as ``_fill_<col>``.

    The exact median interpolates between the two middle values of an even
    count; it is taken on whole cents and rounded half up. The approximate
    one is a value of the column whose rank is within 1/accuracy of the middle.
    """
    def fill(cents: Column, c: str) -> Column:
        return _from_cents(cents, df.schema[c].dataType).alias(f"_fill_{c}")

    if not exact:
        return df.groupBy(*batch_cols).agg(*[fill(F.percentile_approx(_cents(c), 0.5, accuracy).cast("double"), c) for c in cols])
    long = df.select(*batch_cols, *[_cents(c).alias(c) for c in cols]).unpivot(list(batch_cols), list(cols), "_column", "_cents")
    medians = exact_quantiles(long, "_cents", [0.5], [*batch_cols, "_column"])
    return medians.groupBy(*batch_cols).agg(*[fill(F.max(F.when(F.col("_column") == c, F.col("quantiles")[0])), c) for c in cols])


def impute_median(df: DataFrame, cols: Sequence[str] = schemas.MEDIAN_FILLED_COLUMNS, batch_cols: Sequence[str] = (), exact: bool = True) -> DataFrame:
    """Fill NULLs of each money column with that column's batch median."""
    return _fill_by_group(df, median_fills(df, cols, batch_cols, exact), cols, batch_cols)


def approx_impute_median(df: DataFrame, cols: Sequence[str] = schemas.MEDIAN_FILLED_COLUMNS, batch_cols: Sequence[str] = (), accuracy: int = 10000) -> DataFrame:
    """As impute_median with an approximate median, for batches too large for an exact one."""
    return _fill_by_group(df, median_fills(df, cols, batch_cols, exact=False, accuracy=accuracy), cols, batch_cols)


def impute_risk_zero(df: DataFrame, score_col: str = "fraud_risk_score") -> DataFrame:
    """Fill a NULL score with 0; no clamping."""
    return df.withColumn(score_col, F.coalesce(F.col(score_col), F.lit(0)).cast("int"))


def mode_fills(df: DataFrame, cols: Sequence[str], batch_cols: Sequence[str] = ()) -> DataFrame:
    """Per group, the most frequent non-NULL value of each column as ``_fill_<col>``.

    Ties go to the smallest value in code-point order. Counting is one
    distributed aggregate over (group, column, value) with map-side combine,
    so a column of unique values never lands in a single buffer.
    """
    long = (
        df.select(*batch_cols, *[F.col(c).cast("string").alias(c) for c in cols])
        .unpivot(list(batch_cols), list(cols), "_column", "_value")
        .filter(F.col("_value").isNotNull())
    )
    counts = long.groupBy(*batch_cols, "_column", "_value").agg(F.count(F.lit(1)).alias("_n"))
    best = counts.groupBy(*batch_cols, "_column").agg(
        F.min_by("_value", F.struct((-F.col("_n")).alias("neg_n"), F.col("_value").alias("v"))).alias("_mode")
    )
    wide = best.groupBy(*batch_cols).pivot("_column", list(cols)).agg(F.first("_mode"))
    for c in cols:
        wide = wide.withColumnRenamed(c, f"_fill_{c}")
    return wide


def columns_with_nulls(df: DataFrame, cols: Sequence[str]) -> list[str]:
    """The subset of ``cols`` holding at least one NULL (one aggregate)."""
    if not cols:
        return []
    row = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in cols]).first()
    return [c for c in cols if row[c] > 0]


def impute_mode(df: DataFrame, cols: Sequence[str] = schemas.MODE_FILLED_COLUMNS, batch_cols: Sequence[str] = (), exclude: Sequence[str] = ()) -> DataFrame:
    """Fill NULL text with each column's batch mode; columns without NULLs are skipped.

    ``exclude`` names columns to leave alone (for example merchant_id, which is
    rightly NULL for most transaction types).
    """
    targets = [c for c in cols if c not in set(exclude)]
    targets = columns_with_nulls(df, targets)
    if not targets:
        return df
    fills = mode_fills(df, targets, batch_cols)
    return _fill_by_group(df, fills, targets, batch_cols)


def drop_negative_amounts(df: DataFrame, amount_col: str = "amount") -> DataFrame:
    """Keep rows with amount >= 0; negative and NULL amounts go, zero stays."""
    return df.filter(F.col(amount_col) >= 0)


def filter_recent(df: DataFrame, as_of: datetime, days: int = rules.RECENT_DAYS, ts_col: str = "transaction_date") -> DataFrame:
    """Keep rows at or after the instant ``as_of - days``; there is no upper bound."""
    return df.filter(F.col(ts_col) >= ntz_literal(as_of - timedelta(days=days)))


def filter_date(df: DataFrame, day: date, ts_col: str = "transaction_date") -> DataFrame:
    """Keep rows of one calendar day, as a half-open range the scan can push down."""
    start = datetime(day.year, day.month, day.day)
    return df.filter((F.col(ts_col) >= ntz_literal(start)) & (F.col(ts_col) < ntz_literal(start + timedelta(days=1))))


@dataclass
class CleanReport:
    """Row counts observed while a cleaned batch is first computed."""

    rows_in: Observation
    rows_out: Observation

    def counts(self) -> dict:
        return {
            "rows_in": self.rows_in.get.get("rows", 0),
            "rows_out": self.rows_out.get.get("rows", 0),
        }


def clean(df: DataFrame, batch_cols: Sequence[str] = (), exact_median: bool = True, mode_exclude: Sequence[str] = (), report: bool = False, materialize: bool = True):
    """Clean a raw batch.

    In order: keep first arrivals per id; fill NULL amount and fee with the
    median and a NULL score with 0; fill NULL text with the mode over the kept
    rows; drop negative or still-NULL amounts; clamp the score to 0..100.
    With ``report`` the result is ``(frame, CleanReport)``; the report's
    counts are filled in by the first action on the frame. With
    ``materialize`` the deduplicated rows are checkpointed once, so the fill
    statistics and the output read them instead of repeating the dedup shuffle.
    """
    rows_in = rows_out = None
    if report:
        rows_in, rows_out = Observation("clean_in"), Observation("clean_out")
        df = df.observe(rows_in, F.count(F.lit(1)).alias("rows"))
    kept = dedup_keep_first(df, batch_cols=batch_cols)
    if materialize:
        checkpoint_root(kept.sparkSession)
        kept = kept.checkpoint(eager=True)
    # Only columns that hold NULLs need a fill value.
    text_cols = [c for c in schemas.MODE_FILLED_COLUMNS if c not in set(mode_exclude)]
    with_nulls = columns_with_nulls(kept, [*schemas.MEDIAN_FILLED_COLUMNS, *text_cols])
    money, text = [c for c in with_nulls if c not in text_cols], [c for c in with_nulls if c in text_cols]
    filled = impute_median(kept, money, batch_cols, exact_median) if money else kept
    filled = impute_risk_zero(filled)
    if text:
        filled = _fill_by_group(filled, mode_fills(kept, text, batch_cols), text, batch_cols)
    out = drop_negative_amounts(filled).withColumn("fraud_risk_score", clip_risk("fraud_risk_score"))
    if report:
        out = out.observe(rows_out, F.count(F.lit(1)).alias("rows"))
        return out, CleanReport(rows_in, rows_out)
    return out


def conform_schema(df: DataFrame, schema: T.StructType = schemas.TRANSFORMED_SCHEMA, keep: Sequence[str] = ()) -> DataFrame:
    """Project onto the stored layout, in order, defaulting absent columns.

    Present columns pass unchanged. An absent fee or score becomes 0, absent
    text becomes '', and absent date, integer and double columns are NULL.
    ``keep`` names extra columns to carry after the stored ones.
    """
    present = set(df.columns)
    cols = []
    for f in schema.fields:
        if f.name in present:
            cols.append(F.col(f.name).cast(f.dataType).alias(f.name))
        elif f.name in ("fee", "fraud_risk_score"):
            cols.append(F.lit(0).cast(f.dataType).alias(f.name))
        elif isinstance(f.dataType, T.StringType):
            cols.append(F.lit("").alias(f.name))
        else:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
    return df.select(cols + [F.col(k) for k in keep])
