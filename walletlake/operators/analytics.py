"""Dashboard datasets over stored facts: the analytics view and its aggregates.

Every dataset is an aggregate over the view; no fact row reaches Spark's driver.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .. import rules, schemas
from ..functions import columns as C
from ..session import checkpoint_root
from .ordering import broadcast_if_small
from .quantiles import exact_quantiles
from .summaries import avg_to_cents

VIEW_EXTRA_COLUMNS = ["daily_total", "daily_amount", "daily_fraud_attempts"]

# The daily summary table holds one row per day; well below this it is
# broadcast to the fact scan, above it the join shuffles.
DAILY_BROADCAST_ROWS = 200_000


def view_start(as_of: datetime, days: int = rules.DASHBOARD_DAYS) -> datetime:
    """Midnight of ``as_of`` minus ``days``: the first instant of the view."""
    return datetime(as_of.year, as_of.month, as_of.day) - timedelta(days=days)


def analytics_view(facts: DataFrame, daily: DataFrame, as_of: datetime, days: int = rules.DASHBOARD_DAYS) -> DataFrame:
    """Facts since midnight ``days`` before ``as_of``, each with its day's stored totals.

    Repeated loads are kept; a day without a stored summary gives NULL totals.
    The time filter is pushed to the fact scan; the summary table is
    broadcast after a size check.
    """
    recent = facts.select(*schemas.FACT_COLUMNS).filter(
        F.col("transaction_date") >= C.ntz_literal(view_start(as_of, days))
    )
    # One row per date (the table's key); stating it lets the optimizer drop
    # the join from datasets that use no daily column.
    totals = daily.select(
        F.col("summary_date").alias("_summary_date"),
        F.col("total_transactions").alias("daily_total"),
        F.col("total_amount").alias("daily_amount"),
        F.col("fraud_attempts").alias("daily_fraud_attempts"),
    ).dropDuplicates(["_summary_date"])
    joined = recent.join(
        broadcast_if_small(totals, DAILY_BROADCAST_ROWS),
        recent["date_part_date"] == totals["_summary_date"],
        "left",
    )
    return joined.select(*schemas.FACT_COLUMNS, *VIEW_EXTRA_COLUMNS)


def count_by(view: DataFrame, col: str, count_name: str = "transaction_count") -> DataFrame:
    """Rows per distinct non-NULL value of ``col``."""
    return (
        view.filter(F.col(col).isNotNull())
        .groupBy(col)
        .agg(F.count(F.lit(1)).cast("long").alias(count_name))
    )


def share_by(view: DataFrame, col: str) -> DataFrame:
    """Rows and percentage share per non-NULL value; shares use the non-NULL total.

    The total is a window over the grouped rows (one per value), not over the data.
    """
    counts = count_by(view, col)
    total = F.sum("transaction_count").over(Window.partitionBy())
    return counts.withColumn("share_pct", F.lit(100.0) * F.col("transaction_count") / total)


def daily_volume(view: DataFrame) -> DataFrame:
    """Total amount per transaction date."""
    return (
        view.filter(F.col("date_part_date").isNotNull())
        .groupBy("date_part_date")
        .agg(F.sum("amount").cast(schemas.TOTAL_MONEY).alias("total_amount"))
    )


def type_distribution(view: DataFrame) -> DataFrame:
    return share_by(view, "transaction_type")


def channel_distribution(view: DataFrame) -> DataFrame:
    return share_by(view, "channel")


def hourly_pattern(view: DataFrame) -> DataFrame:
    return count_by(view, "hour_of_day")


def risk_distribution(view: DataFrame) -> DataFrame:
    return count_by(view, "fraud_category")


def volume_distribution(view: DataFrame) -> DataFrame:
    return count_by(view, "transaction_volume_category")


def high_risk_by_day(view: DataFrame) -> DataFrame:
    """High-risk rows per date, any status; dates without one are absent."""
    return count_by(
        view.filter(F.col("fraud_risk_score") > rules.HIGH_RISK_THRESHOLD), "date_part_date", "high_risk_count"
    )


def amount_vs_risk(view: DataFrame) -> DataFrame:
    """One (amount, score) point per view row."""
    return view.select("amount", "fraud_risk_score")


def top_locations(view: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` busiest non-NULL locations; the top-k runs as a distributed take-ordered."""
    return count_by(view, "location").orderBy(F.desc("transaction_count"), F.asc("location")).limit(n)


def amount_box_stats(view: DataFrame, group_col: str = "category", whisker: float = 1.5, weight: str | None = None) -> DataFrame:
    """Box-plot statistics of amount per group.

    Quartiles interpolate linearly. Whiskers are the furthest amounts within
    ``whisker`` x IQR of the box, never inside it; outliers lie beyond them.
    Two passes: exact quartiles per group by counting cents, stored once, then
    the whisker aggregates with the quartiles broadcast back (one row per
    group, size-checked). With ``weight``, each row stands for that many.
    """
    rows = view.filter(F.col(group_col).isNotNull() & F.col("amount").isNotNull()).select(
        group_col, F.col("amount").cast("double").alias("_amt"), (F.col("amount") * 100).cast("long").alias("_cents"),
        *([F.col(weight).alias("_times")] if weight else []),
    )
    quart = exact_quantiles(rows, "_cents", [0.25, 0.5, 0.75], [group_col], "_times" if weight else None)
    quart = quart.select(group_col, "n", *[(F.col("quantiles")[i] / 100).alias(name) for i, name in enumerate(("q1", "median", "q3"))])
    checkpoint_root(view.sparkSession)
    quart = quart.checkpoint()
    quart = quart.withColumn("_lo", F.col("q1") - F.lit(whisker) * (F.col("q3") - F.col("q1"))).withColumn(
        "_hi", F.col("q3") + F.lit(whisker) * (F.col("q3") - F.col("q1"))
    )
    # No amount lies between a fence and its whisker, so the outliers are
    # exactly the amounts beyond the fences: one pass gives both.
    with_q = rows.join(broadcast_if_small(quart.select(group_col, "q1", "q3", "_lo", "_hi")), group_col)
    beyond = (F.col("_amt") < F.col("_lo")) | (F.col("_amt") > F.col("_hi"))
    whiskers = with_q.groupBy(group_col).agg(
        F.least(F.min(F.when(F.col("_amt") >= F.col("_lo"), F.col("_amt"))), F.first("q1")).alias("lower_whisker"),
        F.greatest(F.max(F.when(F.col("_amt") <= F.col("_hi"), F.col("_amt"))), F.first("q3")).alias("upper_whisker"),
        F.sum(F.when(beyond, F.col("_times") if weight else F.lit(1)).otherwise(0)).cast("long").alias("outlier_count"),
    )
    return quart.join(whiskers, group_col).select(
        group_col, "n", "q1", "median", "q3", "lower_whisker", "upper_whisker", "outlier_count"
    )


def approx_amount_box_stats(view: DataFrame, group_col: str = "category", accuracy: int = 10000) -> DataFrame:
    """Approximate quartiles of amount per group (rank error about n / accuracy)."""
    rows = view.filter(F.col(group_col).isNotNull() & F.col("amount").isNotNull())
    q = F.percentile_approx(F.col("amount").cast("double"), [0.25, 0.5, 0.75], accuracy)
    return rows.groupBy(group_col).agg(F.count(F.lit(1)).cast("long").alias("n"), q.alias("_q")).select(
        group_col, "n", F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("median"), F.col("_q")[2].alias("q3")
    )


def kpi_summary(view: DataFrame) -> DataFrame:
    """Headline figures in one aggregate pass.

    Busiest hour and location are modes with the smallest value on ties;
    their buffers hold one entry per distinct hour or location.
    """
    total = F.sum("amount")
    out = view.agg(
        F.count(F.lit(1)).cast("long").alias("total_transactions"),
        total.cast(schemas.TOTAL_MONEY).alias("total_amount"),
        avg_to_cents(total, F.count("amount")).alias("avg_amount"),
        F.max("amount").cast(schemas.MONEY).alias("max_amount"),
        F.mode("hour_of_day", True).cast("int").alias("busiest_hour"),
        F.mode("location", True).alias("busiest_location"),
        F.count_distinct("transaction_type").cast("long").alias("transaction_types"),
        F.count_if(F.col("fraud_risk_score") > rules.HIGH_RISK_THRESHOLD).cast("long").alias("high_risk_transactions"),
    )
    return out.select(
        "total_transactions",
        "total_amount",
        "avg_amount",
        "max_amount",
        "busiest_hour",
        C.hour_range_label("busiest_hour").alias("busiest_hour_label"),
        "busiest_location",
        "transaction_types",
        "high_risk_transactions",
    )


def describe_risk(df: DataFrame, score_col: str = "fraud_risk_score") -> DataFrame:
    """Count, mean, sample std, min, interpolated quartiles and max of the score."""
    s = F.col(score_col)
    out = df.agg(
        F.count(s).cast("long").alias("count"),
        F.avg(s).cast("double").alias("mean"),
        F.stddev_samp(s).cast("double").alias("std"),
        F.min(s).cast("int").alias("min"),
        F.percentile(s, [0.25, 0.5, 0.75]).alias("_q"),
        F.max(s).cast("int").alias("max"),
    )
    return out.select(
        "count", "mean", "std", "min",
        F.col("_q")[0].alias("p25"), F.col("_q")[1].alias("p50"), F.col("_q")[2].alias("p75"),
        "max",
    )


def preview(df: DataFrame, n: int = 5, seq_col: str = "ingest_seq") -> DataFrame:
    """The first ``n`` rows in arrival order (a distributed take-ordered)."""
    return df.orderBy(F.col(seq_col).asc()).limit(n)


def daily_report(daily: DataFrame, today: date) -> DataFrame:
    """Today's stored summary reduced to the report fields, or no row."""
    return daily.filter(F.col("summary_date") == C.date_literal(today)).select(
        "summary_date",
        "total_transactions",
        "total_amount",
        "fraud_attempts",
        "successful_transactions",
        "failed_transactions",
    )


def report_labels(daily: DataFrame) -> DataFrame:
    """Report text per stored summary: money and counts with thousands separators."""
    return daily.select(
        "summary_date",
        C.money_label("total_amount").alias("amount_label"),
        C.count_label("total_transactions").alias("transactions_label"),
        C.count_label("fraud_attempts").alias("fraud_label"),
    )


# Columns of the view whose values the per-value datasets count or sum.
DIMENSIONS = [
    "date_part_date",
    "transaction_type",
    "hour_of_day",
    "fraud_category",
    "transaction_volume_category",
    "channel",
    "location",
]


def value_measures(view: DataFrame, dimensions=DIMENSIONS) -> DataFrame:
    """Rows, high-risk rows and amount per value of each dimension, in one aggregate.

    One scan and one shuffle serve every per-value dataset: the aggregate
    uses grouping sets, one set per dimension. Output: (dimension, the
    dimension columns, transaction_count, high_risk_count, total_amount),
    with NULL values of a dimension left out. It holds one row per distinct
    value of each dimension, so it is small.
    """
    n = len(dimensions)
    grouped = view.groupingSets([[d] for d in dimensions], *dimensions).agg(
        F.count(F.lit(1)).cast("long").alias("transaction_count"),
        F.count_if(F.col("fraud_risk_score") > rules.HIGH_RISK_THRESHOLD).cast("long").alias("high_risk_count"),
        F.sum("amount").cast(schemas.TOTAL_MONEY).alias("total_amount"),
        F.grouping_id(*dimensions).alias("_gid"),
    )
    which = None
    for i, d in enumerate(dimensions):
        gid = (1 << n) - 1 - (1 << (n - 1 - i))
        cond = (F.col("_gid") == gid) & F.col(d).isNotNull()
        which = F.when(cond, F.lit(d)) if which is None else which.when(cond, F.lit(d))
    return grouped.withColumn("dimension", which).filter(F.col("dimension").isNotNull()).drop("_gid")


def _of(measures: DataFrame, dim: str, *cols: str) -> DataFrame:
    return measures.filter(F.col("dimension") == dim).select(dim, *cols)


def _with_share(counts: DataFrame) -> DataFrame:
    return counts.withColumn("share_pct", F.lit(100.0) * F.col("transaction_count") / F.sum("transaction_count").over(Window.partitionBy()))


def dashboard_tables(facts: DataFrame, daily: DataFrame, as_of: datetime, days: int = rules.DASHBOARD_DAYS) -> dict[str, DataFrame]:
    """Every dashboard dataset from one persisted analytics view.

    The seven per-value datasets come from one grouping-sets aggregate over
    the view, kept in memory (it is small). The caller owns the returned
    ``view`` and ``value_measures`` frames and may ``unpersist`` them once
    the datasets are written.
    """
    view = analytics_view(facts, daily, as_of, days).persist(StorageLevel.MEMORY_AND_DISK)
    measures = value_measures(view).persist(StorageLevel.MEMORY_AND_DISK)
    return {
        "view": view,
        "value_measures": measures,
        "daily_volume": _of(measures, "date_part_date", "total_amount"),
        "type_distribution": _with_share(_of(measures, "transaction_type", "transaction_count")),
        "hourly_pattern": _of(measures, "hour_of_day", "transaction_count"),
        "risk_distribution": _of(measures, "fraud_category", "transaction_count"),
        "high_risk_by_day": _of(measures, "date_part_date", "high_risk_count").filter(F.col("high_risk_count") > 0),
        "amount_vs_risk": amount_vs_risk(view),
        "volume_distribution": _of(measures, "transaction_volume_category", "transaction_count"),
        "top_locations": _of(measures, "location", "transaction_count").orderBy(F.desc("transaction_count"), F.asc("location")).limit(10),
        "channel_distribution": _with_share(_of(measures, "channel", "transaction_count")),
        "amount_box_stats": amount_box_stats(view),
        "kpi_summary": kpi_summary(view),
    }
