"""Dashboard datasets from counts that are kept per day.

A dashboard over 30 days needs few figures, but reads every fact of these days
each time it is opened. The rollup stores what the datasets need beside the
fact table and counts a day again only after a run has added facts to it:

- ``dashboard_values``: rows, high-risk rows and money per day and value of each
  dimension (type, hour, channel, location and so on),
- ``dashboard_amounts``: rows per day, category and amount, which is enough for
  exact quartiles over any range of days,
- ``dashboard_runs``: the runs whose facts are counted.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import rules, schemas
from ..functions.columns import date_literal, hour_range_label, ntz_literal
from ..operators.analytics import DIMENSIONS, amount_box_stats, view_start
from ..operators.summaries import avg_to_cents
from ..sources.store import BASE_BATCH, BATCH_COL, TableStore
from .duckdb_sql import ROLLING_ETL_RUN_SQL
from .folder_jobs import AS_OF, Folder
from .pipeline import rolling_etl_run

DAY = "day"
VALUES_SCHEMA = "dimension string, value string, transaction_count long, high_risk_count long, total_amount decimal(20,2), day date"
AMOUNTS_SCHEMA = "category string, amount decimal(15,2), transaction_count long, high_risk_count long, day date"
RUNS_SCHEMA = f"{BATCH_COL} string"

# Per dimension and value of the last 30 days: rows, high-risk rows and money.
REFRESHED_VALUES_SQL = f"""WITH stored AS ({ROLLING_ETL_RUN_SQL}),
recent AS (SELECT * FROM stored WHERE transaction_date >= TIMESTAMP '2026-03-02 00:00:00'),
long AS ({" UNION ALL ".join(f"SELECT '{name}' AS dimension, {name}::VARCHAR AS value, fraud_risk_score, amount FROM recent" for name in DIMENSIONS)})
SELECT dimension, value, count(*) AS transaction_count, count(*) FILTER (fraud_risk_score > 70) AS high_risk_count, sum(amount)::DECIMAL(20,2) AS total_amount
FROM long WHERE value IS NOT NULL GROUP BY dimension, value"""


def _measures() -> list[Column]:
    return [
        F.count(F.lit(1)).alias("transaction_count"),
        F.count_if(F.col("fraud_risk_score") > rules.HIGH_RISK_THRESHOLD).alias("high_risk_count"),
    ]


def values_per_day(facts: DataFrame) -> DataFrame:
    """Measures per day and non-NULL value of each dimension; values as text."""
    pairs = F.array(*[F.struct(F.lit(name).alias("dimension"), F.col(name).cast("string").alias("value")) for name in DIMENSIONS])
    long = facts.select(DAY, "fraud_risk_score", "amount", F.explode(pairs).alias("pair"))
    long = long.select(DAY, "pair.*", "fraud_risk_score", "amount").where("value IS NOT NULL")
    return long.groupBy(DAY, "dimension", "value").agg(*_measures(), F.sum("amount").cast(schemas.TOTAL_MONEY).alias("total_amount"))


def amounts_per_day(facts: DataFrame) -> DataFrame:
    """Measures per day, category and amount, NULLs included."""
    return facts.groupBy(DAY, "category", "amount").agg(*_measures())


class DashboardRollup:
    """The kept counts of one store's facts."""

    def __init__(self, store: TableStore):
        self.store = store
        self.spark = store.spark
        store.create_tables()
        self._write("dashboard_values", self.spark.createDataFrame([], VALUES_SCHEMA))
        self._write("dashboard_amounts", self.spark.createDataFrame([], AMOUNTS_SCHEMA))
        self.spark.createDataFrame([], RUNS_SCHEMA).write.mode("append").parquet(store.path("dashboard_runs"))

    def _write(self, name: str, rows: DataFrame) -> None:
        """Replace the days in ``rows`` and no others."""
        rows = rows.repartitionByRange(DAY, *[c for c in ("dimension", "category", "value", "amount") if c in rows.columns])
        rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(DAY).parquet(self.store.path(name))

    def _read(self, name: str, schema: str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(self.store.path(name))

    def refresh(self) -> list[date]:
        """Count the days anew to which runs have added facts since the last refresh; returns these days.

        A day is always counted as a whole, so a refresh that stopped halfway
        is simply run again. Runs are marked as counted last, and only those
        that had finished before their facts were read: facts of a run still
        under way are counted now and again after it has finished.
        """
        finished = self.store.finished_runs()
        counted = {row[0] for row in self._read("dashboard_runs", RUNS_SCHEMA).collect()}
        new = sorted({BASE_BATCH, *finished} - counted)
        if not new:
            return []
        time = F.col("transaction_date")
        facts = self.store.read("facts", with_batch=True).withColumn(DAY, F.to_date(time))
        added = facts.where(F.col(BATCH_COL).isin(new) & time.isNotNull()).select(DAY).distinct()
        days = sorted(row[0] for row in added.collect())
        if days:
            # The range of times reaches the scan; the list leaves out the days between.
            start, end = (ntz_literal(datetime.combine(day, datetime.min.time())) for day in (days[0], days[-1] + timedelta(days=1)))
            touched = facts.where((time >= start) & (time < end) & F.col(DAY).isin(days))
            self._write("dashboard_values", values_per_day(touched))
            self._write("dashboard_amounts", amounts_per_day(touched))
        self.spark.createDataFrame([(run,) for run in new], RUNS_SCHEMA).coalesce(1).write.mode("append").parquet(self.store.path("dashboard_runs"))
        return days

    def values(self, as_of: datetime, days: int = rules.DASHBOARD_DAYS) -> DataFrame:
        """Measures per dimension and value from midnight ``days`` before ``as_of`` on."""
        recent = self._read("dashboard_values", VALUES_SCHEMA).where(F.col(DAY) >= date_literal(view_start(as_of, days).date()))
        return recent.groupBy("dimension", "value").agg(
            F.sum("transaction_count").alias("transaction_count"),
            F.sum("high_risk_count").alias("high_risk_count"),
            F.sum("total_amount").cast(schemas.TOTAL_MONEY).alias("total_amount"),
        )

    def amounts(self, as_of: datetime, days: int = rules.DASHBOARD_DAYS) -> DataFrame:
        """The kept counts per category and amount of the same days."""
        return self._read("dashboard_amounts", AMOUNTS_SCHEMA).where(F.col(DAY) >= date_literal(view_start(as_of, days).date()))

    def box_stats(self, as_of: datetime, days: int = rules.DASHBOARD_DAYS) -> DataFrame:
        """Exact box-plot statistics of the amounts per category."""
        return amount_box_stats(self.amounts(as_of, days), weight="transaction_count")

    def kpis(self, as_of: datetime, days: int = rules.DASHBOARD_DAYS) -> DataFrame:
        """The headline figures, with the smallest hour and location on ties."""
        times = F.col("transaction_count")
        total, known = F.sum(F.col("amount") * times), F.sum(F.when(F.col("amount").isNotNull(), times))
        money = self.amounts(as_of, days).agg(
            F.coalesce(F.sum(times), F.lit(0)).alias("total_transactions"),
            total.cast(schemas.TOTAL_MONEY).alias("total_amount"),
            avg_to_cents(total, known).alias("avg_amount"),
            F.max("amount").alias("max_amount"),
            F.coalesce(F.sum("high_risk_count"), F.lit(0)).alias("high_risk_transactions"),
        )

        def busiest(dimension: str, kind: str) -> Column:
            value = F.when(F.col("dimension") == dimension, F.col("value")).cast(kind)
            return F.min_by(value, F.when(value.isNotNull(), F.struct(-times, value)))

        named = self.values(as_of, days).agg(
            busiest("hour_of_day", "int").alias("busiest_hour"),
            busiest("location", "string").alias("busiest_location"),
            F.count_if(F.col("dimension") == "transaction_type").alias("transaction_types"),
        )
        return money.withColumn("named", named.select(F.struct("*")).scalar()).select("*", "named.*").select(
            "total_transactions", "total_amount", "avg_amount", "max_amount", "busiest_hour",
            hour_range_label("busiest_hour").alias("busiest_hour_label"), "busiest_location", "transaction_types", "high_risk_transactions",
        )


def refreshed_dashboard(spark: SparkSession, folder: str, as_of: datetime = AS_OF) -> DataFrame:
    """Counts behind the per-value datasets after an hourly run, of which only the run's days were counted again."""
    tables = Folder(spark, folder)
    store = tables.new_store("dashboard-rollup")
    rollup = DashboardRollup(store)
    rollup.refresh()
    rolling_etl_run(store, tables.feed(), as_of)
    rollup.refresh()
    return rollup.values(as_of)
