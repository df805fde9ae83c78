"""Validation reports of the feed's hourly batches, from a stream of arrivals."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import rules, schemas
from ..session import scratch_path

_HOUR_END = "date_trunc('hour', received_at) + INTERVAL 1 HOUR"
_TYPES = {field.name: field.dataType.simpleString() for field in schemas.FEED_SCHEMA}

HOURLY_REPORTS_SQL = f"""WITH arrived AS (
  SELECT *, {_HOUR_END} AS batch_end, coalesce(transaction_date >= {_HOUR_END} - INTERVAL 7 DAY, false) AS checked
  FROM mm_feed WHERE received_at IS NOT NULL),
counts AS ({" UNION ALL ".join(f"SELECT batch_end, '{c}' AS column_name, count(*) FILTER (checked AND {c} IS NULL) AS n, '{t}' AS type FROM arrived GROUP BY batch_end" for c, t in _TYPES.items())})
SELECT batch_end, 'null_values' AS "check", column_name, n::VARCHAR AS value FROM counts WHERE n > 0
UNION ALL SELECT batch_end, 'dtypes', column_name, type FROM counts
UNION ALL SELECT batch_end, 'duplicate_ids', 'transaction_id', (count(*) FILTER (checked) - count(DISTINCT transaction_id) FILTER (checked)
  - coalesce(max((transaction_id IS NULL)::INT) FILTER (checked), 0))::VARCHAR FROM arrived GROUP BY batch_end
UNION ALL SELECT batch_end, 'negative_amounts', 'amount', (count(*) FILTER (checked AND amount < 0))::VARCHAR FROM arrived GROUP BY batch_end"""


def hourly_reports(arrivals: DataFrame, days: int = rules.RECENT_DAYS) -> DataFrame:
    """The checks of ``validate`` for each clock hour of arrivals, as (batch_end, check, column_name, value).

    Checked are rows no older than ``days`` before the hour's end. An hour
    without such rows has the report of an empty batch. All hours come from
    one aggregate.
    """
    columns = [c for c in arrivals.columns if c in _TYPES]
    hour_end = F.date_trunc("hour", "received_at").cast("timestamp_ntz") + F.expr("INTERVAL 1 HOUR")
    rows = arrivals.where("received_at IS NOT NULL").withColumn("batch_end", hour_end)
    rows = rows.withColumn("checked", F.coalesce(F.col("transaction_date") >= F.col("batch_end") - F.make_dt_interval(F.lit(days)), F.lit(False)))
    no_id = F.col("checked") & F.col("transaction_id").isNull()
    counts = rows.groupBy("batch_end").agg(
        *[F.count_if(F.col("checked") & F.col(c).isNull()).alias(f"null_{c}") for c in columns],
        (F.count_if("checked") - F.count_distinct(F.when(F.col("checked"), F.col("transaction_id"))) - F.max(no_id.cast("int"))).alias("repeats"),
        F.count_if(F.col("checked") & (F.col("amount") < 0)).alias("negatives"),
    )

    def line(check: str, column: str, value: Column) -> Column:
        return F.struct(F.lit(check).alias("check"), F.lit(column).alias("column_name"), value.cast("string").alias("value"))

    lines = [line("null_values", c, F.nullif(F.col(f"null_{c}"), F.lit(0))) for c in columns]
    lines += [line("dtypes", c, F.lit(_TYPES[c])) for c in columns]
    lines += [line("duplicate_ids", "transaction_id", F.col("repeats")), line("negative_amounts", "amount", F.col("negatives"))]
    return counts.select("batch_end", F.inline(F.array(*lines))).where("value IS NOT NULL")


def collect_arrivals(spark: SparkSession, landing_path: str, out: str, progress: str) -> DataFrame:
    """Append every newly arrived file's rows to the table at ``out``, each exactly once, and read it.

    The stream's progress is saved at ``progress``; a stopped run goes on from there.
    """
    arrivals = spark.readStream.schema(schemas.FEED_SCHEMA).parquet(landing_path)
    query = arrivals.writeStream.format("parquet").option("path", out).option("checkpointLocation", progress).trigger(availableNow=True).start()
    query.awaitTermination()
    return spark.read.schema(schemas.FEED_SCHEMA).parquet(out)


def run_validation_report(spark: SparkSession, folder: str) -> DataFrame:
    """The validation report of every hourly batch of the folder's feed, read as a stream."""
    work = scratch_path(spark, "validation")
    return hourly_reports(collect_arrivals(spark, f"{folder.rstrip('/')}/mm_feed.parque[t]", f"{work}/arrivals", f"{work}/progress"))
