"""Repair of stored tables after a load ran more than once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.summaries import daily_summary
from ..session import scratch_path
from ..sources.store import write_table
from .duckdb_sql import DAILY_MEASURES
from .folder_jobs import Folder

REPAIRED_SUMMARY_SQL = f"""WITH ranked AS (
  SELECT *, transaction_id IS NOT NULL AND transaction_key > min(transaction_key) OVER (PARTITION BY transaction_id) AS surplus FROM mm_facts),
affected AS (SELECT DISTINCT date_part_date FROM ranked WHERE surplus AND date_part_date IS NOT NULL)
SELECT date_part_date AS summary_date, {DAILY_MEASURES} FROM ranked
WHERE NOT surplus AND date_part_date IN (SELECT date_part_date FROM affected) GROUP BY date_part_date
UNION ALL SELECT * FROM mm_daily WHERE summary_date NOT IN (SELECT date_part_date FROM affected)"""


def split_repeated(facts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The facts to keep and the later stored copies of the same transactions.

    Of the rows with one id, those with the smallest key stay; rows without an
    id all stay. Rows are matched on id and key together, so an id stored a
    great many times is spread over all tasks.
    """
    firsts = facts.where("transaction_id IS NOT NULL").groupBy("transaction_id").agg(F.min("transaction_key").alias("transaction_key"))
    on = ["transaction_id", "transaction_key"]
    surplus = facts.where("transaction_id IS NOT NULL").join(firsts, on, "left_anti").select(*facts.columns)
    kept = facts.join(firsts, on, "left_semi").select(*facts.columns).unionByName(facts.where("transaction_id IS NULL"))
    return kept, surplus


def without_repeats(facts: DataFrame, root: str) -> tuple[DataFrame, list]:
    """The facts without later copies, and the dates that held some.

    Only the facts of those dates are stored anew, under ``root``; all others
    are read where they are.
    """
    kept, surplus = split_repeated(facts)
    dates = [row[0] for row in surplus.select("date_part_date").distinct().collect()]
    if not dates:
        return facts, []
    on_them = F.when(F.col("date_part_date").isNull(), None in dates).otherwise(F.col("date_part_date").isin([day for day in dates if day]))
    if not write_table(kept.where(on_them), root, "facts", "fail"):
        return facts.where(~on_them), dates
    return facts.where(~on_them).unionByName(facts.sparkSession.read.schema(facts.schema).parquet(f"{root}/facts")), dates


def repair_repeated_loads(spark: SparkSession, folder: str) -> DataFrame:
    """Remove repeated loads from the facts and correct the summaries that they had inflated; returns the summaries."""
    tables, root = Folder(spark, folder), scratch_path(spark, "repaired")
    facts, dates = without_repeats(tables.facts(), root)
    affected = [day for day in dates if day]
    others = tables.daily().where(~F.col("summary_date").isin(affected))
    summaries = others.unionByName(daily_summary(facts, affected))
    return spark.read.schema(summaries.schema).parquet(f"{root}/daily") if write_table(summaries, root, "daily", "fail") else summaries
