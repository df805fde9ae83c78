"""The rolling run and the backfill of missed days, fed from landed CSV files or the feed."""

from __future__ import annotations

import logging
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.columns import ntz_literal
from ..operators.ordering import with_global_position
from ..sources.landed import read_landed
from ..sources.store import BASE_BATCH, BATCH_COL, TableStore
from .backfill import backfill_missed_days
from .folder_jobs import AS_OF, Folder
from .pipeline import RunOutcome, rolling_etl_run

log = logging.getLogger(__name__)


def landed_feed(rows: DataFrame, received_at: datetime) -> DataFrame:
    """Rows of landed files as a feed, for the rolling run, the backfill and the hourly batches.

    Arrival order is the file name, then the line; all rows arrive at ``received_at``.
    """
    numbered = with_global_position(rows, [F.col("file_name"), F.col("line_no")], name="ingest_seq")
    return numbered.drop("file_name", "line_no").withColumn("received_at", ntz_literal(received_at))


def run_landed_files(store: TableStore, lines: DataFrame, as_of: datetime) -> RunOutcome:
    """One rolling run over the lines of landed CSV files.

    A file without a required column is logged by name and gives no rows.
    """
    rows, rejected = read_landed(lines)
    for row in rejected.collect():
        log.warning("rejected %s: no column %s", row["file_name"], row["missing_column"])
    return rolling_etl_run(store, landed_feed(rows, as_of), as_of)


def landed_csv_run(spark: SparkSession, folder: str, as_of: datetime = AS_OF) -> DataFrame:
    """The fact table after a rolling run over the folder's landed lines."""
    tables = Folder(spark, folder)
    store = tables.new_store("landed-run")
    run_landed_files(store, tables.drops(), as_of)
    return store.read("facts")


def catch_up_backfill(spark: SparkSession, folder: str, first_day: date = date(2026, 3, 26), as_of: datetime = AS_OF) -> DataFrame:
    """The facts added by backfilling every day from ``first_day`` up to yesterday."""
    tables = Folder(spark, folder)
    store = tables.new_store("catch-up", ("facts", "daily"))
    backfill_missed_days(store, tables.feed(), first_day, as_of)
    return store.read("facts", with_batch=True).where(F.col(BATCH_COL) > BASE_BATCH).drop(BATCH_COL)
