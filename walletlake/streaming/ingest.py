"""Streaming ingest: the hourly run driven by arriving feed files.

Arrived rows are read as a file stream. Each clock hour of ``received_at``
is one batch, run at the hour's end against the tables left by the earlier
hours, exactly as the hourly schedule would: audit append, fact append,
summary upsert of the touched days, alert insert.

Files may cut the arrivals anywhere. An hour is applied when a row of a later
hour has arrived; until then its rows wait in the inbox beside the stream's
checkpoint. So medians, modes and gaps see whole hours, and neither the split
into files nor ``files_per_trigger`` changes a table. Hours that are complete
together are applied in one set of jobs (``run_batches``), with the same result
as one at a time.

A micro-batch that stopped halfway is replayed with the same files and the same
waiting rows after a restart, under the same run number, and the replay repairs
it, or goes on after its fact append if that was done; replaying a finished one adds nothing. Rows that arrive after their hour was
applied are applied at once, on their own.
"""

from __future__ import annotations

import logging
from collections.abc import Callable
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .. import rules, schemas
from ..functions.columns import ntz_literal, start_of_hour
from ..plans.pipeline import hourly_batches, run_batches
from ..sources.store import TableStore

log = logging.getLogger(__name__)


def process_arrivals(
    arrivals: DataFrame,
    store: TableStore,
    days: int = rules.RECENT_DAYS,
    stored_history_days: int | None = None,
    after_step: Callable[[str], None] | None = None,
    purpose: str | None = None,
) -> None:
    """Apply one micro-batch of arrived rows to the store, hour by hour.

    ``purpose`` names the micro-batch; whenever it is given again, the rows must be the same.

    Each step reads the rows anew, so they should come from a table that it can
    read in part (see ``Inbox``).
    """
    slices = hourly_batches(arrivals.select(*schemas.FEED_COLUMNS), days)
    run_batches(store, slices, stored_history_days=stored_history_days, with_report=False, after_step=after_step, purpose=purpose, same_rows=purpose is not None)


class Inbox:
    """The arrived rows of the latest micro-batch, those of the hour that is still open among them.

    Spark decodes every column of a micro-batch each time one of its rows is
    asked for. Here the rows are saved once, and each step then reads only the
    columns and row groups that it needs.

    Two slots take turns, so a micro-batch never overwrites the rows that its
    own replay would start from.
    """

    def __init__(self, spark: SparkSession, root: str, schema: T.StructType):
        self.spark, self.root = spark, root
        self.schema = T.StructType([*schema.fields, T.StructField("epoch", T.LongType())])
        for slot in (0, 1):
            spark.createDataFrame([], self.schema).write.mode("ignore").parquet(self.path(slot))

    def path(self, epoch: int) -> str:
        return f"{self.root}/slot{epoch % 2}"

    def arrived(self, epoch: int) -> tuple[DataFrame, Column | None]:
        """The rows saved for a micro-batch and the start of their last hour, which is still open."""
        saved = self.spark.read.schema(self.schema).parquet(self.path(epoch)).where(F.col("epoch") == epoch).drop("epoch")
        latest = saved.agg(F.max("received_at")).first()[0]
        return saved, None if latest is None else ntz_literal(latest.replace(minute=0, second=0, microsecond=0))

    def waiting(self, epoch: int) -> DataFrame:
        """The rows that the micro-batch before this one left."""
        saved, open_hour = self.arrived(epoch - 1)
        return saved if open_hour is None else saved.where(F.col("received_at") >= open_hour)

    def save(self, rows: DataFrame, epoch: int) -> None:
        """Save the new rows of a micro-batch together with those that were waiting for it."""
        arrived = self.waiting(epoch).unionByName(rows)
        arrived.withColumn("epoch", F.lit(epoch).cast("bigint")).write.mode("overwrite").parquet(self.path(epoch))

    def last_epoch(self) -> int | None:
        return self.spark.read.schema(self.schema).parquet(self.path(0), self.path(1)).agg(F.max("epoch")).first()[0]


def run_ingest_stream(
    spark: SparkSession,
    landing_path: str,
    store: TableStore,
    checkpoint_path: str,
    files_per_trigger: int | None = None,
    days: int = rules.RECENT_DAYS,
    stored_history_days: int | None = None,
    after_step: Callable[[int, str], None] | None = None,
    extra_schema_fields: tuple = (),
    as_of: datetime | None = None,
) -> None:
    """Process every arrived file under ``landing_path`` and stop.

    All files that have arrived are one micro-batch, so that the stored tables
    are read once, however many files there are, and no hour is cut where the
    files are not in order of arrival. ``files_per_trigger`` sets a limit.

    The last hour that rows arrived in is applied too if it has ended by
    ``as_of``, or if no ``as_of`` is given: then all its rows are taken to have
    arrived. Its rows stay in the inbox, so that rows that follow after all are
    completed with them.

    ``after_step(epoch_id, step)`` is called after each table write; it may
    raise to stop the stream (the next run resumes from the checkpoint).
    ``extra_schema_fields`` declares partition columns of the landing layout.
    """
    store.create_tables()
    schema = T.StructType(schemas.FEED_SCHEMA.fields + list(extra_schema_fields))
    reader = spark.readStream.schema(schema).option("latestFirst", "false")
    if files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    arrivals = reader.parquet(landing_path)

    inbox = Inbox(spark, f"{checkpoint_path.rstrip('/')}-inbox", schemas.FEED_SCHEMA)

    def apply(rows: DataFrame, epoch_id: int, purpose: str) -> None:
        step_hook = (lambda step: after_step(epoch_id, step)) if after_step else None
        process_arrivals(rows, store, days, stored_history_days, step_hook, purpose=f"{purpose} {epoch_id} of {checkpoint_path}")

    def handle(batch: DataFrame, epoch_id: int) -> None:
        log.info("micro-batch %s", epoch_id)
        inbox.save(batch.select(*schemas.FEED_COLUMNS), epoch_id)
        arrived, open_hour = inbox.arrived(epoch_id)
        if open_hour is not None:
            apply(arrived.where(F.col("received_at") < open_hour), epoch_id, "micro-batch")

    query = (
        arrivals.writeStream.foreachBatch(handle)
        .option("checkpointLocation", checkpoint_path)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    last = inbox.last_epoch()
    if last is not None:
        waiting = inbox.waiting(last + 1)
        ended = waiting if as_of is None else waiting.where(start_of_hour("received_at") + F.expr("INTERVAL 1 HOUR") <= ntz_literal(as_of))
        apply(ended, last, "last hour after micro-batch")
