"""The four stored tables as Parquet folders under one root.

Each run that writes gets its own increasing number, saved when it starts and
marked when it has finished. Facts, audit rows and alerts are partitioned by
``load_batch``, the run's number, and facts by their date before that, so that a
day's summary reads that day alone. A run that stopped halfway keeps its number
when it is started again and overwrites only its own partitions; a finished run
is never rewritten. "Already stored" always means stored by any other run,
whatever time that run was for. The daily summary table is partitioned by
``summary_date``, so an upsert replaces exactly the touched days.

A store can start from existing tables without copying them: their rows are
read in place as the base batch, which sorts before every run, and the
store's own partitions are layered on top. A stored summary of the base is
hidden once the store holds its own row for that date.
"""

from __future__ import annotations

import re
import uuid
from datetime import datetime

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .. import schemas

BATCH_COL = "load_batch"
BASE_BATCH = "00000000000000"
RUN_DIGITS = 12  # of a run's number; letters that tell runs of one number apart follow

TABLE_SCHEMAS = {
    "facts": schemas.FACT_SCHEMA,
    "audit": schemas.AUDIT_SCHEMA,
    "alerts": schemas.ALERT_SCHEMA,
    "daily": schemas.DAILY_SUMMARY_SCHEMA,
}
BATCHED_TABLES = ("facts", "audit", "alerts")
PARTITIONS = {"facts": ["date_part_date", BATCH_COL], "audit": [BATCH_COL], "alerts": [BATCH_COL], "daily": ["summary_date"]}
# Column that orders rows inside a partition when it is written.
WRITE_ORDER = {"facts": "transaction_key", "audit": "transaction_id", "alerts": "alert_id"}

# Bookkeeping kept beside the tables. ``runs``: what each run was for, whether
# it has finished, and the largest fact key and alert id stored by then, so the
# next run needs no scan of the fact table. ``alert_scope``: which runs' facts an
# alert step has checked, so later runs look only at facts nobody has checked yet.
RUNS_SCHEMA = T.StructType([
    T.StructField("purpose", T.StringType()),
    T.StructField("finished", T.BooleanType()),
    T.StructField("max_transaction_key", T.LongType()),
    T.StructField("max_alert_id", T.LongType()),
    T.StructField(BATCH_COL, T.StringType()),
])
ALERT_SCOPE_SCHEMA = T.StructType([
    T.StructField("fact_run", T.StringType()),
    T.StructField("checked_by", T.StringType()),
])
# ``added_days``: the days of a run's rows, saved once all its facts are stored, so
# that a run which stopped after that need not transform its rows again.
ADDED_DAYS_SCHEMA = T.StructType([
    T.StructField("date_part_date", T.DateType()),
    T.StructField(BATCH_COL, T.StringType()),
])

# Names the store accepts for a table: letters, digits and underscore.
SAFE_TABLE_NAME = re.compile(r"[A-Za-z0-9_]+")

WRITE_MODES = {"append": "append", "replace": "overwrite", "fail": "errorifexists"}


def batch_label(as_of: datetime) -> str:
    """The partition label of a run at ``as_of``; labels sort in time order."""
    return as_of.strftime("%Y%m%d%H%M%S")


def batch_label_column(as_of_col) -> F.Column:
    """Column form of :func:`batch_label`."""
    return F.date_format(as_of_col, "yyyyMMddHHmmss")


def run_of(label: str) -> str:
    """The run number at the start of a partition label."""
    return label.split("-", 1)[0]


class TableStore:
    """Reads and writes the stored tables under ``root``."""

    def __init__(self, spark: SparkSession, root: str, base: dict[str, DataFrame] | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.base = {name: schemas.conform(df, TABLE_SCHEMAS[name]) for name, df in (base or {}).items()}
        # One file listing per table version: a table's partitions are listed
        # when it is first read and again only after the store writes to it.
        self._listed: dict[str, DataFrame] = {}

    def _own(self, name: str, schema: T.StructType | None = None) -> DataFrame:
        if name not in self._listed:
            self._listed[name] = self.spark.read.schema(schema or self._storage_schema(name)).parquet(self.path(name))
        return self._listed[name]

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def _storage_schema(self, name: str) -> T.StructType:
        schema = TABLE_SCHEMAS[name]
        if name in BATCHED_TABLES:
            return T.StructType(schema.fields + [T.StructField(BATCH_COL, T.StringType())])
        return schema

    def create_tables(self) -> None:
        """Create each of the four tables that is missing, empty.

        An empty write in dynamic partition overwrite mode replaces no
        partition, so an existing table is left exactly as it is.
        """
        for name in TABLE_SCHEMAS:
            self._write(name, self.spark.createDataFrame([], self._storage_schema(name)))
        self._write_book("runs", self.spark.createDataFrame([], RUNS_SCHEMA), BATCH_COL)
        self._write_book("alert_scope", self.spark.createDataFrame([], ALERT_SCOPE_SCHEMA), "checked_by")
        self._write_book("added_days", self.spark.createDataFrame([], ADDED_DAYS_SCHEMA), BATCH_COL)

    def _write(self, name: str, df: DataFrame) -> None:
        self._listed.pop(name, None)
        # Rebalancing puts each partition in few files and spreads a very large
        # one over many tasks, by the sizes met, so the rows are computed only once.
        order = [*PARTITIONS[name], *([WRITE_ORDER[name]] if name in WRITE_ORDER else [])]
        rows = df.select(*self._storage_schema(name).fieldNames()).hint("rebalance", *PARTITIONS[name]).sortWithinPartitions(*order)
        rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*PARTITIONS[name]).parquet(self.path(name))

    def read(self, name: str, other_than: str | None = None, with_batch: bool = False) -> DataFrame:
        """The table, optionally without the rows of the run that label ``other_than`` belongs to."""
        own = self._own(name)
        if name == "daily":
            if "daily" in self.base:
                hidden = own.select("summary_date")
                own = own.unionByName(self.base["daily"].join(hidden, "summary_date", "left_anti"))
            return own.select(*TABLE_SCHEMAS[name].fieldNames())
        if name in self.base:
            own = own.unionByName(self.base[name].withColumn(BATCH_COL, F.lit(BASE_BATCH)))
        if other_than is not None:
            own = own.filter(F.col(BATCH_COL) != run_of(other_than))
        cols = TABLE_SCHEMAS[name].fieldNames() + ([BATCH_COL] if with_batch else [])
        return own.select(*cols)

    def write_batches(self, name: str, df: DataFrame, run: str | None = None) -> None:
        """Write the rows of ``run``, or else of the runs that their ``load_batch`` names, replacing those runs' partitions."""
        of = F.substring_index(F.col(BATCH_COL), "-", 1) if run is None else F.lit(run)
        self._write(name, schemas.conform(df.withColumn(BATCH_COL, of), self._storage_schema(name)))

    def write_daily(self, summaries: DataFrame) -> None:
        """Insert or replace the summary rows of the dates in ``summaries``."""
        self._write("daily", schemas.conform(summaries, schemas.DAILY_SUMMARY_SCHEMA))

    def bootstrap(self, facts: DataFrame | None = None, audit: DataFrame | None = None, daily: DataFrame | None = None, alerts: DataFrame | None = None) -> "TableStore":
        """Copy existing tables into the store as its base batch."""
        for name, df in (("facts", facts), ("audit", audit), ("alerts", alerts)):
            if df is not None:
                self.write_batches(name, df.withColumn(BATCH_COL, F.lit(BASE_BATCH)))
        if daily is not None:
            self.write_daily(daily)
        self.create_tables()
        return self

    # ---- bookkeeping --------------------------------------------------------

    def _read_book(self, name: str, schema: T.StructType) -> DataFrame:
        return self._own(name, schema)

    def _write_book(self, name: str, df: DataFrame, part: str) -> None:
        self._listed.pop(name, None)
        df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(part).parquet(self.path(name))

    def begin_run(self, purpose: str) -> str:
        """The number of a run that starts now, as text that sorts in order.

        An unfinished run with the same purpose goes on under its old number.
        Two runs that start at the same moment see the same last number; the
        random letters after it keep their partitions apart.
        """
        unfinished = F.when(~F.col("finished") & (F.col("purpose") == purpose), F.col(BATCH_COL))
        last, again = self._read_book("runs", RUNS_SCHEMA).agg(F.max(BATCH_COL), F.max(unfinished)).first()
        run = again or f"{int((last or '0')[:RUN_DIGITS]) + 1:0{RUN_DIGITS}d}{uuid.uuid4().hex[:8]}"
        self._log_run(run, purpose, False, (None, None))
        return run

    def _log_run(self, run: str, purpose: str, finished: bool, top: tuple[int | None, int | None]) -> None:
        self._write_book("runs", self.spark.createDataFrame([(purpose, finished, *top, run)], RUNS_SCHEMA), BATCH_COL)

    def _top_stored(self, rows: F.Column) -> tuple[int, int]:
        key = self.read("facts", with_batch=True).filter(rows).agg(F.max("transaction_key")).first()[0]
        alert = self.read("alerts", with_batch=True).filter(rows).agg(F.max("alert_id")).first()[0]
        return key or 0, alert or 0

    def top_ids(self, label: str) -> tuple[int, int]:
        """Largest fact key and alert id stored by all runs other than that of ``label``.

        Finished runs logged them. Only the partitions of other runs that
        never finished are scanned, or the whole store when none has.
        """
        runs = self._read_book("runs", RUNS_SCHEMA).filter(F.col(BATCH_COL) != run_of(label))
        stopped = F.collect_list(F.when(~F.col("finished"), F.col(BATCH_COL)))
        key, alert, finished, others = runs.agg(F.max("max_transaction_key"), F.max("max_alert_id"), F.max("finished"), stopped).first()
        if not finished:
            return self._top_stored(F.col(BATCH_COL) != run_of(label))
        found = self._top_stored(F.col(BATCH_COL).isin(others)) if others else (0, 0)
        return max(key or 0, found[0]), max(alert or 0, found[1])

    def finish_run(self, run: str, purpose: str, prior: tuple[int, int]) -> None:
        """Mark a run as finished, with the largest ids (scanning only its own partitions)."""
        key, alert = self._top_stored(F.col(BATCH_COL) == run)
        self._log_run(run, purpose, True, (max(prior[0], key), max(prior[1], alert)))

    def save_added_days(self, run: str, days: DataFrame) -> None:
        """Save that all audit rows and facts of the run are stored, and which days its rows are of."""
        self._write_book("added_days", days.select("date_part_date").distinct().withColumn(BATCH_COL, F.lit(run)).coalesce(1), BATCH_COL)

    def added_days(self, run: str) -> DataFrame:
        """The days saved for the run; none if it has not stored all its facts."""
        return self._read_book("added_days", ADDED_DAYS_SCHEMA).filter(F.col(BATCH_COL) == run).select("date_part_date")

    def finished_runs(self) -> list[str]:
        """All finished runs, those of other processes included.

        Tables are listed anew after this, so a later read holds all rows of these runs.
        """
        self._listed.clear()
        return [row[0] for row in self._read_book("runs", RUNS_SCHEMA).where("finished").select(BATCH_COL).collect()]

    def unchecked_runs(self, label: str) -> list[str]:
        """The run itself and those whose facts no other run's alert step has checked, the base included."""
        run = run_of(label)
        checked = self._read_book("alert_scope", ALERT_SCOPE_SCHEMA).filter(F.col("checked_by") != run).select(F.col("fact_run").alias(BATCH_COL))
        runs = self._read_book("runs", RUNS_SCHEMA).select(BATCH_COL).unionByName(self.spark.createDataFrame([(BASE_BATCH,)], [BATCH_COL]))
        return sorted({run} | {r[0] for r in runs.join(checked, BATCH_COL, "left_anti").collect()})

    def mark_checked(self, runs: list[str], label: str) -> None:
        """Save that the run of ``label`` has checked these runs; a stopped one may still add facts, so it stays unchecked."""
        run = run_of(label)
        stopped = self._read_book("runs", RUNS_SCHEMA).filter(~F.col("finished") & (F.col(BATCH_COL) != run)).select(BATCH_COL).collect()
        rows = [(checked, run) for checked in runs if checked not in {r[0] for r in stopped}]
        self._write_book("alert_scope", self.spark.createDataFrame(rows, ALERT_SCOPE_SCHEMA), "checked_by")

    def register_views(self) -> None:
        """Register the tables as temporary views for SQL."""
        for view, name in (
            ("transformed_transactions", "facts"),
            ("raw_transactions", "audit"),
            ("fraud_alerts", "alerts"),
            ("daily_transaction_summary", "daily"),
        ):
            self.read(name).createOrReplaceTempView(view)


def check_table_name(name: str) -> str:
    """Refuse any table name with characters other than letters, digits and '_'."""
    if not SAFE_TABLE_NAME.fullmatch(name or ""):
        raise ValueError(f"unsafe table name {name!r}: only letters, digits and underscore are allowed")
    return name


def write_table(df: DataFrame, root: str, name: str, mode: str = "append", jdbc_url: str | None = None, jdbc_properties: dict | None = None) -> bool:
    """Write ``df`` to table ``name`` in append, replace or fail mode.

    The name is checked before anything is written. An empty frame changes
    nothing in any mode. Tables are Parquet folders under ``root`` or, given
    ``jdbc_url``, database tables written in batches of 1,000 rows. Returns
    whether anything was written.
    """
    check_table_name(name)
    if mode not in WRITE_MODES:
        raise ValueError(f"unknown write mode {mode!r}; use one of {sorted(WRITE_MODES)}")
    if df.isEmpty():
        return False
    if jdbc_url is not None:
        props = {"batchsize": "1000", **(jdbc_properties or {})}
        df.write.mode(WRITE_MODES[mode]).jdbc(jdbc_url, name, properties=props)
    else:
        df.write.mode(WRITE_MODES[mode]).parquet(f"{root.rstrip('/')}/{name}")
    return True


def sql_query(spark: SparkSession, query: str, params: dict | None = None, target: str | None = None) -> DataFrame:
    """Run caller-written SQL with named parameters (``:name`` markers).

    The answer is the query's rows. For a statement that writes, such as an
    ``INSERT``, it is one row instead, ``num_affected_rows``: how many rows the
    write command counted. Given ``target``, a query's rows are added to that
    table, by position, and counted in the same way.
    """
    rows = spark.sql(query, args=params or None)
    if target is not None:
        written = Observation()
        rows.observe(written, F.count(F.lit(1)).alias("n")).write.insertInto(target)
        return _affected(spark, written.get.get("n", 0))
    if rows.columns:
        return rows
    command = rows._jdf.queryExecution().executedPlan()  # has run already
    counted = command.commandPhysicalPlan().metrics().get("numOutputRows")
    return _affected(spark, counted.get().value() if counted.isDefined() else 0)


def _affected(spark: SparkSession, rows: int) -> DataFrame:
    return spark.createDataFrame([(rows,)], "num_affected_rows long")
