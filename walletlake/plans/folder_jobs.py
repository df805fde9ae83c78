"""Ready-made jobs over a folder of tables.

A folder holds the six tables of the product as Parquet files named
``<prefix><table>.parquet``: ``feed`` (delivered transactions), ``facts``
(stored enriched transactions), ``audit`` (raw rows of earlier loads),
``alerts``, ``daily`` (stored daily summaries) and ``drops`` (landed CSV
files, one row per text line). Every job takes ``(spark, folder)`` and
returns a DataFrame; run parameters are keywords.

The default parameters are the run clock of the store the folder
holds: its feed runs up to ``AS_OF``, its hourly loads stopped on the night
after ``REPORT_DAY``, and the freshness check runs half an hour after the
last load. Pass other values for another store.

Jobs that write (loads, upserts, streams) never touch the folder: they
copy what they need into a new store below the session's checkpoint folder
and return what they wrote, read back.
"""

from __future__ import annotations

import logging
from datetime import date, datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import rules, schemas
from ..functions import columns as C
from ..operators import analytics as A
from ..operators import cleaning as CL
from ..operators import quality as Q
from ..operators import summaries as S
from ..operators import velocity as V
from ..operators.features import enrich as enrich_rows
from ..session import scratch_path
from ..sources.store import TableStore, sql_query, write_table
from . import pipeline as P

log = logging.getLogger(__name__)

AS_OF = datetime(2026, 4, 1)
REPORT_DAY = date(2026, 3, 25)
FRESHNESS_AS_OF = datetime(2026, 3, 26, 0, 30)
LOADED_SINCE = datetime(2026, 3, 25)
TABLE_PREFIX = "mm_"


class Folder:
    """The tables of a folder, read with their declared types."""

    def __init__(self, spark: SparkSession, folder: str, prefix: str = TABLE_PREFIX):
        self.spark = spark
        self.folder = folder.rstrip("/")
        self.prefix = prefix

    def _read(self, name: str, schema) -> DataFrame:
        df = self.spark.read.parquet(f"{self.folder}/{self.prefix}{name}.parquet")
        return schemas.conform(df, schema)

    def feed(self) -> DataFrame:
        return self._read("feed", schemas.FEED_SCHEMA)

    def facts(self) -> DataFrame:
        return self._read("facts", schemas.FACT_SCHEMA)

    def audit(self) -> DataFrame:
        return self._read("audit", schemas.AUDIT_SCHEMA)

    def alerts(self) -> DataFrame:
        return self._read("alerts", schemas.ALERT_SCHEMA)

    def daily(self) -> DataFrame:
        return self._read("daily", schemas.DAILY_SUMMARY_SCHEMA)

    def drops(self) -> DataFrame:
        return self._read("drops", schemas.DROPS_SCHEMA)

    def new_store(self, name: str, tables: tuple = ("facts", "audit", "daily", "alerts")) -> TableStore:
        """A fresh store below the checkpoint folder, layered over this folder's
        tables, which it reads in place and never changes."""
        store = TableStore(self.spark, scratch_path(self.spark, name), base={t: getattr(self, t)() for t in tables})
        store.create_tables()
        return store


# ---- scalar functions over the feed -------------------------------------

def parse_timestamp_job(spark: SparkSession, folder: str) -> DataFrame:
    """Parse the transaction_date field of every landed line, as written, in
    every file whose header names it; bad text fails the job."""
    from ..sources.landed import headers, landed_fields

    drops = Folder(spark, folder).drops()
    with_dates = headers(drops).filter(F.array_contains("names", "transaction_date")).select("file_name")
    lines = drops.join(with_dates, "file_name", "left_semi")
    fields = landed_fields(lines, ["transaction_date"], missing_tokens=())
    raw = F.coalesce(F.col("transaction_date"), F.lit(""))
    return fields.select("file_name", "line_no", raw.alias("raw_text"), C.parse_timestamp(raw).alias("parsed"))


def calendar_parts_job(spark: SparkSession, folder: str) -> DataFrame:
    feed = Folder(spark, folder).feed()
    return feed.select("ingest_seq", *[c.alias(n) for n, c in C.calendar_parts("transaction_date").items()])


def weekend_flag_job(spark: SparkSession, folder: str) -> DataFrame:
    feed = Folder(spark, folder).feed()
    return feed.select("ingest_seq", C.weekend_flag("transaction_date").alias("is_weekend"))


def clip_risk_job(spark: SparkSession, folder: str) -> DataFrame:
    feed = Folder(spark, folder).feed()
    return feed.select("ingest_seq", C.clip_risk("fraud_risk_score").alias("fraud_risk_score"))


def amount_band_job(spark: SparkSession, folder: str) -> DataFrame:
    feed = Folder(spark, folder).feed()
    return feed.select("ingest_seq", C.amount_band("amount").alias("transaction_volume_category"))


def risk_band_job(spark: SparkSession, folder: str) -> DataFrame:
    feed = Folder(spark, folder).feed()
    return feed.select("ingest_seq", C.risk_band("fraud_risk_score").alias("fraud_category"))


def region_lookup_job(spark: SparkSession, folder: str) -> DataFrame:
    feed = Folder(spark, folder).feed()
    region = C.region_lookup("location")
    return feed.select("ingest_seq", region.alias("sender_region"), region.alias("receiver_region"))


def business_category_job(spark: SparkSession, folder: str) -> DataFrame:
    feed = Folder(spark, folder).feed()
    return feed.select("ingest_seq", C.business_category("transaction_type").alias("business_category"))


def transaction_fee_job(spark: SparkSession, folder: str) -> DataFrame:
    feed = Folder(spark, folder).feed()
    return feed.select("ingest_seq", C.transaction_fee("amount").alias("computed_fee"))


def rule_risk_score_job(spark: SparkSession, folder: str) -> DataFrame:
    feed = Folder(spark, folder).feed()
    return feed.select("ingest_seq", C.rule_risk_score("amount", "transaction_type").alias("rule_score"))


def report_labels_job(spark: SparkSession, folder: str) -> DataFrame:
    return A.report_labels(Folder(spark, folder).daily())


# ---- filters and projections --------------------------------------------

def filter_recent_job(spark: SparkSession, folder: str, as_of: datetime = AS_OF, days: int = rules.RECENT_DAYS) -> DataFrame:
    return CL.filter_recent(Folder(spark, folder).feed(), as_of, days)


def filter_date_job(spark: SparkSession, folder: str, day: date = REPORT_DAY) -> DataFrame:
    return CL.filter_date(Folder(spark, folder).feed(), day)


def drop_negative_amounts_job(spark: SparkSession, folder: str) -> DataFrame:
    return CL.drop_negative_amounts(Folder(spark, folder).feed())


def conform_schema_job(spark: SparkSession, folder: str) -> DataFrame:
    return CL.conform_schema(Folder(spark, folder).feed())


def alert_candidates_job(spark: SparkSession, folder: str) -> DataFrame:
    return S.alert_candidates(Folder(spark, folder).facts())


def preview_job(spark: SparkSession, folder: str) -> DataFrame:
    return A.preview(Folder(spark, folder).feed())


# ---- quality ------------------------------------------------------------

def null_profile_job(spark: SparkSession, folder: str) -> DataFrame:
    return Q.null_profile(Folder(spark, folder).feed())


def type_profile_job(spark: SparkSession, folder: str) -> DataFrame:
    return Q.type_profile(Folder(spark, folder).feed())


def duplicate_id_count_job(spark: SparkSession, folder: str) -> DataFrame:
    return Q.duplicate_id_count(Folder(spark, folder).feed())


def negative_amount_count_job(spark: SparkSession, folder: str) -> DataFrame:
    return Q.negative_amount_count(Folder(spark, folder).feed())


def validate_job(spark: SparkSession, folder: str) -> DataFrame:
    return Q.validate(Folder(spark, folder).feed())


def freshness_check_job(spark: SparkSession, folder: str, as_of: datetime = FRESHNESS_AS_OF) -> DataFrame:
    return Q.freshness_check(Folder(spark, folder).facts(), as_of)


def describe_risk_job(spark: SparkSession, folder: str) -> DataFrame:
    return A.describe_risk(Folder(spark, folder).feed())


# ---- cleaning -----------------------------------------------------------

def dedup_keep_first_job(spark: SparkSession, folder: str) -> DataFrame:
    return CL.dedup_keep_first(Folder(spark, folder).feed())


def impute_median_job(spark: SparkSession, folder: str) -> DataFrame:
    kept = CL.dedup_keep_first(Folder(spark, folder).feed())
    return CL.impute_median(kept).select("ingest_seq", "amount", "fee")


def approx_impute_median_job(spark: SparkSession, folder: str) -> DataFrame:
    kept = CL.dedup_keep_first(Folder(spark, folder).feed())
    return CL.approx_impute_median(kept).select("ingest_seq", "amount", "fee")


def impute_risk_zero_job(spark: SparkSession, folder: str) -> DataFrame:
    return CL.impute_risk_zero(Folder(spark, folder).feed()).select("ingest_seq", "fraud_risk_score")


def impute_mode_job(spark: SparkSession, folder: str) -> DataFrame:
    kept = CL.dedup_keep_first(Folder(spark, folder).feed())
    return CL.impute_mode(kept).select("ingest_seq", *schemas.MODE_FILLED_COLUMNS)


def clean_job(spark: SparkSession, folder: str) -> DataFrame:
    """The cleaned feed; its row counts in and out are logged."""
    cleaned, counts = CL.clean(Folder(spark, folder).feed(), report=True)
    rows = P._materialize(cleaned.select(*schemas.FEED_COLUMNS))
    log.info("clean: %s", counts.counts())
    return rows


def touched_dates_job(spark: SparkSession, folder: str, as_of: datetime = AS_OF) -> DataFrame:
    """The days a run must summarise again. Of the cleaning steps, only those that drop rows matter."""
    kept = CL.dedup_keep_first(CL.filter_recent(Folder(spark, folder).feed(), as_of))
    return S.touched_dates(CL.drop_negative_amounts(CL.impute_median(kept, ["amount"])))


# ---- per-sender sequence ------------------------------------------------

def previous_txn_time_job(spark: SparkSession, folder: str) -> DataFrame:
    return V.previous_time(Folder(spark, folder).feed()).select("ingest_seq", "prev_transaction_time")


def minutes_since_previous_job(spark: SparkSession, folder: str) -> DataFrame:
    return V.add_velocity(Folder(spark, folder).feed()).select("ingest_seq", "time_since_prev_transaction")


def velocity_flag_job(spark: SparkSession, folder: str) -> DataFrame:
    return V.add_velocity(Folder(spark, folder).feed()).select("ingest_seq", "is_suspicious_velocity")


def sender_timeline_job(spark: SparkSession, folder: str) -> DataFrame:
    return V.sender_timeline(Folder(spark, folder).feed())


def enrich_job(spark: SparkSession, folder: str) -> DataFrame:
    from ..operators.features import ENRICHED_COLUMNS

    return enrich_rows(CL.clean(Folder(spark, folder).feed())).select("ingest_seq", *ENRICHED_COLUMNS)


def transform_job(spark: SparkSession, folder: str) -> DataFrame:
    """The transformed feed; the validation report of the raw rows is logged first."""
    result = P.transform(Folder(spark, folder).feed())
    P.log_report(result.report)
    return result.frame


def run_summary_job(spark: SparkSession, folder: str, as_of: datetime = AS_OF) -> DataFrame:
    batch = CL.filter_recent(Folder(spark, folder).feed(), as_of)
    return S.run_summary(P.transform(batch).frame)


# ---- summaries and dashboards -------------------------------------------

def daily_summary_job(spark: SparkSession, folder: str) -> DataFrame:
    return S.daily_summary(Folder(spark, folder).facts())


def daily_report_job(spark: SparkSession, folder: str, today: date = REPORT_DAY) -> DataFrame:
    return A.daily_report(Folder(spark, folder).daily(), today)


def analytics_view_job(spark: SparkSession, folder: str, as_of: datetime = AS_OF) -> DataFrame:
    f = Folder(spark, folder)
    return A.analytics_view(f.facts(), f.daily(), as_of)


def _view(spark: SparkSession, folder: str, as_of: datetime) -> DataFrame:
    f = Folder(spark, folder)
    return A.analytics_view(f.facts(), f.daily(), as_of)


def daily_volume_job(spark: SparkSession, folder: str, as_of: datetime = AS_OF) -> DataFrame:
    return A.daily_volume(_view(spark, folder, as_of))


def type_distribution_job(spark: SparkSession, folder: str, as_of: datetime = AS_OF) -> DataFrame:
    return A.type_distribution(_view(spark, folder, as_of))


def hourly_pattern_job(spark: SparkSession, folder: str, as_of: datetime = AS_OF) -> DataFrame:
    return A.hourly_pattern(_view(spark, folder, as_of))


def risk_distribution_job(spark: SparkSession, folder: str, as_of: datetime = AS_OF) -> DataFrame:
    return A.risk_distribution(_view(spark, folder, as_of))


def high_risk_by_day_job(spark: SparkSession, folder: str, as_of: datetime = AS_OF) -> DataFrame:
    return A.high_risk_by_day(_view(spark, folder, as_of))


def volume_distribution_job(spark: SparkSession, folder: str, as_of: datetime = AS_OF) -> DataFrame:
    return A.volume_distribution(_view(spark, folder, as_of))


def channel_distribution_job(spark: SparkSession, folder: str, as_of: datetime = AS_OF) -> DataFrame:
    return A.channel_distribution(_view(spark, folder, as_of))


def amount_vs_risk_job(spark: SparkSession, folder: str, as_of: datetime = AS_OF) -> DataFrame:
    return A.amount_vs_risk(_view(spark, folder, as_of))


def top_locations_job(spark: SparkSession, folder: str, as_of: datetime = AS_OF) -> DataFrame:
    return A.top_locations(_view(spark, folder, as_of))


def amount_box_stats_job(spark: SparkSession, folder: str, as_of: datetime = AS_OF) -> DataFrame:
    return A.amount_box_stats(_view(spark, folder, as_of))


def approx_amount_box_stats_job(spark: SparkSession, folder: str, as_of: datetime = AS_OF) -> DataFrame:
    return A.approx_amount_box_stats(_view(spark, folder, as_of))


def kpi_summary_job(spark: SparkSession, folder: str, as_of: datetime = AS_OF) -> DataFrame:
    return A.kpi_summary(_view(spark, folder, as_of))


def dashboard_tables_job(spark: SparkSession, folder: str, as_of: datetime = AS_OF) -> DataFrame:
    """Every row of every dashboard dataset, the view included, as (dataset, row).

    ``row`` is the dataset's row as JSON with all of its columns. The result is
    stored, so that the shared view does not stay in memory.
    """
    f = Folder(spark, folder)
    tables = A.dashboard_tables(f.facts(), f.daily(), as_of)
    shared = [tables["view"], tables.pop("value_measures")]
    parts = [
        frame.select(F.lit(name).alias("dataset"), F.to_json(F.struct("*"), {"ignoreNullFields": "false"}).alias("row"))
        for name, frame in tables.items()
    ]
    path = scratch_path(spark, "dashboard")
    try:
        reduce(DataFrame.unionByName, parts).write.parquet(path)
    finally:
        for frame in shared:
            frame.unpersist()
    return spark.read.parquet(path)


# ---- stored tables: loads, keys, upserts, alerts --------------------------

def load_raw_job(spark: SparkSession, folder: str, as_of: datetime = AS_OF) -> DataFrame:
    """Append the recent uncleaned slice to a copy of the audit table; return it."""
    f = Folder(spark, folder)
    store = f.new_store("load-raw", ("audit",))
    slices = P.recent_slice(f.feed(), as_of)
    rows = P.audit_rows(store, slices, P.batch_label(as_of))
    store.write_batches("audit", P._materialize(rows))
    return store.read("audit")


def _new_facts(spark: SparkSession, folder: str, as_of: datetime, name: str):
    f = Folder(spark, folder)
    store = f.new_store(name, ("facts",))
    slices = P.recent_slice(f.feed(), as_of)
    transformed = P.transform_rows(slices, batch_cols=P.BATCH_KEYS, keep=["ingest_seq"])
    return store, P.new_fact_rows(store, transformed, P.batch_label(as_of))


def load_transformed_job(spark: SparkSession, folder: str, as_of: datetime = AS_OF) -> DataFrame:
    """Append new transformed facts to a copy of the fact table; return it."""
    store, rows = _new_facts(spark, folder, as_of, "load-transformed")
    store.write_batches("facts", rows)
    return store.read("facts")


def assign_keys_job(spark: SparkSession, folder: str, as_of: datetime = AS_OF) -> DataFrame:
    """Surrogate keys of the fact rows a run at ``as_of`` would add."""
    _, rows = _new_facts(spark, folder, as_of, "assign-keys")
    return rows.select("transaction_id", "transaction_date", "transaction_key")


def upsert_daily_summary_job(spark: SparkSession, folder: str, loaded_since: datetime = LOADED_SINCE) -> DataFrame:
    """Recompute the summaries of days with facts loaded since ``loaded_since``."""
    f = Folder(spark, folder)
    store = f.new_store("upsert-daily", ("facts", "daily"))
    facts = store.read("facts")
    dates = facts.filter(F.col("load_timestamp") >= C.ntz_literal(loaded_since)).select("date_part_date")
    store.write_daily(S.daily_summary(facts, dates))
    return store.read("daily")


def insert_new_alerts_job(spark: SparkSession, folder: str, as_of: datetime = AS_OF) -> DataFrame:
    """Open alerts for qualifying facts without one, on a copy of the alert table."""
    f = Folder(spark, folder)
    store = f.new_store("insert-alerts", ("facts", "alerts"))
    store.write_batches("alerts", P.new_alert_rows(store, P.batch_label(as_of)))
    return store.read("alerts")


def rolling_etl_run_job(spark: SparkSession, folder: str, as_of: datetime = AS_OF) -> DataFrame:
    """One hourly run against a copy of the stored tables; returns the fact table."""
    f = Folder(spark, folder)
    store = f.new_store("rolling-run")
    P.rolling_etl_run(store, f.feed(), as_of)
    return store.read("facts")


def backfill_date_job(spark: SparkSession, folder: str, day: date = REPORT_DAY, as_of: datetime = AS_OF) -> DataFrame:
    """Re-run one day from the feed against a copy of the stored tables; returns its summary."""
    from .backfill import backfill_date

    f = Folder(spark, folder)
    store = f.new_store("backfill", ("facts", "daily"))
    changed = backfill_date(store, f.feed(), day, as_of)
    summary = store.read("daily").filter(F.col("summary_date") == C.date_literal(day))
    return summary if changed else summary.limit(0)


def write_table_job(spark: SparkSession, folder: str) -> DataFrame:
    """Fail-if-exists, append, then an empty replace into a new table; read it back."""
    daily = Folder(spark, folder).daily()
    root = scratch_path(spark, "tables")
    write_table(daily, root, "daily_copy", "fail")
    write_table(daily, root, "daily_copy", "append")
    write_table(daily.limit(0), root, "daily_copy", "replace")
    return spark.read.schema(schemas.DAILY_SUMMARY_SCHEMA).parquet(f"{root}/daily_copy")


def write_csv_job(spark: SparkSession, folder: str) -> DataFrame:
    """Write the feed as headed CSV and read it back by header name."""
    from ..sources.landed import read_csv_files, write_csv

    path = scratch_path(spark, "csv")
    write_csv(Folder(spark, folder).feed(), path)
    return read_csv_files(spark, path, schemas.FEED_SCHEMA)


def sql_query_job(spark: SparkSession, folder: str, since: date = REPORT_DAY) -> DataFrame:
    """A parameterised query over the stored tables: per day since ``since``,
    stored facts, high-risk facts, alerts raised on them and the stored total."""
    f = Folder(spark, folder)
    f.facts().createOrReplaceTempView("transformed_transactions")
    f.alerts().createOrReplaceTempView("fraud_alerts")
    f.daily().createOrReplaceTempView("daily_transaction_summary")
    f.audit().createOrReplaceTempView("raw_transactions")
    return sql_query(spark, DAY_ACTIVITY_SQL, {"since": since})


# Per day since :since: stored facts, high-risk facts, alerts on them,
# audit rows of that day and the stored daily total.
DAY_ACTIVITY_SQL = """
WITH facts AS (
  SELECT date_part_date AS day, count(*) AS fact_rows,
         count_if(fraud_risk_score > 70) AS high_risk_rows
  FROM transformed_transactions
  WHERE date_part_date >= :since
  GROUP BY date_part_date
), alerted AS (
  SELECT t.date_part_date AS day, count(*) AS alert_rows
  FROM fraud_alerts a JOIN transformed_transactions t ON a.transaction_id = t.transaction_id
  WHERE t.date_part_date >= :since
  GROUP BY t.date_part_date
), audited AS (
  SELECT to_date(transaction_date) AS day, count(*) AS audit_rows
  FROM raw_transactions
  WHERE transaction_date >= :since
  GROUP BY to_date(transaction_date)
)
SELECT f.day, f.fact_rows, f.high_risk_rows,
       coalesce(al.alert_rows, 0) AS alert_rows,
       coalesce(au.audit_rows, 0) AS audit_rows,
       d.total_transactions AS stored_total
FROM facts f
LEFT JOIN alerted al ON al.day = f.day
LEFT JOIN audited au ON au.day = f.day
LEFT JOIN daily_transaction_summary d ON d.summary_date = f.day
"""


def require_columns_job(spark: SparkSession, folder: str) -> DataFrame:
    """(file_name, missing_column) for every landed file lacking a required column."""
    from ..sources.landed import missing_columns

    return missing_columns(Folder(spark, folder).drops())


# ---- streaming ----------------------------------------------------------

class StopRequested(RuntimeError):
    """Raised from a step hook to stop a stream partway."""


def _stream(spark: SparkSession, folder: str, name: str, stored_history_days: int | None = None, stop_after: tuple | None = None) -> TableStore:
    """Stream the folder's feed through the hourly run into a new store.

    Each clock hour of ``received_at`` is one batch run at the hour's end.
    With ``stop_after=(epoch, step)`` the stream is stopped once right after
    that step and then started again from its checkpoint.
    """
    from ..streaming.ingest import run_ingest_stream

    f = Folder(spark, folder)
    store = f.new_store(name)
    source = f"{f.folder}/{f.prefix}feed.parque[t]"
    checkpoint = scratch_path(spark, f"{name}-progress")
    stopped = []

    def hook(epoch_id: int, step: str) -> None:
        if stop_after is not None and (epoch_id, step) == stop_after and not stopped:
            stopped.append(step)
            raise StopRequested(f"stopped after {step} of micro-batch {epoch_id}")

    def run() -> None:
        run_ingest_stream(spark, source, store, checkpoint, stored_history_days=stored_history_days, after_step=hook)

    try:
        run()
    except Exception:
        if not stopped:
            raise
        run()
    return store


def incremental_ingest_job(spark: SparkSession, folder: str) -> DataFrame:
    """The fact table after streaming every arrival hour of the feed through the hourly run."""
    return _stream(spark, folder, "stream-ingest").read("facts")


def ingest_restart_job(spark: SparkSession, folder: str) -> DataFrame:
    """As incremental_ingest, stopped after the fact write of the first micro-batch and resumed."""
    return _stream(spark, folder, "stream-restart", stop_after=(0, "facts")).read("facts")


def incremental_velocity_job(spark: SparkSession, folder: str) -> DataFrame:
    """Gaps of the facts the stream adds, reaching back up to 7 days into stored facts."""
    from ..sources.store import BASE_BATCH, BATCH_COL

    store = _stream(spark, folder, "stream-velocity", stored_history_days=rules.RECENT_DAYS)
    added = store.read("facts", with_batch=True).filter(F.col(BATCH_COL) > F.lit(BASE_BATCH))
    micros = F.round(F.col("time_since_prev_transaction") * F.lit(60_000_000.0)).cast("long")
    return added.select(
        "transaction_id",
        F.when(micros.isNotNull(), F.timestamp_add("MICROSECOND", -micros, F.col("transaction_date"))).alias("prev_transaction_time"),
        "time_since_prev_transaction",
        "is_suspicious_velocity",
    )


def late_data_refresh_job(spark: SparkSession, folder: str) -> DataFrame:
    """The daily summary table after streaming every arrival hour of the feed."""
    return _stream(spark, folder, "stream-late").read("daily")
