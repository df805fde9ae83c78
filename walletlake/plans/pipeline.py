"""The load pipeline: transform a raw batch and apply it to the stored tables.

``run_batches`` applies any number of ordered batches in one set of Spark
jobs, with exactly the result of applying them one after another: every
per-batch statistic (dedup, medians, modes, gaps) is keyed by the batch, and
every "already stored?" test looks at the rows stored before the batch,
which are the rows of earlier runs plus the new rows of earlier batches of
this run. The hourly rolling run is the one-batch case; a streaming
micro-batch holding many arrival hours is the many-batch case.

Steps per run: audit append, fact append with surrogate keys, summary
upsert of the touched days, alert insert. Each run writes partitions of its
own. Started again after it stopped halfway, it repairs them, or goes on after its
fact append if its rows are known to be the same; repeated after it finished, it
is a new run that finds everything stored and adds nothing.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .. import rules, schemas
from ..functions.columns import ntz_literal, start_of_hour
from ..operators.cleaning import clean, conform_schema, filter_recent
from ..operators.features import enrich
from ..operators.ordering import with_global_position
from ..operators.quality import validate
from ..operators.stored_ids import possibly_in
from ..operators.summaries import alert_condition, daily_summary, run_summary
from ..operators.velocity import latest_earlier_of_lower_rank, minutes_between, velocity_flag
from ..session import checkpoint_root
from ..sources.store import BATCH_COL, TableStore, batch_label, run_of

log = logging.getLogger(__name__)

# Columns that tag each raw row with its batch: a number that orders the batches of a run, and the run time.
BATCH = "_batch"
AS_OF = "_as_of"
BATCH_KEYS = [BATCH, AS_OF]


@dataclass
class TransformResult:
    """A transformed batch and its side outputs."""

    frame: DataFrame
    report: DataFrame
    clean_counts: dict = field(default_factory=dict)


def transform_rows(raw: DataFrame, batch_cols: Sequence[str] = (), keep: Sequence[str] = (), materialize: bool = True) -> DataFrame:
    """Clean and enrich raw rows, then project onto the stored layout (plus ``keep``)."""
    cleaned = clean(raw, batch_cols=batch_cols, materialize=materialize)
    enriched = enrich(cleaned, batch_cols=batch_cols)
    return conform_schema(enriched, keep=[*batch_cols, *keep])


def transform(raw: DataFrame, report_counts: bool = False) -> TransformResult:
    """Validate, clean, enrich and conform one raw batch.

    The validation report is a side output and never stops the job. With
    ``report_counts`` the clean step's row counts are collected (one action).
    """
    report = validate(raw)
    cleaned, counts = clean(raw, report=True)
    frame = conform_schema(enrich(cleaned))
    result = TransformResult(frame, report)
    if report_counts:
        frame.write.format("noop").mode("overwrite").save()
        result.clean_counts = counts.counts()
    return result


def _materialize(df: DataFrame) -> DataFrame:
    """Checkpoint a frame that is about to be written into a table it was read from."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def fresh_ids(rows: DataFrame, stored: DataFrame) -> DataFrame:
    """The ids of ``rows`` that ``stored`` lacks, each with its first batch: (_id, _first).

    NULL counts as an id. The run's ids are found once and kept, so that the
    rows themselves are joined only once, with the answer. The stored history is
    scanned in place; only ids that the run may hold too are shuffled (see
    ``possibly_in``).
    """
    firsts = _materialize(rows.groupBy(F.col("transaction_id").alias("_id")).agg(F.min(BATCH).alias("_first")))
    found = possibly_in(stored.select(F.col("transaction_id").alias("_id")), firsts.select("_id")).withColumnRenamed("_id", "_stored")
    return firsts.join(found, F.col("_id").eqNullSafe(F.col("_stored")), "left_anti")


def _rows_of(rows: DataFrame, fresh: DataFrame) -> DataFrame:
    """The rows of each fresh id in its first batch.

    The ids, one short row each, are hashed, so that the wide rows need not be sorted by text.
    """
    return rows.join(fresh.hint("shuffle_hash"), F.col("transaction_id").eqNullSafe(F.col("_id")) & (F.col(BATCH) == F.col("_first")), "left_semi")


def audit_rows(store: TableStore, slices: DataFrame, first_batch: str) -> DataFrame:
    """Raw rows to append to the audit table: each id's rows in its first batch,
    unless the audit table held the id before this run."""
    prior = store.read("audit", other_than=first_batch)
    fresh = _rows_of(slices, fresh_ids(slices, prior))
    return fresh.select(*schemas.TRANSACTION_COLUMNS, F.col(AS_OF).alias("load_timestamp"), F.col(BATCH).cast("string").alias(BATCH_COL))


def unstored_rows(store: TableStore, transformed: DataFrame, first_batch: str) -> DataFrame:
    """Transformed rows whose id is stored neither before this run nor by an earlier batch of it."""
    return _rows_of(transformed, fresh_ids(transformed, store.read("facts", other_than=first_batch)))


def with_keys(rows: DataFrame, top_key: int) -> DataFrame:
    """New fact rows with surrogate keys above ``top_key``.

    Keys follow (batch, transaction time, id with NULL last); numbering is
    distributed (see ``with_global_position``).
    """
    order = [F.col(BATCH).asc(), F.col("transaction_date").asc_nulls_last(), F.col("transaction_id").asc_nulls_last()]
    keyed = with_global_position(rows, order, name="transaction_key", start=top_key + 1)
    return keyed.withColumn("load_timestamp", F.col(AS_OF)).withColumn(BATCH_COL, F.col(BATCH).cast("string"))


def new_fact_rows(store: TableStore, transformed: DataFrame, first_batch: str) -> DataFrame:
    """The transformed rows to append to the fact table, with keys above the stored maximum."""
    return with_keys(unstored_rows(store, transformed, first_batch), store.top_ids(first_batch)[0])


def new_alert_rows(store: TableStore, first_batch: str, top_alert: int | None = None, scope: list[str] | None = None) -> DataFrame:
    """One open alert per qualifying transaction id that has none.

    Runs over the fact table after this run's fact append. Alert ids follow
    the transaction keys. With ``scope`` only the facts of those runs are read
    (partition pruning): facts that an earlier alert step checked hold no
    qualifying id without an alert, since alerts are never removed.
    """
    facts = store.read("facts", with_batch=True)
    if scope is not None:
        facts = facts.filter(F.col(BATCH_COL).isin(scope))
    prior = store.read("alerts", other_than=first_batch)
    top = store.top_ids(first_batch)[1] if top_alert is None else top_alert
    qualifying = facts.filter(alert_condition() & F.col("transaction_id").isNotNull())
    per_id = qualifying.groupBy("transaction_id").agg(
        F.min_by(
            F.struct(
                F.col("transaction_date").alias("alert_timestamp"),
                F.col("fraud_risk_score").alias("risk_score"),
                F.col("fraud_category").alias("alert_type"),
            ),
            "transaction_key",
        ).alias("a"),
        F.min("transaction_key").alias("_key"),
    )
    fresh = per_id.join(prior.select("transaction_id").distinct(), "transaction_id", "left_anti")
    keyed = with_global_position(fresh, [F.col("_key").asc()], name="alert_id", start=top + 1)
    return keyed.select(
        "alert_id",
        "transaction_id",
        "a.alert_timestamp",
        "a.risk_score",
        "a.alert_type",
        F.lit(rules.NEW_ALERT_STATUS).alias("status"),
        F.lit(None).cast("string").alias("analyst_assigned"),
        F.lit(None).cast("string").alias("resolution_notes"),
        F.lit(None).cast("timestamp_ntz").alias("resolved_timestamp"),
        F.lit(first_batch).alias(BATCH_COL),
    )


@dataclass
class RunOutcome:
    """What a run did, for logs and checks."""

    batches: list
    report: DataFrame | None = None
    summary: DataFrame | None = None
    touched_dates: list = field(default_factory=list)


def run_batches(
    store: TableStore,
    slices: DataFrame,
    stored_history_days: int | None = None,
    with_report: bool = True,
    after_step: Callable[[str], None] | None = None,
    purpose: str | None = None,
    same_rows: bool = False,
) -> RunOutcome:
    """Apply the batches in ``slices`` (raw rows tagged ``_batch``, ``_as_of``) to ``store``.

    With ``stored_history_days`` a row's gap to its sender's previous
    transaction also considers fact rows stored before its batch, back to
    that many days before the batch's run time. ``after_step(name)`` is
    called after each step. ``purpose`` names the run, so that a run which
    stopped halfway is recognised; by default the batches' labels do. With
    ``same_rows`` a purpose always comes with the same rows: if such a run
    stopped after its fact append, only the steps after it are done, and the
    outcome has no summary. Steps: "top ids",
    "audit", "transform", "facts", "daily", "alert scope", "alerts", "run log".
    """
    def done(step: str) -> None:
        if after_step is not None:
            after_step(step)

    store.create_tables()
    batches = sorted(r[0] for r in slices.select(BATCH).distinct().collect())
    outcome = RunOutcome(batches)
    if not batches:
        return outcome
    purpose = purpose or f"batches {batches[0]} to {batches[-1]}"
    run = store.begin_run(purpose)
    if with_report:
        outcome.report = validate(slices.drop(*BATCH_KEYS))
    top_key, top_alert = store.top_ids(run)
    done("top ids")
    if not same_rows or store.added_days(run).isEmpty():
        # 1. Audit trail of the raw slices.
        store.write_batches("audit", audit_rows(store, slices, run), run)
        done("audit")
        # 2. Transform, batch by batch in one plan.
        transformed = transform_rows(slices, batch_cols=[BATCH], keep=[AS_OF, "ingest_seq", "prev_transaction_time"])
        transformed = _materialize(transformed)
        done("transform")
        added = _materialize(unstored_rows(store, transformed, run))
        if stored_history_days is not None:
            added = with_stored_history_gaps(store, added, run, stored_history_days)
        # 3. New facts with keys above the logged maximum.
        store.write_batches("facts", with_keys(added, top_key), run)
        store.save_added_days(run, transformed)
        done("facts")
        outcome.summary = run_summary(transformed)
    # 4. Summaries of every touched day, over all facts now stored.
    store.write_daily(touched_summaries(store, store.added_days(run)))
    done("daily")
    # 5. Alerts for qualifying facts that have none, among those not yet checked.
    scope = store.unchecked_runs(run)
    done("alert scope")
    store.write_batches("alerts", new_alert_rows(store, run, top_alert, scope))
    store.mark_checked(scope, run)
    done("alerts")
    store.finish_run(run, purpose, (top_key, top_alert))
    done("run log")
    return outcome


def touched_summaries(store: TableStore, touched: DataFrame) -> DataFrame:
    """New summaries of every day in ``touched``, the days of a run's transformed rows, over all stored facts.

    The range of days is pushed down to the scan, and days inside it that the
    run does not touch are left out by a semi join.
    """
    days = touched.select("date_part_date").distinct()
    first, last = days.agg(F.min("date_part_date"), F.max("date_part_date")).first()
    return daily_summary(store.read("facts").filter(F.col("date_part_date").between(F.lit(first), F.lit(last))), days)


def recent_slice(feed: DataFrame, as_of: datetime, days: int = rules.RECENT_DAYS) -> DataFrame:
    """The feed rows a run at ``as_of`` processes, tagged as one batch."""
    return filter_recent(feed, as_of, days).withColumn(BATCH, F.lit(int(batch_label(as_of)))).withColumn(AS_OF, ntz_literal(as_of))


def log_report(report: DataFrame) -> None:
    """Log each check of a validation report."""
    for row in report.collect():
        log.info("validation %s %s: %s", row["check"], row["column_name"], row["value"])


def rolling_etl_run(store: TableStore, feed: DataFrame, as_of: datetime, days: int = rules.RECENT_DAYS) -> RunOutcome:
    """The hourly run: audit, transform and load the last ``days`` of the feed,
    refresh the touched daily summaries and raise alerts.

    Rerunning it with the same inputs changes no table.
    """
    outcome = run_batches(store, recent_slice(feed, as_of, days))
    if outcome.report is not None:
        log_report(outcome.report)
    if outcome.summary is not None:
        log.info("run summary: %s", outcome.summary.first().asDict())
    return outcome


def hourly_batches(arrivals: DataFrame, days: int = rules.RECENT_DAYS, received_col: str = "received_at") -> DataFrame:
    """Tag arrived rows with their arrival hour's batch; each hour is one run at
    the hour's end and keeps rows no older than ``days`` before it."""
    hour_end = start_of_hour(received_col) + F.expr("INTERVAL 1 HOUR")
    at = F.col(received_col)
    number = F.year(at).cast("long") * 10**6 + F.month(at) * 10**4 + F.dayofmonth(at) * 100 + F.hour(at)
    tagged = arrivals.withColumn(AS_OF, hour_end).withColumn(BATCH, number)
    horizon = F.col(AS_OF) - F.make_dt_interval(F.lit(days))
    return tagged.filter(F.col("transaction_date") >= horizon).drop(received_col)


def with_stored_history_gaps(store: TableStore, added: DataFrame, first_batch: str, days: int) -> DataFrame:
    """Recompute the gaps of this run's new facts so that a sender's previous transaction may be a stored fact.

    For a row of batch b, candidates are the batch's own rows before it, which
    its gap tells already, and the facts stored before b: rows of earlier runs
    and the new rows of earlier batches of this run, no older than ``days``
    before b's run time.
    On equal times stored rows come first, so they only matter through their
    time. Stored rows get rank 0 and this run's batches ranks 1..k; a row of
    a batch of rank r looks for the latest candidate of rank below r (see
    ``latest_earlier_of_lower_rank``).
    """
    batches = [(r[0], r[1]) for r in added.select(BATCH, AS_OF).distinct().orderBy(BATCH).collect()]
    if not batches:
        return added
    ranks = F.create_map(*[x for i, (b, _) in enumerate(batches) for x in (F.lit(b), F.lit(i + 1))])
    lower = min(as_of for _, as_of in batches) - timedelta(days=days)
    rows = added.select(F.col("ingest_seq").alias("_qid"), "sender_phone", "transaction_date", ranks[F.col(BATCH)].alias("_rank"))
    prior = (
        store.read("facts", other_than=first_batch)
        .filter(F.col("transaction_date") >= ntz_literal(lower))
        .join(rows.select("sender_phone").distinct(), "sender_phone", "left_semi")
        .select("sender_phone", "transaction_date", F.lit(0).alias("_rank"))
    )
    stored_prev = latest_earlier_of_lower_rank(prior.unionByName(rows.drop("_qid")), rows, levels=(len(batches) + 1).bit_length())
    out = added.join(stored_prev.withColumnRenamed("_qid", "ingest_seq"), "ingest_seq", "left")
    horizon = F.col(AS_OF) - F.make_dt_interval(F.lit(days))
    stored_ok = F.when(F.col("_latest") >= horizon, F.col("_latest"))
    prev = F.when(F.col("sender_phone").isNull(), F.lit(None).cast("timestamp_ntz")).otherwise(
        F.greatest(F.col("prev_transaction_time"), stored_ok)
    )
    out = out.withColumn("prev_transaction_time", prev)
    out = out.withColumn("time_since_prev_transaction", minutes_between("prev_transaction_time", "transaction_date"))
    out = out.withColumn("is_suspicious_velocity", velocity_flag("time_since_prev_transaction"))
    return out.drop("_latest")
