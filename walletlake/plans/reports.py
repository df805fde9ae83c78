"""Reports over the stored tables and the feed, each beside the same result as DuckDB SQL."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import rules, schemas
from ..functions.columns import date_literal
from ..operators import analytics as A
from .duckdb_sql import ANALYTICS_VIEW_CTE
from .folder_jobs import AS_OF, Folder


def _view(spark: SparkSession, folder: str, as_of: datetime) -> DataFrame:
    tables = Folder(spark, folder)
    return A.analytics_view(tables.facts(), tables.daily(), as_of)


def _money(total) -> F.Column:
    return F.coalesce(total, F.lit(0)).cast(schemas.TOTAL_MONEY)


SENDER_VELOCITY_SQL = f"""WITH {ANALYTICS_VIEW_CTE}
SELECT sender_phone, count(*)::BIGINT AS transaction_count,
  count(*) FILTER (is_suspicious_velocity = 1)::BIGINT AS suspicious_count,
  100.0 * count(*) FILTER (is_suspicious_velocity = 1) / count(*) AS suspicious_pct
FROM view WHERE sender_phone IS NOT NULL GROUP BY sender_phone"""


def sender_velocity_report(spark: SparkSession, folder: str, as_of: datetime = AS_OF) -> DataFrame:
    """Per sender, its transactions and the share stored as suspiciously fast.

    Counts are combined before the exchange, so a sender with a large part of
    all rows costs one partial row per task.
    """
    counted = _view(spark, folder, as_of).filter("sender_phone IS NOT NULL").groupBy("sender_phone").agg(
        F.count("*").alias("transaction_count"), F.count_if(F.col("is_suspicious_velocity") == 1).alias("suspicious_count")
    )
    return counted.withColumn("suspicious_pct", 100.0 * F.col("suspicious_count") / F.col("transaction_count"))


ALERT_CASES_SQL = """WITH first AS (
  SELECT transaction_id, arg_min(struct_pack(t := transaction_type, a := amount), transaction_key) AS f
  FROM mm_facts WHERE transaction_id IS NOT NULL GROUP BY transaction_id),
cases AS (SELECT f.t AS transaction_type, status AS alert_status, a.transaction_id, f.a AS amount, analyst_assigned,
  (epoch_us(resolved_timestamp) - epoch_us(alert_timestamp)) / 3.6e9 AS hours
  FROM mm_alerts a LEFT JOIN first USING (transaction_id)),
once AS (SELECT transaction_type, alert_status, sum(amount) AS stake
  FROM (SELECT DISTINCT transaction_type, alert_status, transaction_id, amount FROM cases) GROUP BY ALL)
SELECT c.transaction_type, c.alert_status, count(*)::BIGINT AS alerts,
  count(*) FILTER (analyst_assigned IS NULL)::BIGINT AS unassigned_alerts,
  coalesce(any_value(stake), 0)::DECIMAL(20,2) AS amount_at_stake, avg(hours) AS avg_hours_to_resolve
FROM cases c JOIN once o ON c.transaction_type IS NOT DISTINCT FROM o.transaction_type AND c.alert_status IS NOT DISTINCT FROM o.alert_status
GROUP BY c.transaction_type, c.alert_status"""


def alert_case_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per transaction type and alert status: alerts, unassigned ones, money at stake and time to resolution.

    A repeated load counts once: the stored row with the smallest key is the
    alert's transaction. A transaction's amount counts once per report row.
    """
    tables = Folder(spark, folder)
    row = F.struct("transaction_type", "amount")
    stored = tables.facts().filter("transaction_id IS NOT NULL").groupBy("transaction_id").agg(F.min_by(row, "transaction_key").alias("stored"))
    hours = (F.unix_micros(F.col("resolved_timestamp").cast("timestamp")) - F.unix_micros(F.col("alert_timestamp").cast("timestamp"))) / 3.6e9
    cases = tables.alerts().withColumn("hours", hours).join(stored, "transaction_id", "left")
    per_transaction = cases.groupBy(F.col("stored.transaction_type").alias("transaction_type"), F.col("status").alias("alert_status"), "transaction_id").agg(
        F.count("*").alias("alerts"),
        F.count_if(F.col("analyst_assigned").isNull()).alias("unassigned"),
        F.first("stored.amount").alias("amount"),
        F.sum("hours").alias("hours"),
        F.count("hours").alias("resolved"),
    )
    return per_transaction.groupBy("transaction_type", "alert_status").agg(
        F.sum("alerts").alias("alerts"),
        F.sum("unassigned").alias("unassigned_alerts"),
        _money(F.sum("amount")).alias("amount_at_stake"),
        F.try_divide(F.sum("hours"), F.sum("resolved")).alias("avg_hours_to_resolve"),
    )


LOAD_COMPLETENESS_SQL = """WITH first AS (
  SELECT transaction_id, arg_min(struct_pack(d := transaction_date::DATE, a := amount), ingest_seq) AS f
  FROM mm_feed WHERE transaction_id IS NOT NULL AND transaction_date IS NOT NULL GROUP BY transaction_id),
marked AS (SELECT f.d AS d, CASE WHEN transaction_id IN (SELECT transaction_id FROM mm_facts WHERE transaction_id IS NOT NULL) THEN 's'
  WHEN f.a < 0 THEN 'r' ELSE 'm' END AS fate, CASE WHEN f.a IS NOT NULL THEN f.a END AS a FROM first)
SELECT d AS transaction_day, count(*)::BIGINT AS delivered, count(*) FILTER (fate = 's')::BIGINT AS stored,
  count(*) FILTER (fate = 'r')::BIGINT AS rejected, count(*) FILTER (fate = 'm')::BIGINT AS missing,
  coalesce(sum(a) FILTER (fate = 'm'), 0)::DECIMAL(20,2) AS missing_amount,
  count(*) FILTER (fate = 'm') > 0 AND d < DATE '2026-03-25' AS needs_backfill
FROM marked GROUP BY d"""


def load_completeness(spark: SparkSession, folder: str, as_of: datetime = AS_OF) -> DataFrame:
    """Per day, delivered transactions that are stored, rejected or missing, and whether it needs a backfill.

    Only the first arrival of an id counts. Days within reach of the next
    hourly run need no backfill.
    """
    tables = Folder(spark, folder)
    arrived = tables.feed().filter("transaction_id IS NOT NULL AND transaction_date IS NOT NULL")
    first = arrived.groupBy("transaction_id").agg(F.min_by(F.struct("transaction_date", "amount"), "ingest_seq").alias("first"))
    known = tables.facts().select("transaction_id").distinct().withColumn("is_stored", F.lit(True))
    stored = F.col("is_stored").isNotNull()
    rejected = ~stored & F.coalesce(F.col("first.amount") < 0, F.lit(False))
    days = first.join(known, "transaction_id", "left").groupBy(F.to_date("first.transaction_date").alias("transaction_day")).agg(
        F.count("*").alias("delivered"),
        F.count_if(stored).alias("stored"),
        F.count_if(rejected).alias("rejected"),
        F.count_if(~stored & ~rejected).alias("missing"),
        _money(F.sum(F.when(~stored & ~rejected, F.col("first.amount")))).alias("missing_amount"),
    )
    reach = (as_of - timedelta(days=rules.RECENT_DAYS)).date()
    return days.withColumn("needs_backfill", (F.col("missing") > 0) & (F.col("transaction_day") < date_literal(reach)))


USER_ACTIVITY_SQL = f"""WITH {ANALYTICS_VIEW_CTE},
sides AS (SELECT sender_phone AS phone, receiver_phone AS other, 1 AS sent, amount, transaction_date, channel FROM view
  UNION ALL SELECT receiver_phone, sender_phone, 0, amount, transaction_date, NULL FROM view),
used AS (SELECT phone, arg_min(channel, (-n, channel)) AS usual_channel FROM
  (SELECT phone, channel, count(*) AS n FROM sides WHERE channel IS NOT NULL GROUP BY ALL) GROUP BY phone)
SELECT phone, count(*) FILTER (sent = 1)::BIGINT AS sent_count, count(*) FILTER (sent = 0)::BIGINT AS received_count,
  coalesce(sum(amount) FILTER (sent = 1), 0)::DECIMAL(20,2) AS sent_amount, coalesce(sum(amount) FILTER (sent = 0), 0)::DECIMAL(20,2) AS received_amount,
  count(DISTINCT other) FILTER (other <> phone)::BIGINT AS counterparties, count(DISTINCT transaction_date::DATE)::BIGINT AS active_days,
  max(transaction_date) AS last_active, any_value(usual_channel) AS usual_channel
FROM sides LEFT JOIN used USING (phone) WHERE phone IS NOT NULL GROUP BY phone"""


def user_activity_profile(spark: SparkSession, folder: str, as_of: datetime = AS_OF) -> DataFrame:
    """What every phone number sent and received, with whom, on how many days and over which channel.

    Each row of the view counts once for its sender and once for its receiver.
    Distinct counts and channel counts are combined before the exchange, so
    very busy numbers are profiled in full without a hot task.
    """
    sent = F.struct(F.col("sender_phone").alias("phone"), F.col("receiver_phone").alias("other"), F.lit(True).alias("sent"), "channel")
    received = F.struct(F.col("receiver_phone").alias("phone"), F.col("sender_phone").alias("other"), F.lit(False).alias("sent"), F.lit(None).cast("string").alias("channel"))
    sides = _view(spark, folder, as_of).select("amount", "transaction_date", F.explode(F.array(sent, received)).alias("side")).select("amount", "transaction_date", "side.*")
    sides = sides.filter("phone IS NOT NULL")
    profile = sides.groupBy("phone").agg(
        F.count_if("sent").alias("sent_count"),
        F.count_if(~F.col("sent")).alias("received_count"),
        _money(F.sum(F.when(F.col("sent"), F.col("amount")))).alias("sent_amount"),
        _money(F.sum(F.when(~F.col("sent"), F.col("amount")))).alias("received_amount"),
        F.count_distinct(F.when(F.col("other") != F.col("phone"), F.col("other"))).alias("counterparties"),
        F.count_distinct(F.to_date("transaction_date")).alias("active_days"),
        F.max("transaction_date").alias("last_active"),
    )
    used = sides.filter("channel IS NOT NULL").groupBy("phone", "channel").agg(F.count("*").alias("n"))
    usual = used.groupBy("phone").agg(F.min(F.struct((-F.col("n")).alias("n"), "channel")).alias("most"))
    return profile.join(usual, "phone", "left").select(*profile.columns, F.col("most.channel").alias("usual_channel"))
