"""Accounts that pass money on soon after they receive it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.velocity import latest_earlier_of_lower_rank
from .folder_jobs import Folder
from .repairs import split_repeated

PASS_ON_MINUTES = 60

PASS_THROUGH_SQL = """WITH once AS (
  SELECT *, transaction_id IS NOT NULL AND transaction_key > min(transaction_key) OVER (PARTITION BY transaction_id) AS surplus FROM mm_facts),
transfers AS (
  SELECT transaction_key, sender_phone, receiver_phone, transaction_date AS t, amount FROM once
  WHERE NOT surplus AND status = 'COMPLETED' AND transaction_date IS NOT NULL AND sender_phone <> receiver_phone),
receipts AS (SELECT DISTINCT receiver_phone AS phone, t FROM transfers),
sent AS (
  SELECT s.sender_phone AS phone, s.amount, s.t - r.t <= INTERVAL 60 MINUTE AS soon
  FROM transfers s ASOF LEFT JOIN receipts r ON s.sender_phone = r.phone AND s.t >= r.t),
per_sender AS (
  SELECT phone, sum(amount) AS sent, count(*) FILTER (soon) AS n, sum(amount) FILTER (soon) AS passed FROM sent GROUP BY phone)
SELECT receiver_phone AS phone, coalesce(sum(amount), 0)::DECIMAL(20,2) AS received_amount, coalesce(any_value(sent), 0)::DECIMAL(20,2) AS sent_amount,
  coalesce(any_value(n), 0)::BIGINT AS passed_on_count, coalesce(any_value(passed), 0)::DECIMAL(20,2) AS passed_on_amount
FROM transfers LEFT JOIN per_sender ON receiver_phone = phone GROUP BY receiver_phone"""


def money(total: Column) -> Column:
    return F.coalesce(total, F.lit(0)).cast("decimal(20,2)")


def pass_through(facts: DataFrame, minutes: int = PASS_ON_MINUTES) -> DataFrame:
    """Per receiving account: what it received, sent, and sent within ``minutes`` of a receipt.

    Completed transfers between two different accounts count, each once however
    often it was stored. A transfer is passed on if the sender's latest receipt
    up to that moment is recent enough, so no transfer is paired with all
    receipts before it. That latest receipt is found in ranges of equal row
    counts, so a very active account is spread over many tasks.
    """
    kept, _ = split_repeated(facts)
    transfers = kept.where("status = 'COMPLETED' AND transaction_date IS NOT NULL AND sender_phone <> receiver_phone")
    receipts = transfers.select(F.col("receiver_phone").alias("sender_phone"), "transaction_date", F.lit(0).alias("_rank"))
    sent = transfers.select(F.col("transaction_key").alias("_qid"), "sender_phone", "transaction_date", F.lit(1).alias("_rank"), "amount")
    latest = latest_earlier_of_lower_rank(receipts, sent.drop("amount"), levels=1)
    soon = F.col("transaction_date") <= F.col("_latest") + F.make_dt_interval(mins=F.lit(minutes))
    per_sender = sent.join(latest, "_qid", "left").groupBy(F.col("sender_phone").alias("phone")).agg(
        F.sum("amount").alias("sent"), F.count_if(soon).alias("passed_on"), F.sum(F.when(soon, F.col("amount"))).alias("passed")
    )
    received = transfers.groupBy(F.col("receiver_phone").alias("phone")).agg(F.sum("amount").alias("received"))
    return received.join(per_sender, "phone", "left").select(
        "phone",
        money(F.col("received")).alias("received_amount"),
        money(F.col("sent")).alias("sent_amount"),
        F.coalesce("passed_on", F.lit(0)).cast("bigint").alias("passed_on_count"),
        money(F.col("passed")).alias("passed_on_amount"),
    )


def pass_through_report(spark: SparkSession, folder: str) -> DataFrame:
    """Money received, sent and passed on within the hour, for each account of a folder's stored facts."""
    return pass_through(Folder(spark, folder).facts())
