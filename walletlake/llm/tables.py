"""Helpers shared by the corpus operators."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from walletlake.session import checkpoint_root


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One table of a folder of Parquet tables."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def settled(frame: DataFrame) -> DataFrame:
    """The frame, computed once and stored in the shared checkpoint folder.

    Later steps read the stored rows, so losing an executor never repeats the
    work before this point.
    """
    checkpoint_root(frame.sparkSession)
    return frame.checkpoint()


def whole_text(column: str = "text") -> Column:
    """A text column with NULL as the empty text."""
    return F.coalesce(F.col(column), F.lit(""))


def labelled_sample(docs: DataFrame, labels: DataFrame, rows: int, id_column: str = "doc_id") -> DataFrame:
    """At most ``rows`` labelled documents, chosen by a hash of their id.

    The same ids are chosen on every run. Rows with a NULL id or without a
    document are left out. The labels are limited before the join, so the
    broadcast side holds at most ``rows`` rows. Most of many labels are ruled
    out by their hash alone, before the rest is put in order.
    """
    known = labels.where(F.col(id_column).isNotNull())
    share = (rows + 10 * math.isqrt(rows) + 100) / max(1, known.select(id_column).distinct().count())
    if share < 1:
        known = known.where(F.xxhash64(id_column) < int((share - 0.5) * 2**64))
    chosen = known.orderBy(F.xxhash64(id_column), id_column).limit(rows)
    return docs.join(F.broadcast(chosen), id_column)
