"""Exact duplicates found by sorting the corpus by content."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from walletlake.llm.tables import settled, whole_text

PREFIX_CHARS = 48  # characters of a text that the sampled splitters see
RUN_ROWS = 256  # copies of one text that are sorted together
MOST_COMMON = 100_000  # texts whose copies may be spread over several runs


def mark_duplicates(docs: DataFrame, id_column: str = "doc_id", normalised: Column | None = None) -> DataFrame:
    """Each row's place in its group of equal texts.

    Sampled splitters range-partition the rows by the start of their text and
    a hash of all of it. Each partition is sorted externally, which puts equal
    texts side by side, and a window compares the whole texts of neighbours.
    The copies of a very common text are dealt over runs of about ``RUN_ROWS``
    rows, by id. The runs of one text are then joined by its SHA-256, which
    only the common texts need: at most ``MOST_COMMON`` rows.

    ``normalised`` is the text to compare, by default column ``text``
    unchanged. NULL counts as the empty text. Returns one row per input row:
    the id, ``keep_id`` (the group's largest id), ``group_size``, ``kept``
    and ``text_sha256``. Of rows that share both text and id one is kept. A
    NULL id is smaller than any other. Other columns are ignored.
    """
    text = whole_text() if normalised is None else F.coalesce(normalised, F.lit(""))
    rows = docs.select(F.col(id_column).alias("id"), text.alias("text")).withColumn("mark", F.xxhash64("text"))
    common = (
        docs.select(F.xxhash64(text).alias("mark"))
        .groupBy("mark")
        .agg(F.count("*").alias("copies"))
        .where(F.col("copies") > RUN_ROWS)
        .orderBy(F.desc("copies"), "mark")
        .limit(MOST_COMMON)
    )
    dealt = (
        rows.join(F.broadcast(common), "mark", "left")
        .withColumn("run", F.pmod(F.xxhash64("id"), F.ceil(F.col("copies") / RUN_ROWS)))
        .withColumn("head", F.substring("text", 1, PREFIX_CHARS))
        .repartitionByRange("head", "mark", "run")
    )
    run = Window.partitionBy("head", "mark", "run", "text")
    largest_first = run.orderBy(F.desc_nulls_last("id"))
    sorted_rows = settled(
        dealt.withColumn("place", F.row_number().over(largest_first))
        .withColumn("run_keep", F.first("id").over(largest_first))
        .withColumn("run_size", F.count("*").over(run))
        .select("id", "place", "run", "run_keep", "run_size", F.sha2(F.encode("text", "UTF-8"), 256).alias("text_sha256"))
    )
    joined_runs = (
        sorted_rows.where(F.col("run").isNotNull() & (F.col("place") == 1))
        .groupBy("text_sha256")
        .agg(F.max("run_keep").alias("all_keep"), F.sum("run_size").alias("all_size"))
    )
    return (
        sorted_rows.join(F.broadcast(joined_runs), "text_sha256", "left")
        .withColumn("keep_id", F.coalesce("all_keep", "run_keep"))
        .select(
            F.col("id").alias(id_column),
            "keep_id",
            F.coalesce("all_size", "run_size").alias("group_size"),
            ((F.col("place") == 1) & F.col("id").eqNullSafe(F.col("keep_id"))).alias("kept"),
            "text_sha256",
        )
    )
