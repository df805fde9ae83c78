"""From raw documents to shuffled training shards.

Each stage takes the documents that the one before it kept. All but the last
return the columns of ``documents``; the last adds ``shard`` and ``slot``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from walletlake.llm import decontamination, mixing, queries, sharding, simhash
from walletlake.llm.tables import table
from walletlake.session import scratch_path


def packed(docs: DataFrame) -> DataFrame:
    """Id and text, with all other columns in one, so that no name clashes with an operator's."""
    others = [F.col(f"`{name}`") for name in docs.columns if name not in ("doc_id", "text")]
    return docs.select("doc_id", "text", F.struct(*others).alias("others"))


def unpacked(rows: DataFrame, docs: DataFrame) -> DataFrame:
    """Packed rows with the columns of ``docs`` again."""
    return rows.select(*[F.col(name) if name in ("doc_id", "text") else F.col("others")[name].alias(name) for name in docs.columns])


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity chain does not reject."""
    scored = queries.with_toxicity(packed(docs), table(spark, sf_dir, "labels"))
    return unpacked(scored.where(~F.col("rejected")), docs)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each component; rows without an id stay."""
    found = simhash.near_duplicates(docs.select("doc_id", "text"), queries.SHINGLE_WORDS, queries.MOST_BITS)
    surplus = found.where("doc_id <> component_id").select(F.col("doc_id").alias("surplus_id"))
    return docs.join(surplus, docs["doc_id"] == surplus["surplus_id"], "left_anti")


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without a passage of a benchmark item."""
    found = decontamination.find_benchmark_passages(packed(docs), table(spark, sf_dir, "benchmark"))
    return unpacked(found.where("n_hit = 0"), docs)


def mix_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, those of languages short of their target share repeated."""
    labelled = queries.language_labels(docs, table(spark, sf_dir, "labels"))
    return mixing.mix(docs, labelled, queries.LANGUAGE_TARGETS)


def shuffle_to_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with their place in eight equal shards."""
    return sharding.shuffle_into_shards(docs, shards=8)


STAGES = [
    ("toxicity", drop_toxic),
    ("simhash_near_dedup", keep_one_of_near_duplicates),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("mixing", mix_languages),
    ("sharding", shuffle_to_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the documents of a folder, storing what each keeps."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = scratch_path(spark, f"corpus-{name}")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
