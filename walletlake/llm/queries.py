"""The corpus operators applied to the tables of a folder, with production parameters."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from walletlake.llm import collocations, decontamination, exact_dedup, mixing, personal_data, quality, secret_scan, sharding, simhash, token_counts, toxicity, url_filter
from walletlake.llm.spans import count_kind, listed
from walletlake.llm.tables import table, whole_text

TOKEN_LIMIT = 1024
CATEGORIES = ["low_quality", "toxic"]  # chain order
TOXIC_FROM = 0.3  # probability from which a document is rejected; on held-out labels it catches 9 of 10 toxic documents and 4 in 1,000 clean ones
LANGUAGE_TARGETS = {"en": 0.55, "de": 0.16, "fr": 0.16, "es": 0.13}
SHINGLE_WORDS, MOST_BITS = 4, 4
SITE_RULES = [
    url_filter.SiteRule("block", "net"),
    url_filter.SiteRule("allow", "example.net", "/en/"),
    url_filter.SiteRule("block", "example.com", "/de/"),
    url_filter.SiteRule("allow", "org", "/fr/"),
]


def count_tokens(spark: SparkSession, folder: str, vocabulary: str | None = None) -> DataFrame:
    """Bytes and tokens of each document, and whether it exceeds a context of 1,024 tokens."""
    vocabulary = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    docs = table(spark, folder, "documents").select("doc_id", whole_text().alias("text"))
    counted = docs.select("doc_id", F.octet_length("text").cast("bigint").alias("n_bytes"), token_counts.token_count("text", vocabulary).alias("n_tokens"))
    return counted.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's group of equal texts and the one document of it that stays."""
    return exact_dedup.mark_duplicates(table(spark, folder, "documents"))


def language_labels(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The labelled table of the domain classifier: the language of documents judged to be good."""
    good = labels.where("quality = 1").select("doc_id")
    return docs.select("doc_id", F.col("lang").alias("domain")).join(good, "doc_id")


def language_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's language posteriors and the rate that brings the corpus to the target shares."""
    docs = table(spark, folder, "documents")
    rated = mixing.document_rates(docs, language_labels(docs, table(spark, folder, "labels")), LANGUAGE_TARGETS)
    shares = [F.element_at("posterior", place).alias(f"{name}_share") for place, name in enumerate(LANGUAGE_TARGETS, 1)]
    return rated.select("row.doc_id", F.col("tokens").cast("bigint").alias("tokens"), *shares, "rate")


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's quality score and whether it passes as good prose."""
    scored = quality.score_quality(table(spark, folder, "documents").select("doc_id", "text"))
    return scored.select("doc_id", "quality_score", (F.col("quality_score") >= 0.5).alias("kept"))


def benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Words of each document that repeat passages of benchmark items, and those items."""
    found = decontamination.find_benchmark_passages(table(spark, folder, "documents").select("doc_id", "text"), table(spark, folder, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
        "removal_spans",
    )


def shard_assignment(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's place in eight shards of equal row counts, in uniformly random order."""
    placed = sharding.shuffle_into_shards(table(spark, folder, "documents").select("doc_id", "text"), shards=8)
    text = whole_text()
    return placed.select(
        "doc_id",
        (F.octet_length(text) + 1).cast("bigint").alias("size"),
        F.crc32(F.encode(text, "UTF-8")).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        F.col("slot").cast("bigint").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"),
    )


def span_digest(spans: Column, kinds: tuple[str, ...]) -> Column:
    """SHA-256 of the listed spans of some kinds."""
    return F.sha2(listed(F.filter(spans, lambda s: s["kind"].isin(*kinds))), 256)


def secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in each document: counts by kind, a digest of the plain ones and all spans."""
    found = secret_scan.find_secrets(table(spark, folder, "documents").select("doc_id", "text")).drop("text")
    counts = [count_kind(F.col("secret_spans"), kind).alias(f"n_{kind}") for kind in secret_scan.BASE_KINDS]
    return found.select("doc_id", *counts, span_digest(F.col("secret_spans"), secret_scan.BASE_KINDS).alias("base_sha256"), listed(F.col("secret_spans")).alias("spans"))


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in each document: counts by kind, a digest of the plain ones, all spans and their scores."""
    found = personal_data.find_personal_data(table(spark, folder, "documents").select("doc_id", "text")).drop("text")
    counts = [count_kind(F.col("personal_spans"), kind).alias(f"n_{kind}") for kind in personal_data.BASE_KINDS]
    return found.select("doc_id", *counts, span_digest(F.col("personal_spans"), personal_data.BASE_KINDS).alias("base_sha256"), listed(F.col("personal_spans")).alias("spans"), F.transform("personal_spans", lambda s: s["score"]).alias("scores"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's probability of every category and whether it is rejected as toxic."""
    return with_toxicity(table(spark, folder, "documents").select("doc_id", "text"), table(spark, folder, "labels")).drop("text")


def with_toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows with category probabilities and ``rejected``, from a chain fitted on their labels."""
    known = labels.select("doc_id", (1 - F.col("quality")).alias("low_quality"), "toxic")
    scored = toxicity.fit_chain(docs, known, CATEGORIES).score(docs)
    return scored.withColumn("rejected", F.coalesce(F.col("toxic_probability") >= TOXIC_FROM, F.lit(False)))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's SimHash fingerprint and its component of near duplicates."""
    found = simhash.near_duplicates(table(spark, folder, "documents"), SHINGLE_WORDS, MOST_BITS)
    return found.select("doc_id", F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"), "component_id")


def judged_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Each page's host and path, the site rule that fits and whether the page is blocked."""
    return url_filter.judge_urls(table(spark, folder, "pages").select("page_id", "url"), SITE_RULES).drop("url")


def frequent_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The 2,000 strongest collocations of each language."""
    found = collocations.find_collocations(table(spark, folder, "documents").select("lang", "text"), least_count=100, most_words=5, top=2000)
    return found.withColumnsRenamed({"n_phrase": "a", "n_first": "l", "n_rest": "r", "n_words": "n"})
