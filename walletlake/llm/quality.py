"""A quality score learnt from heuristic labellers, without hand-made labels."""

from __future__ import annotations

from itertools import chain

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from walletlake.llm.tables import whole_text
from walletlake.llm.text_models import hashed, logistic, packed, with_probability

BUCKETS = 1 << 12
SAMPLE_ROWS = 20_000  # documents that the scorer is fitted on
SYMBOLS = "#$%&*!|^~<>{}[]=@\\/_+"
# Of English, German, French, Spanish, Portuguese, Italian, Dutch and Polish.
FUNCTION_WORDS = (
    r"(?i)(?<!\S)(?:the|and|of|to|in|der|die|und|das|mit|de|la|le|et|que|les|el|los|en|y"
    r"|os|uma|não|com|para|il|di|che|per|una|het|een|van|w|na|z|się|nie|jest|że)(?!\S)"
)
OTHER_SCRIPT = r"[\x{250}-\x{1DFF}\x{1F00}-\x{1FFF}\x{2C00}-\x{10FFFF}]+"  # not Latin letters, signs or punctuation
REPEATED_WORD = r"(?<!\S)(\S+) (?=\1(?!\S))"


def with_votes(texts: DataFrame) -> DataFrame:
    """Adds ``pattern``, the votes of overlapping heuristics on the whole text: 1 good, 0 bad, -1 no opinion.

    The first four know one kind of junk each and say nothing about other
    texts. The others judge prose in general, once there are enough words
    that do not just repeat. What they know of words and sentences holds for
    the Latin script only; on other scripts they have no opinion. Each text is measured once, before the votes.
    """
    text = F.col("text")
    measured = texts.select(
        "text",
        F.nullif(F.length(text), F.lit(0)).alias("chars"),
        F.nullif(F.regexp_count(text, F.lit(r"\S+")), F.lit(0)).alias("words"),
        F.length(F.translate(text, SYMBOLS, "")).alias("plain"),
        F.regexp_count(text, F.lit(r"\p{Lu}")).alias("capitals"),
        F.regexp_count(text, F.lit(REPEATED_WORD)).alias("repeats"),
        F.regexp_count(text, F.lit(FUNCTION_WORDS)).alias("common"),
        F.length(F.translate(text, ".?", "")).alias("unstopped"),
        F.length(F.regexp_replace(text, OTHER_SCRIPT, "")).alias("latin"),
    )
    chars, words = F.col("chars"), F.col("words")
    repeats, common, stops = F.col("repeats") / words, F.col("common") / words, (chars - F.col("unstopped")) / words

    other_script = F.col("latin") / chars < 0.7

    def junk(found: Column) -> Column:
        return F.when(found, 0).otherwise(-1)

    def prose(good: Column, bad: Column) -> Column:
        return F.when((words < 20) | (repeats > 0.15) | other_script, -1).when(bad, 0).when(good, 1).otherwise(-1)

    votes = F.array(
        junk((chars - F.col("plain")) / chars > 0.03),  # symbols
        junk((F.col("capitals") / chars > 0.2) & (words >= 5)),
        junk(repeats > 0.15),
        junk((chars / words > 30) & ~other_script),  # no real words
        prose(common > 0.12, common < 0.04),  # function words
        prose((stops > 0.02) & (stops < 0.4), (stops > 0.8) | (stops < 0.002)),  # sentences
    )
    return measured.select("text", votes.alias("pattern"))


def fit_labellers(patterns: dict[tuple[int, ...], int], rounds: int = 200) -> tuple[dict[tuple[int, ...], float], np.ndarray]:
    """Expectation-maximisation over vote patterns and their counts.

    Each labeller has its own chance of each vote on good and on bad texts.
    Returns the posterior chance that a text with a pattern is good, and the
    table of vote chances: labeller x class x vote.
    """
    votes = np.array(list(patterns), dtype=int) + 1  # 0 no opinion, 1 bad, 2 good
    counts = np.array(list(patterns.values()), dtype=float)
    opinions = 1.0 + (votes == 2).sum(1) - 4.0 * (votes == 1).sum(1)  # at first, one bad vote outweighs the good ones
    good = 1 / (1 + np.exp(-opinions))
    each = np.eye(3)[votes]
    for _ in range(rounds):
        weights = np.stack([counts * (1 - good), counts * good])
        chances = np.einsum("cp,plv->lcv", weights, each) + 1.0
        chances /= chances.sum(2, keepdims=True)
        logs = np.log(weights.sum(1) + 1.0)[:, None] + np.einsum("plv,lcv->cp", each, np.log(chances))
        new = 1 / (1 + np.exp(np.clip(logs[0] - logs[1], -500, 500)))
        if np.abs(new - good).max() < 1e-9:
            break
        good = new
    return dict(zip(patterns, good.tolist(), strict=True)), chances


def style_features(docs: DataFrame, text_column: str) -> DataFrame:
    """Rows packed beside the hashed shapes of their words: case, digits, symbols and repeats."""
    marked = F.regexp_replace(whole_text(text_column), REPEATED_WORD, "= ")
    shapes = marked
    for pattern, sign in ((r"\p{Ll}+", "a"), (r"\p{Lu}+", "A"), (r"\p{Nd}+", "0")):
        shapes = F.regexp_replace(shapes, pattern, sign)
    return hashed(packed(docs, F.split(shapes, r"\s+")), "text", BUCKETS, present_only=False).drop("text")


def text_sample(docs: DataFrame, text: Column, rows: int) -> DataFrame:
    """``text`` of at most ``rows`` documents, those whose rows have the smallest hashes.

    Only hashes are sorted. The texts themselves stay spread over all tasks,
    and copies of one text are as frequent here as among the documents.
    """
    marked = docs.select(text.alias("text"), F.xxhash64(F.struct("*")).alias("mark"))
    last = marked.select("mark").orderBy("mark").limit(rows).agg(F.max("mark")).first()[0]
    return marked.where(F.col("mark") <= F.lit(last)).dropDuplicates(["mark"]).select("text")


def score_quality(docs: DataFrame, text_column: str = "text", sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """The rows with ``quality_score``, the chance from 0 to 1 that a text is good prose.

    1. Heuristic labellers vote on every document; votes are counted by
       pattern, of which there are at most 3 to the number of labellers.
    2. Expectation-maximisation estimates each labeller's accuracy from the
       pattern counts, and with it the posterior label of each pattern.
    3. A hashed linear scorer is fitted on at most ``sample_rows`` documents,
       chosen by a hash of their row, each weighted by its posterior.
    4. The scorer rates the whole text of every document.

    NULL and empty texts get no votes and are rated like any other. An empty
    table gives an empty result. An input column ``quality_score`` is replaced.
    """
    docs = docs.drop("quality_score")
    text = whole_text(text_column)
    counted = with_votes(docs.select(text.alias("text"))).groupBy("pattern").agg(F.count("*").alias("n")).collect()
    if not counted:
        return docs.withColumn("quality_score", F.lit(None).cast("double"))
    posterior, _ = fit_labellers({tuple(row["pattern"]): row["n"] for row in counted})
    chances = F.create_map(*chain.from_iterable((F.lit(",".join(map(str, votes))), F.lit(chance)) for votes, chance in posterior.items()))

    sample = with_votes(text_sample(docs, text, sample_rows))
    known = style_features(sample, "text").select("features", F.element_at(chances, F.array_join("row.pattern", ",")).alias("good")).persist()
    classes = F.explode(F.array(F.struct(F.lit(1.0).alias("label"), F.col("good").alias("weight")), F.struct(F.lit(0.0).alias("label"), (1 - F.col("good")).alias("weight"))))
    model = logistic(known.select("features", classes.alias("c")).select("features", "c.*").where("weight > 0"), "label", penalty=1e-4, weight="weight")
    known.unpersist()
    return with_probability(model, style_features(docs, text_column), "score").select("row.*", F.col("score").alias("quality_score"))
