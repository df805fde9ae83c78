"""Groups spelling variants of words under their most common form."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from walletlake.llm.near_words import near_pairs
from walletlake.llm.tables import settled, whole_text
from walletlake.llm.word_runs import among, cut_runs, lowered

LETTERS = among(b"abcdefghijklmnopqrstuvwxyz\xc3")  # 0xC3 begins each letter from U+00C0 to U+00FF, and nothing else
CHUNK_CHARS = 8_000_000  # text that a task counts at once
SHARD_WORDS = 10_000  # indexed words in a shard, about


def count_words(texts: DataFrame, least_letters: int, least_count: int) -> DataFrame:
    """``word`` and ``n`` of all runs of Latin letters that are long and frequent enough."""

    def counts(texts: list[str]) -> pa.RecordBatch:
        data = lowered(texts)
        inside = LETTERS[np.frombuffer(data, np.uint8)]
        second = np.frombuffer(data, np.uint8)[:-1] == 0xC3
        inside[1:] |= second
        runs, _ = cut_runs(data, inside)
        counted = runs.filter(pc.greater_equal(pc.utf8_length(runs), least_letters)).value_counts()
        return pa.RecordBatch.from_arrays([counted.field("values").cast(pa.string()), counted.field("counts")], ["word", "n"])

    def count_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            for text in batch["text"].to_pylist():
                held.append(text)
                size += len(text)
                if size >= CHUNK_CHARS:
                    yield counts(held)
                    held, size = [], 0
        yield counts(held)

    totals = texts.mapInArrow(count_chunks, "word string, n bigint").groupBy("word").agg(F.sum("n").alias("n"))
    return settled(totals.where(F.col("n") >= least_count))


def half(word: Column, size: Column, first: bool) -> Column:
    """A key for one half of the words of some length, and for a word that may be near them.

    One edit leaves the other half as it is: the first half still begins the
    near word, or the second half still ends it.
    """
    begins = F.floor(size / 2).cast("int")
    part = F.substring(word, F.lit(1), begins) if first else F.substring(word, begins - size, size - begins)
    return F.concat_ws(":", F.lit("first" if first else "last"), size, part)


def find_near(words: DataFrame) -> DataFrame:
    """``word``, ``near`` and ``near_n`` for all words that one inserted, deleted or replaced letter parts.

    ``words`` are distinct. Those that share half of their letters meet in a
    shard, as indexed words and as queries. A half that very many words share
    is cut into blocks on both sides, and each pair of blocks is a shard of
    its own. Each shard searches its own bit-sliced index.
    """
    size = F.length("word")
    indexed = F.array(half(F.col("word"), size, True), half(F.col("word"), size, False))
    asked = F.array(*[half(F.col("word"), size + more, first) for more in (0, 1) for first in (True, False)])
    roles = words.select("word", "n", F.explode(indexed).alias("key"), F.lit(True).alias("indexed"))
    roles = settled(roles.unionByName(words.select("word", "n", F.explode(asked).alias("key"), F.lit(False).alias("indexed"))))
    blocks = roles.groupBy("key").agg(*[F.ceil(F.count_if(F.col("indexed") == side) / SHARD_WORDS).alias(name) for name, side in (("index_blocks", True), ("query_blocks", False))])
    crowded = blocks.where("index_blocks > 1 OR query_blocks > 1")  # at most one key for every SHARD_WORDS rows
    rows = roles.join(F.broadcast(crowded), "key", "left")

    def block(own: str, side: bool) -> Column:
        """The word's own block on its side, and every block of the other side."""
        count = F.greatest(F.coalesce(own, F.lit(1)), F.lit(1))
        return F.when(F.col("indexed") == side, F.array(F.pmod(F.xxhash64("word"), count))).otherwise(F.sequence(F.lit(0).cast("bigint"), count - 1))

    dealt = rows.withColumn("index_block", F.explode(block("index_blocks", True))).withColumn("query_block", F.explode(block("query_blocks", False)))
    shards = max(1, roles.where("indexed").count() // SHARD_WORDS)
    # Uncrowded halves share shards; a block of a crowded one may share its shard too.
    shard = F.pmod(F.xxhash64("key", "index_block", "query_block"), F.lit(shards))

    def search(rows: pa.Table) -> pa.Table:
        counts = dict(zip(rows["word"].to_pylist(), rows["n"].to_pylist(), strict=True))
        sides = [pc.unique(rows.filter(pc.equal(rows["indexed"], side))["word"]).to_pylist() for side in (True, False)]
        pairs = near_pairs(*sides)
        pairs |= {(near, word) for word, near in pairs}
        found = [(word, near, counts[near]) for word, near in pairs]
        return pa.table(dict(zip(("word", "near", "near_n"), zip(*found, strict=True), strict=True)) if found else {"word": [], "near": [], "near_n": []}, FOUND)

    return dealt.select("word", "n", "indexed", shard.alias("shard")).groupBy("shard").applyInArrow(search, "word string, near string, near_n bigint").distinct()


FOUND = pa.schema({"word": pa.string(), "near": pa.string(), "near_n": pa.int64()})


def last_forms(forms: DataFrame) -> DataFrame:
    """``word`` and ``root``, where following each word's ``form`` from one to the next ends.

    Each round doubles the steps taken, so a few rounds do.
    """
    roots = settled(forms.select("word", F.col("form").alias("root")))
    while True:
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = settled(roots.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")))
        if roots.where("moved").isEmpty():
            return roots.select("word", "root")
        roots = roots.select("word", "root")


def spelling_variants(docs: DataFrame, least_letters: int = 6, least_count: int = 5, times: int = 5, text_column: str = "text") -> DataFrame:
    """Each word of a corpus with the form that it is a variant of.

    Words are runs of the letters A-Z, a-z and U+00C0 to U+00FF, with A-Z
    lower-cased, that have ``least_letters`` letters and ``least_count``
    occurrences or more. Two words are near if one inserted, deleted or
    replaced letter parts them. A word's ``form`` is its most frequent near
    word (of several, the first in code-point order), if that one occurs
    ``times`` (over 1) as often as the word itself or more. ``root`` follows forms to the
    last; a word without a form is its own root.

    Returns ``word``, ``form``, ``root``, ``n``, ``n_near`` and ``form_n``.
    NULL and empty texts have no words; other columns are ignored.
    """
    words = count_words(docs.select(whole_text(text_column).alias("text")), least_letters, least_count)
    best = F.min(F.struct((-F.col("near_n")).alias("rank"), F.col("near").alias("form"), F.col("near_n").alias("form_n"))).alias("best")
    near = find_near(words).groupBy("word").agg(F.count("*").alias("n_near"), best)
    joined = words.join(near, "word", "left")
    common = F.col("best.form_n") >= times * F.col("n")
    judged = settled(joined.select("word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(common, F.col("best.form")).alias("form"), F.when(common, F.col("best.form_n")).alias("form_n")))
    rooted = judged.join(last_forms(judged.where("form IS NOT NULL")), "word", "left")
    return rooted.select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
