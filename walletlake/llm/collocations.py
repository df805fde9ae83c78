"""Phrases whose words occur together more often than chance would have it."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from walletlake.llm.phrase_filter import PhraseFilter, build_filter, pair_marks, word_mark, word_marks
from walletlake.llm.tables import settled, whole_text
from walletlake.llm.word_runs import among, cut_runs, lowered

BREAKS = b".,;:!?\n\v\f\r"  # no phrase runs over one of these
GAPS = BREAKS + b" \t"
CHUNK_CHARS = 4_000_000  # text that a task counts at once
COUNTS = pa.schema({"lang": pa.string(), "phrase": pa.string(), "n": pa.int64()})


def chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, list[str]]]:
    """Whole texts of one language each, about ``CHUNK_CHARS`` at a time."""
    held, size = defaultdict(list), 0
    for batch in batches:
        for lang, text in zip(batch["lang"].to_pylist(), batch["text"].to_pylist(), strict=True):
            held[lang].append(text)
            size += len(text)
            if size >= CHUNK_CHARS:
                yield from held.items()
                held, size = defaultdict(list), 0
    yield from held.items()


class Chunk:
    """The words of some texts of one language as numbers, in order."""

    def __init__(self, lang: str, texts: list[str]):
        data = lowered(texts)
        found = np.frombuffer(data, np.uint8)
        runs, begins = cut_runs(data, ~among(GAPS)[found])  # all separators are ASCII, so they never part a character
        words = runs.dictionary_encode()
        piece = np.cumsum(among(BREAKS)[found])[begins]
        self.lang = lang
        self.words = words.dictionary
        self.codes = words.indices.to_numpy().astype(np.int64)
        self.goes_on = piece[:-1] == piece[1:]  # whether the next word is in the same piece

    def table(self, phrases: pa.Array, n: np.ndarray) -> pa.RecordBatch:
        lang = pa.array([self.lang]).take(pa.array(np.zeros(len(n), np.int64)))
        return pa.RecordBatch.from_arrays([lang, phrases.cast(pa.string()), pa.array(n)], schema=COUNTS)

    def word_counts(self) -> Iterator[pa.RecordBatch]:
        """Each word's count, and under the empty phrase that of all words."""
        yield self.table(self.words, np.bincount(self.codes, minlength=len(self.words)))
        yield self.table(pa.array([""]), np.array([len(self.codes)]))

    def linked(self, words: PhraseFilter) -> tuple[np.ndarray, np.ndarray]:
        """Places where a pair of words begins that both may be frequent, and the hashes of these pairs."""
        marks = word_marks(self.lang, self.words)
        usable = words.maybe(marks)[self.codes]
        places = np.flatnonzero(self.goes_on & usable[:-1] & usable[1:])
        return places, pair_marks(marks[self.codes[places]], marks[self.codes[places + 1]])

    def pair_counts(self, words: PhraseFilter) -> Iterator[pa.RecordBatch]:
        """Counts of pairs of words, by their hash."""
        marks, n = np.unique(self.linked(words)[1], return_counts=True)
        yield pa.RecordBatch.from_arrays([pa.array(marks.view(np.int64)), pa.array(n)], ["mark", "n"])

    def phrase_counts(self, most_words: int, words: PhraseFilter, pairs: PhraseFilter) -> Iterator[pa.RecordBatch]:
        """Counts of all phrases whose pairs of neighbours may all be frequent."""
        places, marks = self.linked(words)
        places = places[pairs.maybe(marks)]
        linked = np.zeros(len(self.codes) + 1, bool)
        linked[places] = True
        # A phrase is its number among those that are a word shorter, and its last word.
        shorter = self.codes[places]
        for length in range(2, most_words + 1):
            keys = shorter * len(self.words) + self.codes[places + length - 1]
            _, first, number, n = np.unique(keys, return_index=True, return_inverse=True, return_counts=True)
            spelled = [self.words.take(pa.array(self.codes[places[first] + word])) for word in range(length)]
            yield self.table(pc.binary_join_element_wise(*spelled, pa.scalar(" ", pa.large_string())), n)
            onward = linked[places + length - 1]
            places, shorter = places[onward], number[onward]


def counted(texts: DataFrame, least_count: int, keys: str, counts: Callable[[Chunk], Iterator[pa.RecordBatch]]) -> DataFrame:
    """What ``counts`` finds in all texts, summed by its keys; those that occur ``least_count`` times or more."""

    def count_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, held in chunks(batches):
            yield from counts(Chunk(lang, held))

    found = texts.mapInArrow(count_chunks, f"{keys}, n bigint")
    return settled(found.groupBy(*found.columns[:-1]).agg(F.sum("n").alias("n")).where(F.col("n") >= least_count))


def with_shorter_counts(counts: DataFrame, key: Column, most_words: int, name: str) -> DataFrame:
    """Adds ``name``: the counts of the first 1, 2, ... elements of each key.

    ``key`` is the language and the words, from the left or from the right. In
    the order of these keys a phrase follows its own beginnings, with nothing
    but their other extensions in between. So one pass that remembers the last
    count of each length answers every phrase. The order is cut into ranges;
    each range also gets the beginnings of its first phrase, at most
    ``most_words`` rows, from the ranges before it.
    """
    ranged = counts.withColumn("key", key).repartitionByRange("key").sortWithinPartitions("key")
    ordered = settled(ranged).withColumn("range", F.spark_partition_id())
    first = ordered.groupBy("range").agg(F.min("key").alias("first")).where(F.size("first") > 2)
    missing = first.select("range", F.explode(F.transform(F.sequence(F.lit(2), F.size("first") - 1), lambda n: F.slice("first", 1, n))).alias("key"))
    carried = ordered.select("key", "n").join(F.broadcast(missing), "key").withColumn("carried", F.lit(True))
    stream = ordered.withColumn("carried", F.lit(False)).unionByName(carried, allowMissingColumns=True)
    so_far = Window.partitionBy("range").orderBy("key").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    latest = [F.last(F.when(F.size("key") == words + 1, F.col("n")), ignorenulls=True).over(so_far) for words in range(1, most_words)]
    return stream.withColumn(name, F.array(*latest)).where(~F.col("carried")).drop("key", "range", "carried")


def exact(column: str | Column) -> Column:
    """A count as a decimal, so that products may pass 64 bits."""
    return (F.col(column) if isinstance(column, str) else column).cast("decimal(19,0)")


def find_collocations(docs: DataFrame, least_count: int = 100, most_words: int = 5, top: int = 2000, lang_column: str = "lang", text_column: str = "text") -> DataFrame:
    """The ``top`` phrases of each language by how much oftener than chance they occur.

    A phrase is 2 to ``most_words`` words between punctuation or line ends,
    with A-Z lower-cased, that occurs ``least_count`` times or more. It is cut
    in two at every place; ``score`` is 1000 times its count times all words,
    over the product of the counts of both parts, for the cut where that is
    lowest (the first such cut on a tie). A phrase that never occurs outside
    one longer phrase of the table is left out.

    Counting reads the texts three times: for words, for hashes of pairs of
    frequent words, and for phrases whose pairs are all frequent. Bitmaps of
    bounded size rule out the rest before anything is exchanged; they and equal
    hashes let some rare phrases through, which the exact counts then drop. The frequent
    phrases are put in order from the left and from the right, one pass over
    each order gives the counts of their parts, and a merge join brings both
    together.

    Returns ``lang``, ``rank``, ``phrase``, ``n_phrase``, ``n_first``,
    ``n_rest``, ``n_words`` and ``score``. A NULL language is ``und``, NULL and
    empty texts have no words, and other columns are ignored. Ties are ranked
    by count, then by the phrase's bytes.
    """
    texts = docs.select(F.coalesce(F.col(lang_column), F.lit("und")).alias("lang"), whole_text(text_column).alias("text"))
    words = counted(texts, least_count, "lang string, phrase string", Chunk.word_counts)
    frequent = build_filter(words.select(word_mark("lang", "phrase").alias("mark")))
    pairs = build_filter(counted(texts, least_count, "mark bigint", lambda chunk: chunk.pair_counts(frequent)))
    phrases = counted(texts, least_count, "lang string, phrase string", lambda chunk: chunk.phrase_counts(most_words, frequent, pairs))
    counts = words.where("phrase <> ''").unionByName(phrases)
    n_words = words.where("phrase = ''").select("lang", F.col("n").alias("n_words"))

    in_order = F.split("phrase", " ")
    from_left = with_shorter_counts(counts, F.concat(F.array("lang"), in_order), most_words, "starts")
    from_right = with_shorter_counts(counts, F.concat(F.array("lang"), F.reverse(in_order)), most_words, "ends")
    length = F.size(in_order)
    # A beginning or ending that is as frequent as the phrase never stands without it.
    first_words = F.array_join(F.slice(in_order, 1, length - 1), " ")
    last_words = F.array_join(F.slice(in_order, 2, length - 1), " ")
    within_left = from_left.where((length > 2) & (F.get("starts", length - 2) == F.col("n"))).select("lang", first_words.alias("phrase"))
    within_right = from_right.where((length > 2) & (F.get("ends", length - 2) == F.col("n"))).select("lang", last_words.alias("phrase"))
    within = within_left.unionByName(within_right).distinct()

    def cut(after: Column) -> Column:
        first, rest = F.get("starts", after - 1), F.get("ends", length - after - 1)
        chance = exact(first) * exact(rest)
        score = F.call_function("div", exact("n") * 1000 * exact("n_words"), chance)
        return F.struct(score.alias("score"), after.alias("after"), first.alias("n_first"), rest.alias("n_rest"))

    whole = from_left.join(from_right.select("lang", "phrase", "ends").hint("merge"), ["lang", "phrase"]).where(length > 1)
    whole = whole.join(within.hint("merge"), ["lang", "phrase"], "left_anti").join(n_words, "lang")
    scored = whole.withColumn("cut", F.array_min(F.transform(F.sequence(F.lit(1), length - 1), cut)))
    best_first = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("n"), "phrase")
    ranked = scored.withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= top)
    return ranked.select("lang", F.col("rank").cast("bigint").alias("rank"), "phrase", F.col("n").alias("n_phrase"), "cut.n_first", "cut.n_rest", "n_words", "cut.score")
