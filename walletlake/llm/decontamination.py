"""Passages of benchmark items found in training texts."""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import islice, repeat

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from walletlake.llm.fm_index import FmIndex
from walletlake.llm.tables import settled, whole_text

# Words are runs of digits, ASCII letters (in lower case) and all non-ASCII characters.
WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256))
WORD = re.compile("[0-9A-Za-z\x80-\U0010ffff]+")
SHARD_WORDS = 2_000_000  # words of training text under one index
BLOCK_WORDS = 200_000  # words of benchmark text in one block
BLOCKS = 8  # blocks searched in one pass over the training texts
FOUND = "n_words bigint, words array<struct<start:int,end:int>>, spans array<struct<start:int,end:int>>, items array<string>"


def words_of(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "replace").translate(WORD_BYTES).split()


class Phrases:
    """The distinct windows of a block of benchmark items, as word numbers."""

    def __init__(self, items: list[tuple[str | None, str | None]], window: int):
        self.number: dict[bytes, int] = {}
        owners: dict[tuple[int, ...], set[str]] = {}
        for item, text in items:
            words = [self.number.setdefault(word, len(self.number) + 1) for word in words_of(text)]
            for start in range(max(1, len(words) - window + 1) if words else 0):
                owners.setdefault(tuple(words[start : start + window]), set()).update([] if item is None else [item])
        self.owners = list(owners.values())
        self.lengths = np.array([len(phrase) for phrase in owners], dtype=np.int64)
        self.matrix = np.zeros((len(owners), window), np.int64)
        for row, phrase in enumerate(owners):
            self.matrix[row, : len(phrase)] = phrase

    def find(self, texts: list[list[bytes]]) -> dict[int, tuple[list[tuple[int, int]], set[str]]]:
        """Merged word ranges and items for each text of one shard that holds a phrase."""
        if not self.owners:
            return {}
        sizes = np.array([len(words) + 1 for words in texts])
        ends = np.cumsum(sizes)
        numbers = np.zeros(ends[-1], np.int64)  # a 0 after each text, and for words of no phrase
        for words, end in zip(texts, ends, strict=True):
            numbers[end - 1 - len(words) : end - 1] = np.fromiter(map(self.number.get, words, repeat(0)), np.int64, len(words))
        # A phrase can only lie in a run of benchmark words that is long enough; only those runs are indexed.
        edges = np.flatnonzero(np.diff(np.concatenate([[0], (numbers > 0).astype(np.int8)])))
        starts, stops = edges[::2], edges[1::2]
        long = stops - starts >= self.lengths.min()
        if not long.any():
            return {}
        inside = np.zeros(len(numbers) + 1, np.int32)
        inside[starts[long]] += 1
        np.subtract.at(inside, stops[long] + 1, 1)  # with the 0 that ends the run
        kept = np.flatnonzero(np.cumsum(inside[:-1]) > 0)

        index = FmIndex(numbers[kept], len(self.number))
        low, high = index.search(self.matrix, self.lengths)
        times = high - low
        phrase = np.repeat(np.arange(len(times)), times)
        rows = np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times) + np.repeat(low, times)
        place = kept[index.locate(rows)]
        order = np.argsort(place, kind="stable")
        found: dict[int, tuple[list[tuple[int, int]], set[str]]] = {}
        text_of = np.searchsorted(ends, place, side="right")
        for at in order.tolist():
            text = int(text_of[at])
            spans, items = found.setdefault(text, ([], set()))
            start = int(place[at] - ends[text] + sizes[text])
            end = start + int(self.lengths[phrase[at]])
            if spans and start <= spans[-1][1]:
                spans[-1] = (spans[-1][0], max(end, spans[-1][1]))
            else:
                spans.append((start, end))
            items |= self.owners[phrase[at]]
        return found


def in_shards(texts: list[str | None], most_words: int) -> Iterator[tuple[list[str | None], list[list[bytes]]]]:
    """Consecutive texts with their words, cut where a shard is full; a text is never cut."""
    some, words, total = [], [], 0
    for text in texts:
        some.append(text)
        words.append(words_of(text))
        total += len(words[-1])
        if total >= most_words:
            yield some, words
            some, words, total = [], [], 0
    if some:
        yield some, words


def search_column(text: Column, phrases: Phrases) -> Column:
    @F.pandas_udf(FOUND)
    def search(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for texts, words in in_shards(batch.tolist(), SHARD_WORDS):
                found = phrases.find(words)
                for place, text in enumerate(texts):
                    ranges, items = found.get(place, ([], ()))
                    at = [match.span() for match in WORD.finditer(text)] if ranges else []
                    named = [{"start": s, "end": e} for s, e in ranges]
                    cut = [{"start": at[s][0], "end": at[e - 1][1]} for s, e in ranges]
                    rows.append((len(words[place]), named, cut, sorted(items)))
            yield pd.DataFrame(rows, columns=["n_words", "words", "spans", "items"])

    return search(text)


def merged(spans: Column) -> Column:
    """Overlapping or touching spans as one, in order."""
    kind = "array<struct<start:int,end:int>>"

    def step(done: Column, span: Column) -> Column:
        last = F.try_element_at(done, F.lit(-1))
        longer = F.struct(last["start"].alias("start"), F.greatest(last["end"], span["end"]).alias("end"))
        joined = F.concat(F.slice(done, 1, F.size(done) - 1), F.array(longer)).cast(kind)
        return F.when((F.size(done) > 0) & (span["start"] <= last["end"]), joined).otherwise(F.concat(done, F.array(span)).cast(kind))

    return F.aggregate(F.array_sort(spans), F.array().cast(kind), step)


def phrase_blocks(benchmark: DataFrame, window: int) -> Iterator[Phrases]:
    """The benchmark in blocks of about ``BLOCK_WORDS`` words, read as they are asked for; at least one."""
    items, size, blocks = [], 0, 0
    for item in benchmark.select(F.col("item_id").cast("string"), "text").toLocalIterator():
        items.append((item[0], item[1]))
        size += len(words_of(item[1]))
        if size >= BLOCK_WORDS:
            yield Phrases(items, window)
            items, size, blocks = [], 0, blocks + 1
    if items or not blocks:
        yield Phrases(items, window)


def search_blocks(rows: DataFrame, blocks: list[Phrases]) -> DataFrame:
    """``row``, ``text`` and ``found``: what these blocks find and, if there was one, the pass before."""
    names = [f"found{number}" for number in range(len(blocks))]
    earlier = [name for name in rows.columns if name == "found"]
    searched = rows.select("*", *[search_column(F.col("text"), phrases).alias(name) for name, phrases in zip(names, blocks, strict=True)])
    names = earlier + names
    if len(names) == 1:
        return searched.select("row", "text", F.col(names[0]).alias("found"))

    def joined(field: str) -> Column:
        return F.concat(*[F.col(f"{name}.{field}") for name in names])

    items = F.array_sort(F.array_distinct(joined("items")))
    found = F.struct(F.col(f"{names[0]}.n_words").alias("n_words"), merged(joined("words")).alias("words"), merged(joined("spans")).alias("spans"), items.alias("items"))
    return searched.select("row", "text", found.alias("found"))


def find_benchmark_passages(docs: DataFrame, benchmark: DataFrame, window: int = 10, text_column: str = "text") -> DataFrame:
    """The rows with ``n_words``, ``n_hit``, ``removal_spans`` and ``item_ids``.

    A benchmark item's windows are its runs of ``window`` words, or all its
    words if it has fewer. Each task indexes its training texts shard by shard
    and searches all windows at once. A word inside any occurrence is hit;
    overlapping occurrences merge into removal spans (start, end in
    characters, end exclusive). ``item_ids`` are the items with an occurring
    window, sorted as text.

    The benchmark is the query set. It is read in blocks of about
    ``BLOCK_WORDS`` words, and each pass over the texts searches ``BLOCKS`` of
    them; what it finds is stored before the next pass. So no machine holds
    more than one pass of a large benchmark. Nothing is shuffled. NULL and empty texts have no
    words on either side; an item without an id hits words but is not listed.
    Other columns pass through; input columns with the new names are replaced.
    """
    docs = docs.drop("n_words", "n_hit", "removal_spans", "item_ids")
    rows = docs.select(F.struct(*[F.col(f"`{name}`") for name in docs.columns]).alias("row"), whole_text(text_column).alias("text"))
    blocks = phrase_blocks(benchmark, window)
    rows = search_blocks(rows, list(islice(blocks, BLOCKS)))
    while more := list(islice(blocks, BLOCKS)):
        rows = search_blocks(settled(rows), more)
    return rows.select(
        "row.*",
        F.col("found.n_words").alias("n_words"),
        F.aggregate("found.words", F.lit(0).cast("bigint"), lambda total, s: total + s["end"] - s["start"]).alias("n_hit"),
        F.col("found.spans").alias("removal_spans"),
        F.col("found.items").alias("item_ids"),
    )
