"""Near duplicates by SimHash fingerprints and a Gray-order index."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from walletlake.llm.components import connected
from walletlake.llm.tables import settled, whole_text

SEED = 42
CHUNK = 1 << 16  # shingles whose bits are counted at once
FANOUT = 8  # children of an index node
CROWDED = 256  # fingerprints under one top pattern before it is dealt over tasks
SLAB = 1 << 17  # node pairs compared at once
ALL = np.uint64(0xFFFFFFFFFFFFFFFF)


def fingerprint(text: str | None, width: int) -> int:
    """The majority bits of the hashes of a text's word shingles, as a signed 64-bit number."""
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    shingles = map(b" ".join, zip(*[words[skip:] for skip in range(width)], strict=False)) if len(words) >= width else [b" ".join(words)]
    count = max(1, len(words) - width + 1)
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), np.uint64, count)
    ones = np.zeros(64, np.int64)
    for start in range(0, count, CHUNK):
        part = hashes[start : start + CHUNK]
        ones += np.unpackbits(part.view(np.uint8), bitorder="little").reshape(-1, 64).sum(axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > count, bitorder="little").view(np.int64)[0])


def fingerprint_column(text: str | Column, width: int = 4) -> Column:
    """The SimHash of each whole text as a bigint.

    A-Z are lower-cased and words end at ASCII white space. Shingles are
    ``width`` words, repeats included; a shorter text is one shingle, and a
    NULL or empty one has fingerprint 0.
    """

    @F.pandas_udf("bigint")
    def prints(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(text, width) for text in texts], dtype="int64")

    return prints(text)


def gray_rank(prints: np.ndarray) -> np.ndarray:
    """Places in the order in which neighbours differ by one bit."""
    ranks = prints.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        ranks ^= ranks >> np.uint64(shift)
    return ranks


def join_groups(group: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Groups (each named by its smallest member) after linking the pairs ``a``, ``b``."""
    while True:
        left, right = group[a], group[b]
        apart = left != right
        if not apart.any():
            return group
        a, b, left, right = a[apart], b[apart], left[apart], right[apart]
        np.minimum.at(group, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(group, shorter := group[group]):
            group = shorter


def linked_groups(cells: np.ndarray, prints: np.ndarray, most_bits: int) -> np.ndarray:
    """For each fingerprint, the place of the first one it is linked to within its cell, in steps of ``most_bits`` bits.

    Rows come sorted by cell. Within a cell, fingerprints are put in Gray order,
    and every ``FANOUT`` neighbours hang under a node that holds the bits they
    share. Pairs of nodes are followed from the top; the differences in the
    bits that both sides share add up, and a pair beyond ``most_bits`` is
    dropped with everything below it.
    """
    order = np.lexsort((gray_rank(prints), cells))
    cells, leaves = cells[order], prints[order]
    levels = [(np.full(len(leaves), ALL), leaves, np.arange(len(leaves)), np.arange(len(leaves)) + 1)]
    owner = cells
    while len(owner) > 1 and (owner[1:] == owner[:-1]).any():
        first = np.flatnonzero(np.concatenate([[True], owner[1:] != owner[:-1]]))
        inside = np.arange(len(owner)) - np.repeat(first, np.diff(np.append(first, len(owner))))
        starts = np.flatnonzero(inside % FANOUT == 0)
        shared, bits = levels[-1][0], levels[-1][1]
        both, any_ = np.bitwise_and.reduceat(bits, starts), np.bitwise_or.reduceat(bits, starts)
        same = np.bitwise_and.reduceat(shared, starts) & ~(both ^ any_)
        levels.append((same, both & same, starts, np.append(starts[1:], len(owner))))
        owner = owner[starts]
    group = np.arange(len(leaves))
    roots = np.arange(len(levels[-1][0]))
    waiting = [(len(levels) - 1, roots, roots, np.zeros(len(roots), np.int64), np.zeros(len(roots), np.uint64))]
    while waiting:
        level, a, b, apart, compared = waiting.pop()
        if len(a) > SLAB:
            waiting += [(level, a[i : i + SLAB], b[i : i + SLAB], apart[i : i + SLAB], compared[i : i + SLAB]) for i in range(0, len(a), SLAB)]
            continue
        shared, bits, starts, ends = levels[level]
        common = shared[a] & shared[b]
        apart = apart + np.bitwise_count((bits[a] ^ bits[b]) & common & ~compared)
        near = apart <= most_bits
        a, b, apart, common = a[near], b[near], apart[near], common[near]
        if level == 0:
            group = join_groups(group, a, b)
            continue
        wide, high = ends[a] - starts[a], ends[b] - starts[b]
        pairs = wide * high
        parent = np.repeat(np.arange(len(a)), pairs)
        inner = np.arange(pairs.sum()) - np.repeat(np.cumsum(pairs) - pairs, pairs)
        left, right = starts[a][parent] + inner // high[parent], starts[b][parent] + inner % high[parent]
        once = left <= right
        waiting.append((level - 1, left[once], right[once], apart[parent[once]], common[parent[once]]))
    result = np.empty(len(order), np.int64)
    result[order] = order[group]
    return result


def link_cells(most_bits: int):
    """A task's links: whole cells are taken from the sorted stream, and each group becomes a star."""

    def links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pd.DataFrame] = []

        def flush(rows: pd.DataFrame) -> pa.RecordBatch:
            prints = rows["print"].to_numpy()
            cells = rows.groupby(["cell", "low", "high"], sort=False).ngroup().to_numpy()
            first = linked_groups(cells, prints.view(np.uint64), most_bits)
            tied = first != np.arange(len(first))
            return pa.RecordBatch.from_arrays([pa.array(prints[tied]), pa.array(prints[first[tied]])], ["a", "b"])

        for batch in batches:
            held.append(batch.to_pandas())
            last = held[-1].iloc[-1] if len(held[-1]) else None
            if last is None or sum(map(len, held)) < SLAB // 2:
                continue
            rows = pd.concat(held, ignore_index=True)
            open_cell = ((rows["cell"] == last["cell"]) & (rows["low"] == last["low"]) & (rows["high"] == last["high"])).to_numpy()
            if not open_cell.all():
                yield flush(rows[~open_cell].reset_index(drop=True))
            held = [rows[open_cell]]
        if held:
            yield flush(pd.concat(held, ignore_index=True))

    return links


def near_links(prints: DataFrame, most_bits: int = 4) -> DataFrame:
    """Links ``a``, ``b`` that connect all fingerprints within ``most_bits`` bits of each other.

    ``prints`` has one distinct ``print`` per row. Its 64 bits are cut into
    ``most_bits`` + 2 blocks. Two fingerprints within the limit agree on two
    blocks at least, so each pair of blocks, with its bits, is a top node of
    the index. A top node with one fingerprint is done. One with more than
    about ``CROWDED`` is cut into slices, and each pair of slices is compared
    in a task of its own, so no pair is lost and no task holds a whole crowd.
    """
    blocks = most_bits + 2
    edges = [64 * n // blocks for n in range(blocks + 1)]
    masks = [((1 << (high - low)) - 1) << low for low, high in zip(edges, edges[1:], strict=False)]
    signed = [mask - (1 << 64) if mask >> 63 else mask for mask in masks]
    tops = F.array(*[F.xxhash64(F.lit(i * blocks + j), F.col("print").bitwiseAND(F.lit(signed[i] | signed[j]))) for i, j in combinations(range(blocks), 2)])
    dealt = prints.select("print", F.explode(tops).alias("cell"))
    crowds = dealt.groupBy("cell").agg(F.count("*").alias("size")).where("size > 1").select("cell", F.ceil(F.col("size") / CROWDED).alias("slices"))
    own = F.pmod(F.xxhash64("print"), F.col("slices"))
    pairs = F.transform(F.sequence(F.lit(0).cast("bigint"), F.col("slices") - 1), lambda other: F.struct(F.least(own, other).alias("low"), F.greatest(own, other).alias("high")))
    cells = dealt.join(crowds, "cell").select("print", "cell", F.explode(pairs).alias("pair")).select("cell", "pair.low", "pair.high", "print")
    sorted_cells = cells.repartition("cell", "low", "high").sortWithinPartitions("cell", "low", "high")
    return sorted_cells.mapInArrow(link_cells(most_bits), "a bigint, b bigint").distinct()


def near_duplicates(docs: DataFrame, width: int = 4, most_bits: int = 4, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Id, ``print`` and ``component_id`` of every document.

    Fingerprints that differ in at most ``most_bits`` bits are linked, and so
    are the documents that have them. ``component_id`` is the smallest id that
    can be reached over links. Equal fingerprints are searched once. NULL ids
    have a row but never name a component, unless it has no other id. Other
    columns are ignored.
    """
    found = settled(docs.select(F.col(id_column).alias("id"), fingerprint_column(whole_text(text_column), width).alias("print")))
    prints = settled(found.groupBy("print").agg(F.min("id").alias("first")))
    roots = connected(near_links(prints.select("print"), most_bits))
    rooted = prints.join(roots.withColumnRenamed("node", "print"), "print", "left").withColumn("root", F.coalesce("root", "print"))
    names = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    salted = names.withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(15)))).hint("merge")
    by_print = rooted.withColumn("salt", F.pmod(F.hash("print"), F.lit(16))).join(salted, ["root", "salt"]).select("print", "component_id")
    copies = by_print.withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(15)))).hint("merge")
    return found.withColumn("salt", F.pmod(F.hash("id"), F.lit(16))).join(copies, ["print", "salt"]).select(F.col("id").alias(id_column), "print", "component_id")
