"""A bitmap of bounded size that tells which phrases can still be frequent."""

from __future__ import annotations

import zlib
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MOST_BITS = 1 << 28  # 32 MB
BITS_PER_PHRASE = 32
SPREAD = np.uint64(0x9E3779B97F4A7C15)


def word_marks(lang: str, words: pa.Array) -> np.ndarray:
    """A 64-bit hash of each word of a language, the same in every process."""
    return pd.util.hash_array(words.to_numpy(zero_copy_only=False), categorize=False) + np.array([zlib.crc32(lang.encode())], np.uint64) * SPREAD


def pair_marks(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """A hash of each pair of words from the hashes of the two."""
    mixed = (first * SPREAD) ^ (second + (first >> np.uint64(29)))
    return (mixed ^ (mixed >> np.uint64(32))) * SPREAD


@dataclass
class PhraseFilter:
    """Answers "certainly not in the table" or "maybe", within ``MOST_BITS`` whatever the table's size."""

    bits: np.ndarray
    size: int

    def maybe(self, marks: np.ndarray) -> np.ndarray:
        slot = marks >> np.uint64(64 - self.size.bit_length() + 1)
        return (self.bits[slot >> np.uint64(6)] >> (slot & np.uint64(63)) & np.uint64(1)).astype(bool)


def word_mark(lang: str, word: str) -> Column:
    """:func:`word_marks` of two columns, with the same bits as a signed number."""

    @F.pandas_udf("bigint")
    def marked(langs: pd.Series, words: pd.Series) -> pd.Series:
        marks = np.zeros(len(words), np.uint64)
        for name, places in langs.groupby(langs).indices.items():
            marks[places] = word_marks(name, pa.array(words.iloc[places]))
        return pd.Series(marks.view(np.int64))

    return marked(lang, word)


def build_filter(marks: DataFrame) -> PhraseFilter:
    """The filter of all hashes in column ``mark``.

    Spark combines the bits of each 64-bit word of the bitmap; the driver gets the bitmap only.
    """
    size = min(MOST_BITS, max(64, 1 << (BITS_PER_PHRASE * marks.count()).bit_length()))
    slot = marks.select(F.shiftrightunsigned("mark", 64 - size.bit_length() + 1).alias("slot"))
    words = slot.groupBy(F.shiftright("slot", 6).alias("word")).agg(F.bit_or(F.expr("shiftleft(1L, cast(slot & 63 as int))")).alias("bits")).toPandas()
    bits = np.zeros(size // 64, np.uint64)
    bits[words["word"].to_numpy(np.int64)] = words["bits"].to_numpy(np.int64).view(np.uint64)
    return PhraseFilter(bits, size)
