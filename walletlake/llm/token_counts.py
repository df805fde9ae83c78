"""Token counts of whole texts under a published byte-level BPE vocabulary."""

from __future__ import annotations

import os
import re
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

# A space with no white space on either side always begins a new pre-token, so
# a text can be cut there without changing its tokens.
CUT = re.compile(r"(?<=\S) (?=\S)")
ENTRY_BYTES = 70  # a remembered pre-token without its characters


@lru_cache(maxsize=1)
def load_tokenizer(path: str):
    """The tokenizer of a vocabulary file, loaded once per Python worker."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs one task per core
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def pre_tokens(text: str) -> Counter:
    """How often each pre-token occurs in a text; all but the first keep their leading space."""
    first, *rest = CUT.split(text)
    counts = Counter(rest)
    counts = Counter({f" {piece}": n for piece, n in counts.items()})
    counts[first] += 1
    return counts


def token_count(text: str | Column, vocabulary: str, remembered: int = 32_000_000) -> Column:
    """The number of tokens of each whole text, as the tokenizer library counts them.

    Each task counts the pieces of a distinct pre-token once, joins those
    counts to the pre-token frequencies of every document and sums them. No
    token ids are kept. A task remembers pre-tokens between texts
    until they take about ``remembered`` bytes; a forgotten one is counted again. NULL and empty texts
    have 0 tokens. Special strings inside a text are special tokens, the
    library's default. ``vocabulary`` is the path of a tokenizer JSON file
    without a normaliser or template, present on every machine.
    """

    @F.pandas_udf("bigint")
    def count(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        tokenizer = load_tokenizer(vocabulary)
        pieces: dict[str, int] = {}
        held = 0
        for texts in batches:
            totals = []
            for value in texts:
                frequency = pre_tokens(value or "")
                new = [token for token in frequency if token not in pieces]
                if new:
                    encoded = tokenizer.encode_batch_fast(new, add_special_tokens=False)
                    pieces.update(zip(new, map(len, encoded), strict=True))
                    held += sum(map(len, new)) + ENTRY_BYTES * len(new)
                totals.append(sum(n * pieces[token] for token, n in frequency.items()))
                if held > remembered:
                    pieces.clear()
                    held = 0
            yield pd.Series(totals, dtype="int64")

    return count(text)
