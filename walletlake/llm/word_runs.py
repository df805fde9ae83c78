"""Words of many texts at once, cut out of their bytes without a loop."""

from __future__ import annotations

import numpy as np
import pyarrow as pa


def among(characters: bytes) -> np.ndarray:
    """For each byte value, whether it is one of these characters."""
    return np.isin(np.arange(256), list(characters))


def lowered(texts: list[str]) -> bytes:
    """Texts on lines of their own as UTF-8, with A-Z alone lower-cased."""
    return "\n".join(texts).encode().lower()


def cut_runs(data: bytes, inside: np.ndarray) -> tuple[pa.Array, np.ndarray]:
    """The maximal runs of bytes for which ``inside`` holds, and where each begins.

    ``inside`` must not part the bytes of a character.
    """
    edges = np.flatnonzero(np.diff(inside, prepend=False, append=False)).astype(np.int64)
    runs_and_gaps = pa.LargeStringArray.from_buffers(max(0, len(edges) - 1), pa.py_buffer(edges), pa.py_buffer(data))
    return runs_and_gaps.take(pa.array(np.arange(0, len(runs_and_gaps), 2))), edges[::2]
