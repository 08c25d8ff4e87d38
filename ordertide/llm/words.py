"""Whole Arrow arrays of texts cut into words, without a Python object per word."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def bounded_slices(texts: pa.Array, max_bytes: int = 8 << 20) -> Iterator[slice]:
    """Consecutive row ranges of at most ``max_bytes`` of text each (or one longer text)."""
    start, held = 0, 0
    for i, size in enumerate(pc.fill_null(pc.binary_length(texts), 0).to_pylist()):
        if held and held + size > max_bytes:
            yield slice(start, i)
            start, held = i, 0
        held += size
    if len(texts):
        yield slice(start, len(texts))


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """All words of the texts in order, and how many each text has; a null text has none.

    Words are what space, tab, line feed, vertical tab, form feed and carriage return separate.
    """
    parts = pc.ascii_split_whitespace(pc.fill_null(texts, ""))
    words, ends = parts.flatten(), np.diff(parts.offsets.to_numpy()).cumsum()
    real = pc.greater(pc.binary_length(words), 0)
    before = np.concatenate([[0], np.cumsum(real.to_numpy(zero_copy_only=False), dtype=np.int64)])
    return words.filter(real), np.diff(before[ends], prepend=0)


def owners(counts: np.ndarray) -> np.ndarray:
    """For runs of the given lengths laid end to end, the number of the run each place belongs to."""
    return np.repeat(np.arange(len(counts)), counts)


def spread(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The places ``starts[i], starts[i] + 1, ...`` (``counts[i]`` of them) for every i, laid end to end."""
    before = np.cumsum(counts) - counts
    return np.repeat(starts - before, counts) + np.arange(int(counts.sum()))
