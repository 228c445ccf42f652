"""Cutting Arrow batches of texts into parts of bounded size, whatever the length of the texts."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def text_slices(texts: pa.Array, at_most: int) -> Iterator[pa.Array]:
    """Consecutive parts of at most `at_most` bytes of text each; a longer text is a part of its own."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
    start = 0
    while start < len(texts):
        before = ends[start - 1] if start else 0
        end = max(start + 1, int(np.searchsorted(ends, before + at_most, side="right")))
        yield texts.slice(start, end - start)
        start = end
