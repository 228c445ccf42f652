"""Token ids of texts that are cut into pieces, each distinct piece encoded once per worker."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from quantlane.llm.text_slices import text_slices

#: Ids put together at once, to bound the index arrays of one step.
IDS_AT_ONCE = 500_000
#: Characters (bytes) of text that are cut into pieces at once.
TEXT_AT_ONCE = 12_000_000


class RememberedPieces:
    """Remembers the ids of every piece seen, in flat arrays.

    `encode_new` gets distinct strings and returns all their ids in one array and the count for
    each. Past `limit` pieces the memory starts afresh; results do not depend on it.
    """

    def __init__(self, encode_new: Callable[[list[str]], tuple[np.ndarray, np.ndarray]], limit: int):
        self._encode_new = encode_new
        self._limit = limit
        self._clear()

    def _clear(self) -> None:
        self._known = pa.array([], type=pa.string())
        self._ids = np.empty(0, dtype=np.uint32)
        self._counts = np.empty(0, dtype=np.int64)

    def ids_of(self, texts: pa.Array, cut: Callable[[pa.Array], pa.ListArray]
               ) -> tuple[np.ndarray, np.ndarray]:
        """All ids of texts that `cut` turns into pieces, a bounded part of them at a time."""
        parts = [(np.empty(0, dtype=np.uint32), np.empty(0, dtype=np.int64)),
                 *(self.ids(cut(x)) for x in text_slices(texts, TEXT_AT_ONCE))]
        return np.concatenate([x for x, _ in parts]), np.concatenate([x for _, x in parts])

    def ids(self, texts: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
        """All ids of all texts (lists of pieces) in one array, and the count for each text."""
        if len(self._known) > self._limit:
            self._clear()
        pieces = texts.flatten().dictionary_encode()
        distinct = pieces.dictionary
        unseen = distinct.filter(pc.is_null(pc.index_in(distinct, value_set=self._known)))
        if len(unseen):
            ids, counts = self._encode_new(unseen.to_pylist())
            self._known = pa.concat_arrays([self._known, unseen])
            self._ids = np.append(self._ids, ids.astype(np.uint32))
            self._counts = np.append(self._counts, counts)
        slots = pc.index_in(distinct, value_set=self._known).to_numpy(zero_copy_only=False)
        slots = slots[pieces.indices.to_numpy(zero_copy_only=False)]
        starts = np.cumsum(self._counts) - self._counts
        sizes = self._counts[slots]
        ends = np.append(0, np.cumsum(sizes))
        out = np.empty(ends[-1], dtype=np.uint32)
        i = 0
        while i < len(slots):
            j = max(i + 1, int(np.searchsorted(ends, ends[i] + IDS_AT_ONCE, side="right")) - 1)
            shift = np.repeat(starts[slots[i:j]] - ends[i:j], sizes[i:j])
            out[ends[i]:ends[j]] = self._ids[np.arange(ends[i], ends[j]) + shift]
            i = j
        cuts = ends[np.append(0, np.cumsum(pc.list_value_length(texts).to_numpy(zero_copy_only=False)))]
        return out, np.diff(cuts)
