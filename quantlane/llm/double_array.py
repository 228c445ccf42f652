"""A trie in two flat arrays, in which many keys are looked up at once, digit by digit."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

ROOT, DEAD = 0, 1
_FREE = -1
#: Bits of a digit. With larger digits most of the room that nodes get stays empty.
_BITS = 6
_DIGITS = 1 << _BITS
#: Children from which a node gets room of its own; nodes with fewer go into the gaps.
_MANY = 8


def _digits(numbers: np.ndarray, levels: int) -> list[np.ndarray]:
    """The digits of whole numbers, highest first."""
    return [(numbers >> _BITS * level & _DIGITS - 1).astype(np.int64) for level in reversed(range(levels))]


class DoubleArrayTrie:
    """A set of sequences of whole numbers, all of the same length.

    A state is a slot. Its child for digit d lies in slot `base[state] + d`, and `check` holds the state
    there, so a slot that belongs to another state gives no match. A pickled trie is compressed, since many slots are
    free and tasks keep what they were sent.
    """

    def __init__(self, keys: np.ndarray):
        """`keys` has one sequence in each row."""
        self.levels = max(1, -(-int(keys.max(initial=1)).bit_length() // _BITS))
        self.base = np.zeros(1024, dtype=np.int32)
        self.check = np.full(1024, _FREE, dtype=np.int32)
        self.check[[ROOT, DEAD]] = -2
        self._end = 2
        self._random = np.random.default_rng(0)
        states = np.zeros(len(keys), dtype=np.int64)
        for column in keys.T:
            for digits in _digits(column, self.levels):
                edges, back = np.unique(states << _BITS | digits, return_inverse=True)
                if len(edges):
                    states = self._place(edges >> _BITS, edges & _DIGITS - 1)[back]

    def __getstate__(self) -> dict:
        packed = {x: pa.compress(getattr(self, x), "lz4", asbytes=True) for x in ("base", "check")}
        return {**self.__dict__, **packed, "slots": len(self.base)}

    def __setstate__(self, state: dict) -> None:
        size = 4 * state.pop("slots")
        for x in ("base", "check"):
            state[x] = np.frombuffer(pa.decompress(state[x], size, "lz4"), dtype=np.int32)
        self.__dict__.update(state)

    def advance(self, states: np.ndarray | int, numbers: np.ndarray) -> np.ndarray:
        """The states after one more number each; DEAD where no key goes on so."""
        # A number with more digits than any key would look like its last digits.
        states = np.where(numbers >> _BITS * self.levels > 0, DEAD, states)
        for digits in _digits(numbers, self.levels):
            slots = self.base[states] + digits
            states = np.where(self.check[slots] == states, slots, DEAD)
        return states

    def _grow(self, size: int) -> None:
        # Every base leaves room for all digits behind it.
        more = size + _DIGITS - len(self.check)
        if more > 0:
            self.base = np.append(self.base, np.zeros(more, dtype=np.int32))
            self.check = np.append(self.check, np.full(more, _FREE, dtype=np.int32))

    def _place(self, parents: np.ndarray, digits: np.ndarray) -> np.ndarray:
        """Find room for the children of every parent; edges come sorted. Returns their slots."""
        starts = np.flatnonzero(np.append(True, parents[1:] != parents[:-1]))
        counts = np.diff(np.append(starts, len(parents)))
        bases = np.zeros(len(starts), dtype=np.int64)
        large = counts >= _MANY
        # Children placed before reach up to a digit's range beyond the end.
        bases[large] = self._end + _DIGITS * np.arange(1, large.sum() + 1)
        self._end += _DIGITS * int(large.sum() + 1)
        # The rest shares the gaps and about as much new room as it has children.
        self._end += int(counts[~large].sum())
        self._grow(self._end)
        owner = np.repeat(np.arange(len(starts)), counts)
        taken = large[owner]
        self._take(bases[owner[taken]] + digits[taken], parents[taken])
        left = ~taken
        while left.any():
            rows, row_starts = np.unique(owner[left], return_index=True)
            tried = self._random.integers(2, self._end, len(rows))
            sizes = np.diff(np.append(row_starts, left.sum()))
            slots = np.repeat(tried, sizes) + digits[left]
            free = np.logical_and.reduceat(self.check[slots] == _FREE, row_starts)
            # Where several parents want a slot, the last one claims it; a parent needs all its slots.
            claims = np.full(len(self.check), _FREE, dtype=np.int32)
            wanted = np.repeat(free, sizes)
            claims[slots[wanted]] = owner[left][wanted]
            won = free & np.logical_and.reduceat(claims[slots] == owner[left], row_starts)
            bases[rows[won]] = tried[won]
            placed = np.repeat(won, sizes)
            self._take(slots[placed], parents[left][placed])
            left[np.flatnonzero(left)[placed]] = False
            if won.mean() < 0.2:
                self._end += self._end // 8 + _DIGITS
                self._grow(self._end)
        self.base[parents[starts]] = bases
        return bases[owner] + digits

    def _take(self, slots: np.ndarray, parents: np.ndarray) -> None:
        self.check[slots] = parents
