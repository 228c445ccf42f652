"""Byte-level BPE encoding and decoding over whole Arrow batches.

The words of a batch that were not seen before are laid out as one array of symbols. An index maps
every mergeable pair, by its rank, to all its positions in that array. Ranks are applied in
ascending order; each step merges all positions of one pair at once and files the pairs that the
merge creates under their own ranks. Work therefore grows with the distinct words, not with the
text. Ids equal those of the tokenizers library for the same file.
"""

from __future__ import annotations

import heapq
import json
import re
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F

from quantlane.llm.remembered import RememberedPieces

_WORDS = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
#: White space next to white space, or any other than spaces and line ends (RE2 syntax).
_UNEVEN = (r"[ \n][ \n]|[\t\x0b-\r\x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}"
           r"\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]")
_BEFORE_SPACE = re.compile(r"(?<=\S)(?= \S)")
REMEMBERED_CHUNKS = 800_000


def _byte_symbols() -> list[str]:
    """The character that stands for each byte in a byte-level vocabulary.

    Printable Latin-1 characters stand for themselves, the other bytes for characters from 256 on.
    """
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    shifted = iter(range(256, 512))
    return [chr(b if b in plain else next(shifted)) for b in range(256)]


class BytePairCodec:
    """Encoder and decoder for one tokenizer file."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        vocab = spec["model"]["vocab"]
        symbols = _byte_symbols()
        byte_of = {c: b for b, c in enumerate(symbols)}
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self._special_split = re.compile(
            "(" + "|".join(re.escape(t) for t in sorted(self.special, key=len, reverse=True)) + ")"
        ) if self.special else None
        size = max([*vocab.values(), *self.special.values()]) + 1
        self.token_bytes = [b""] * size
        for token, i in vocab.items():
            self.token_bytes[i] = bytes(byte_of[c] for c in token)
        for token, i in self.special.items():
            self.token_bytes[i] = token.encode()
        self._byte_ids = np.array([vocab[c] for c in symbols], dtype=np.int64)
        merges = [m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]]
        self._first = np.array([vocab[a] for a, _ in merges], dtype=np.int64)
        self._second = np.array([vocab[b] for _, b in merges], dtype=np.int64)
        self._merged = np.array([vocab[a + b] for a, b in merges], dtype=np.int64)
        self._width = size
        keys = self._first * size + self._second
        self._rank_order = np.argsort(keys, kind="stable")
        self._sorted_keys = keys[self._rank_order]
        self._pieces = RememberedPieces(self._encode_chunks, REMEMBERED_CHUNKS)

    def _ranks(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        """The merge rank of each pair, -1 where the pair never merges."""
        keys = first * self._width + second
        at = np.minimum(np.searchsorted(self._sorted_keys, keys), len(self._sorted_keys) - 1)
        return np.where(self._sorted_keys[at] == keys, self._rank_order[at], -1)

    def merge_words(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all words in one array, and how many belong to each word."""
        lengths = np.fromiter(map(len, words), dtype=np.int64, count=len(words))
        n = int(lengths.sum())
        if n == 0:
            return np.empty(0, dtype=np.int64), lengths
        # Position n is a wall: its symbol joins no pair, and every word ends and begins at it.
        symbol = np.append(self._byte_ids[np.frombuffer(b"".join(words), dtype=np.uint8)], -2)
        after, before = np.arange(1, n + 2), np.arange(-1, n)
        ends = np.cumsum(lengths)
        filled = lengths > 0
        after[ends[filled] - 1] = n
        before[(ends - lengths)[filled]] = n

        positions: dict[int, list[np.ndarray]] = {}
        active: list[int] = []

        def file_pairs(at: np.ndarray) -> None:
            ranks = self._ranks(symbol[at], symbol[after[at]])
            known = ranks >= 0
            at, ranks = at[known], ranks[known]
            if not len(at):
                return
            order = np.argsort(ranks, kind="stable")
            at, ranks = at[order], ranks[order]
            cuts = np.flatnonzero(ranks[1:] != ranks[:-1]) + 1
            starts = [0, *cuts.tolist(), len(at)]
            for i, rank in enumerate(ranks[starts[:-1]].tolist()):
                if rank not in positions:
                    positions[rank] = []
                    heapq.heappush(active, rank)
                positions[rank].append(at[starts[i]:starts[i + 1]])

        file_pairs(np.arange(n))
        while active:
            rank = heapq.heappop(active)
            found = positions.pop(rank)
            at = found[0] if len(found) == 1 else np.concatenate(found)
            first, second = self._first[rank], self._second[rank]
            at = at[(symbol[at] == first) & (symbol[after[at]] == second)]
            if first == second and len(at):
                # In a run of equal symbols, pairs overlap: take every other one from the left.
                at = np.unique(at)
                index = np.arange(len(at))
                fresh = np.append(True, at[1:] != after[at[:-1]])
                at = at[(index - np.maximum.accumulate(np.where(fresh, index, 0))) % 2 == 0]
            if not len(at):
                continue
            gone = after[at]
            beyond = after[gone]
            symbol[at] = self._merged[rank]
            symbol[gone] = -1
            after[at] = beyond
            before[beyond] = at
            previous = before[at]
            file_pairs(np.concatenate((at, previous[previous < n])))
        alive = np.flatnonzero(symbol[:n] >= 0)
        counts = np.searchsorted(alive, ends) - np.searchsorted(alive, ends - lengths)
        return symbol[alive], counts

    def _uneven_chunks(self, text: str) -> list[str]:
        """Chunks of a text with runs of white space or special tokens, which are never cut."""
        chunks = []
        for part in self._special_split.split(text) if self._special_split else [text]:
            if part in self.special:
                chunks.append(part)
            elif part:
                head, *rest = _BEFORE_SPACE.split(part)
                chunks += ["\r" + head, *[x[1:] for x in rest]]
        return chunks

    def _chunks(self, texts: pa.Array) -> pa.ListArray:
        """Texts cut where words always begin: at single line ends and single spaces.

        A chunk stands for itself with a space in front; after a line end it keeps that, and the
        first one carries a mark instead (see `_encode_chunks`).
        """
        even = pc.binary_join_element_wise("\r", pc.replace_substring(texts, "\n", " \n"), "")
        uneven = pc.match_substring_regex(texts, _UNEVEN)
        for token in self.special:
            uneven = pc.or_(uneven, pc.match_substring(texts, token))
        lists = pc.split_pattern(even, " ")
        at = np.flatnonzero(uneven.to_numpy(zero_copy_only=False))
        if not len(at):
            return lists
        others = pa.array([self._uneven_chunks(x) for x in texts.take(pa.array(at)).to_pylist()],
                          type=lists.type)
        order = np.arange(len(texts))
        order[at] = len(texts) + np.arange(len(at))
        return pa.concat_arrays([lists, others]).take(pa.array(order))

    def _encode_chunks(self, chunks: list[str]) -> tuple[np.ndarray, np.ndarray]:
        flat: list[str] = []
        sizes = np.empty(len(chunks), dtype=np.int64)
        for i, chunk in enumerate(chunks):
            if chunk in self.special:
                found = [chunk]
            elif chunk[:1] == "\r":
                found = _WORDS.findall(chunk[1:])
            else:
                found = _WORDS.findall(chunk if chunk[:1] == "\n" else " " + chunk)
            flat += found
            sizes[i] = len(found)
        words = {w: i for i, w in enumerate(dict.fromkeys(flat))}
        ids, counts = self.merge_words([b"" if w in self.special else w.encode() for w in words])
        starts = np.cumsum(counts) - counts
        marked = [(words[t], i) for t, i in self.special.items() if t in words]
        for k, (at, token) in enumerate(marked):
            starts[at], counts[at] = len(ids) + k, 1
        ids = np.append(ids, [token for _, token in marked]).astype(np.uint32)
        which = np.fromiter(map(words.__getitem__, flat), dtype=np.int64, count=len(flat))
        taken = counts[which]
        ends = np.cumsum(taken)
        out = ids[np.arange(taken.sum()) + np.repeat(starts[which] - ends + taken, taken)]
        return out, np.diff(np.append(0, ends)[np.append(0, np.cumsum(sizes))])

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids in one array and the count for each text; a null text counts as empty."""
        return self._pieces.ids_of(pc.fill_null(texts, ""), self._chunks)

    def decode(self, ids: list[int]) -> str:
        """Text of a list of ids; bytes that are not UTF-8 become replacement characters."""
        table = self.token_bytes
        return b"".join([table[i] for i in ids]).decode("utf-8", "replace")


@lru_cache(maxsize=2)
def load_codec(path: str) -> BytePairCodec:
    """The codec of a file, kept for the life of a worker."""
    return BytePairCodec(path)


def encode(text: Column | str, path: str) -> Column:
    """Token ids (array of int) of a text column; a null text counts as empty.

    `path` names a byte-level BPE file of the tokenizers library that every executor can read.
    Special tokens are not added; where their strings occur in a text they become their ids.
    """
    @F.arrow_udf("array<int>")
    def token_ids(texts: pa.Array) -> pa.Array:
        ids, counts = load_codec(path).encode(texts)
        offsets = np.append(0, np.cumsum(counts)).astype(np.int32)
        return pa.ListArray.from_arrays(pa.array(offsets), pa.array(ids.view(np.int32)))

    return token_ids(text)


def decode(ids: Column | str, path: str) -> Column:
    """Text of a column of token ids, special tokens included; null ids give null."""
    @F.arrow_udf("string")
    def token_text(lists: pa.Array) -> pa.Array:
        codec = load_codec(path)
        return pa.array([None if x is None else codec.decode(x.tolist()) for x in _id_lists(lists)],
                        type=pa.string())

    return token_text(ids)


def _id_lists(lists: pa.Array):
    """Each list of an Arrow list array as a NumPy view, None where it is null."""
    values, offsets = lists.values.to_numpy(zero_copy_only=False), lists.offsets.to_pylist()
    valid = lists.is_valid().to_pylist()
    for i, ok in enumerate(valid):
        yield values[offsets[i]:offsets[i + 1]] if ok else None
