"""Token ids of whole texts for tokenizers that drop white space.

Words between spaces are independent for such a tokenizer, so each distinct word is encoded once
per worker and texts are put together from the remembered ids.
"""

from __future__ import annotations

import os
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from quantlane.llm.remembered import RememberedPieces

REMEMBERED_WORDS = 800_000
#: Distinct words given to the tokenizer at once.
ENCODED_AT_ONCE = 20_000


class WordIds:
    """Ids of texts for one tokenizer file."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.no_padding()
        self._tokenizer.no_truncation()
        self._words = RememberedPieces(self._encode_words, REMEMBERED_WORDS)

    def _encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        parts, counts = [], []
        for i in range(0, len(words), ENCODED_AT_ONCE):
            found = [e.ids for e in self._tokenizer.encode_batch_fast(
                words[i:i + ENCODED_AT_ONCE], add_special_tokens=False)]
            counts.append(np.fromiter(map(len, found), dtype=np.int64, count=len(found)))
            parts.append(np.fromiter(chain.from_iterable(found), dtype=np.uint32))
        return np.concatenate(parts), np.concatenate(counts)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids in one array and the count for each text; a null text counts as empty."""
        return self._words.ids_of(pc.fill_null(texts, ""), self._cut)

    @staticmethod
    def _cut(texts: pa.Array) -> pa.ListArray:
        # Fewer distinct words: the tokenizer lowers letters anyway (special tokens aside), and a
        # full stop or comma between a letter and white space is a word of its own.
        texts = pc.if_else(pc.match_substring(texts, "<|"), texts, pc.ascii_lower(texts))
        texts = pc.replace_substring_regex(texts, r"(\pL)([.,])(?:[ \n]|$)", r"\1 \2 ")
        return pc.split_pattern(pc.replace_substring(texts, "\n", " "), " ")


@lru_cache(maxsize=2)
def load_word_ids(path: str) -> WordIds:
    """The encoder of a file, kept for the life of a worker."""
    return WordIds(path)


def word_ids(text: Column | str, path: str) -> Column:
    """Ids of a text column as binary: little-endian unsigned 32-bit integers.

    A null text counts as empty. `path` names a file of the tokenizers library whose tokenizer
    drops white space; every executor must be able to read it.
    """
    @F.arrow_udf("binary")
    def packed_ids(texts: pa.Array) -> pa.Array:
        ids, counts = load_word_ids(path).encode(texts)
        offsets = np.append(0, np.cumsum(4 * counts)).astype(np.int32)
        return pa.Array.from_buffers(
            pa.binary(), len(counts), [None, pa.py_buffer(offsets), pa.py_buffer(ids)])

    return packed_ids(text)
