"""Document quality from the make-up of the text, learned from labelled documents."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quantlane.llm.additive_model import AdditiveModel, fit_additive
from quantlane.llm.labelled import labelled_sample
from quantlane.llm.text_slices import text_slices

#: Labelled documents that a model is fitted on at most.
SAMPLE = 20_000
#: Bytes of text whose features are computed at once; the work needs about 30 times as much memory.
TEXT_AT_ONCE = 2_000_000
FEATURES = 12

#: The kind of each byte: 0 for bytes of letters outside ASCII, then as named.
_UPPER, _LOWER, _DIGIT, _SPACE, _LINE, _STOP, _SYMBOL = range(1, 8)
_KINDS = np.zeros(256, dtype=np.uint8)
_KINDS[:128] = _SYMBOL
for _chars, _kind in ((b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", _UPPER), (b"abcdefghijklmnopqrstuvwxyz", _LOWER),
                      (b"0123456789", _DIGIT), (b" \t\r\x0b\x0c", _SPACE), (b"\n", _LINE),
                      (b".,;:?'\"-()", _STOP)):
    _KINDS[list(_chars)] = _kind


def text_features(texts: pa.Array) -> np.ndarray:
    """One row per text: length, shares of kinds of characters, word length, and repetition.

    Empty and null texts have zeros throughout.
    """
    return np.concatenate([np.zeros((0, FEATURES)), *(
        _features(x) for x in text_slices(pc.fill_null(texts, ""), TEXT_AT_ONCE))])


def _features(texts: pa.Array) -> np.ndarray:
    texts = texts.cast(pa.large_string())
    lengths = pc.binary_length(texts).to_numpy(zero_copy_only=False)
    out = np.zeros((len(texts), FEATURES))
    filled = np.flatnonzero(lengths)
    if not len(filled):
        return out
    texts, size = texts.filter(pa.array(lengths > 0)), lengths[filled]
    starts = np.cumsum(size) - size
    packed = b"".join(raw := texts.cast(pa.large_binary()).to_pylist())
    data = np.frombuffer(packed, dtype=np.uint8)
    kinds = _KINDS[data]

    def count(mask: np.ndarray) -> np.ndarray:
        return np.add.reduceat(mask, starts, dtype=np.int64)

    blank = (kinds == _SPACE) | (kinds == _LINE)
    word_ends = np.append(blank[1:], True) & ~blank
    words = np.maximum(count(word_ends), 1)
    symbol = kinds == _SYMBOL
    doubled = np.append(False, (data[1:] == data[:-1])) & symbol
    upper, lower = count(kinds == _UPPER), count(kinds == _LOWER)
    alone = symbol & np.append(True, blank[:-1]) & np.append(blank[1:], True)
    compress = zstandard.ZstdCompressor(level=1).compress
    out[filled] = np.column_stack((
        np.log(size), np.log(words), count(~blank) / words, upper / np.maximum(upper + lower, 1),
        count(symbol) / words, count(doubled) / words, count(alone) / words,
        count(kinds == _DIGIT) / size, count(kinds == _STOP) / words, count(kinds == _LINE) / words,
        count(kinds == 0) / size, [len(compress(x)) / len(x) for x in raw]))
    return out


def fit_quality(docs: DataFrame, labels: DataFrame, learn_from: Column, label: str = "quality",
                limit: int = SAMPLE) -> AdditiveModel:
    """A model of the label from at most `limit` labelled documents where `learn_from` holds."""
    def features(batches):
        for batch in batches:
            rows = text_features(batch.column("text"))
            yield pa.RecordBatch.from_arrays(
                [pa.array(list(rows), pa.list_(pa.float64())), batch.column("label")],
                names=["features", "label"])

    sample = labelled_sample(docs, labels, label, learn_from, limit)
    found = sample.mapInArrow(features, "features array<double>, label int").toPandas()
    return fit_additive(np.stack([*found["features"]]) if len(found) else np.zeros((0, FEATURES)),
                        found["label"].to_numpy())


def quality_score(text: Column | str, model: AdditiveModel) -> Column:
    """The probability that a text has label 1; null counts as empty."""
    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(model.predict(text_features(texts)))

    return score(text)
