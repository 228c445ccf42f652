"""A bounded sample of labelled documents for fitting classifiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fold(key: str, folds: int) -> Column:
    """The fold of a row: crc32 of its key as text, modulo the number of folds; null for no key."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % folds


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, learn_from: Column, limit: int,
                    key: str = "doc_id", text: str = "text") -> DataFrame:
    """(text, label) of at most `limit` labelled documents, chosen by a hash of their keys.

    Only labels 0 and 1 count, and only rows of `labels` where `learn_from` holds.
    """
    chosen = labels.filter(learn_from & F.col(label).isin(0, 1)).select(
        F.col(key).alias("_key"), F.col(label).cast("int").alias("label")).orderBy(
        F.xxhash64("_key"), "_key", "label").limit(limit)
    texts = docs.select(F.col(key).alias("_key"), F.coalesce(text, F.lit("")).alias("text"))
    # The limit bounds what is broadcast.
    return texts.join(F.broadcast(chosen), "_key").select("text", "label")
