"""BPE codec, token files and packing, against the tokenizers library and exact round trips."""

from __future__ import annotations

import os

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from quantlane.llm import bpe, packing, token_files
from quantlane.llm.tables import new_folder, tokenizer_file

#: Made-up texts with odd white space, special tokens, long runs and other scripts.
TEXTS = ["", None, " ", "a  b", " a\n\n b ", "aaaaaaaaa", "don't 're", "x<|endoftext|> y", "漢字 é 🙂\t1234",
         "ΑΣ ΑΣ.", "\x1c a\x85b", "The same text.", "The same text.", "long word " * 3000]
BYTE_BPE, WORD_BPE = tokenizer_file("byte_bpe_50k.json"), tokenizer_file("word_bpe_49k.json")


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i if i != 3 else None, x, "extra") for i, x in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, ids string").repartition(3)


def library_ids(path, text):
    return Tokenizer.from_file(path).encode(text or "", add_special_tokens=False).ids


def test_bpe_equals_the_library_and_decodes_to_its_text(docs):
    found = docs.select("text", bpe.encode("text", BYTE_BPE).alias("found")).withColumn(
        "back", bpe.decode("found", BYTE_BPE)).collect()
    assert len(found) == len(TEXTS)
    for row in found:
        assert row["found"] == library_ids(BYTE_BPE, row["text"])
        assert row["back"] == (row["text"] or "")


def test_codes_are_limited_and_decode_to_the_same_ids():
    rng = np.random.default_rng(5)
    for size, vocabulary in ((1, 1), (3, 3), (700, 40), (40_000, 9000)):
        ids = np.minimum(rng.zipf(1.2, size) - 1, vocabulary - 1).astype(np.uint32)
        lengths = token_files.code_lengths(np.bincount(ids, minlength=vocabulary), 14)
        assert lengths.max() <= 14
        assert (2.0 ** -lengths[lengths > 0].astype(float)).sum() <= 1
        code = token_files.HuffmanCode(lengths)
        assert (code.decode(*code.encode(ids), size) == ids).all()


def test_token_files_return_every_document_in_key_order(spark, docs):
    path = new_folder(spark, "case")
    token_files.write_token_files(docs, path, WORD_BPE, end_id=1)
    rows = token_files.read_token_files(spark, path).orderBy("start").collect()
    ids = [np.frombuffer(r["ids"], dtype="<u4").tolist() for r in rows]
    assert sorted(ids) == sorted([*library_ids(WORD_BPE, t), 1] for t in TEXTS)
    assert [r["start"] for r in rows] == np.cumsum([0, *map(len, ids)])[:-1].tolist()
    keys = [-1 if r["doc_id"] is None else r["doc_id"] for r in rows]
    assert keys == sorted(keys)


def test_token_files_of_an_empty_table(spark, docs):
    path = new_folder(spark, "case")
    token_files.write_token_files(docs.limit(0), path, WORD_BPE, end_id=1)
    assert token_files.read_token_files(spark, path).count() == 0


def test_pieces_fill_sequences_without_gaps(docs):
    pieces = packing.token_pieces(docs, WORD_BPE, end_id=1, capacity=512)
    rows = packing.pack(pieces, capacity=512).orderBy("sequence_id", "offset").collect()
    ends = {}
    for r in rows:
        assert r["offset"] == ends.get(r["sequence_id"], 0)
        assert r["length"] * 4 == len(r["ids"])
        ends[r["sequence_id"]] = r["offset"] + r["length"]
    assert max(ends.values()) <= 512
    assert sum(r["length"] for r in rows) == sum(len(library_ids(WORD_BPE, t)) + 1 for t in TEXTS)
    assert packing.pack(pieces.limit(0), capacity=512).count() == 0


def test_partitions_above_their_bound_exchange_pieces(spark):
    lengths = spark.range(4000).select("id", (F.pmod(F.xxhash64("id"), F.lit(60)) + 21).alias("length"))
    packed = packing.pack(lengths, capacity=100, per_partition=500)
    total = packed.groupBy("sequence_id").agg(F.sum("length").alias("n"))
    assert packed.count() == 4000
    assert total.agg(F.max("n")).first()[0] <= 100
    least = packing.least_bins(np.array([r[0] for r in lengths.select("length").collect()]), 100)
    assert total.count() <= least * 1.05


def test_bound_never_exceeds_a_packing():
    rng = np.random.default_rng(2)
    for _ in range(50):
        lengths = rng.integers(1, 41, rng.integers(1, 60))
        bins, _ = packing.best_fit_decreasing(lengths, 40)
        assert -(-lengths.sum() // 40) <= packing.least_bins(lengths, 40) <= bins.max() + 1


def test_tokenizer_folder_is_named_by_the_environment():
    assert os.path.dirname(BYTE_BPE) == os.environ["TOKENIZER_DIR"]
