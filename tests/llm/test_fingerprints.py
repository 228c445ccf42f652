"""Fingerprints against sets of shingles in plain Python."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from quantlane.llm import fingerprints as fp


def shingles(text):
    words = (text or "").lower().split()
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def sentence(rng, size):
    return " ".join(f"w{rng.randrange(10**6)}" for _ in range(size))


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(8)
    long = sentence(rng, 8000)
    texts = [None, "", " \n", "a", "B", "one two three", "One\ttwo  THREE ", "é🙂漢字é", long, long[20_000:30_000], long,
             *(sentence(rng, rng.randint(1, 300)) for _ in range(40))]
    return [(i, x) for i, x in enumerate(texts)] + [(5, "one two three"), (None, "no key"), (None, "no key either")]


def edited(rows):
    """(key, text, edited text) of every row, by sorting all rows."""
    order = sorted({(k, x or "") for k, x in rows}, key=lambda r: (r[0] is None, -(r[0] or 0)))
    nulls = [r for r in order if r[0] is None]
    after = dict(zip(order, [*order[1:], order[0]], strict=True))
    return {r: (r[1][:len(r[1]) - len(r[1]) // 3] + after[r][1][:len(r[1]) // 3]) for r in order if r not in nulls}


def test_edited_texts_and_closeness(spark, rows):
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, size string").repartition(4)
    found = fp.compare_with_edits(docs).join(docs.select("doc_id", "text").distinct(), "doc_id", "left").collect()
    wanted = edited(rows)
    assert len(found) == len(rows)
    for r in found:
        if r["doc_id"] is None:
            continue
        text = r["text"] or ""
        assert r["n_chars"] == len(text)
        # The last key is followed by one of the rows without a key, in whatever order these come.
        if r["doc_id"]:
            assert r["edited"] == wanted[r["doc_id"], text]
        one, other = shingles(text), shingles(r["edited"])
        if min(len(one), len(other)) > 200:
            assert abs(r["near_edited"] - len(one & other) / min(len(one), len(other))) < 0.15


def test_fingerprints_hold_a_fixed_share_and_merge(spark, rows):
    table = spark.createDataFrame(rows, "id long, text string").select(
        "text", fp.fingerprint("text").alias("own"), fp.fingerprint(F.lit(rows[8][1])).alias("long"))
    found = table.select("*", fp.containment("own", "long").alias("within"), fp.as_text("own").alias("written"),
                         fp.merged("own", "long").alias("both")).collect()
    by_text = {}
    for r in found:
        size = len(shingles(r["text"]))
        assert (len(r["own"]) > 0) == (size > 0) and len(r["written"]) == 10 * len(r["own"])
        assert abs(len(r["own"]) - size / fp.ONE_IN) <= 5 * (size / fp.ONE_IN) ** 0.5 + 1
        assert by_text.setdefault(frozenset(shingles(r["text"])), r["written"]) == r["written"]
        assert set(r["long"]) <= set(r["both"]) <= set(r["own"]) | set(r["long"])
    assert found[8]["within"] == found[10]["within"] == 1 and found[9]["within"] > 0.95
    assert max(r["within"] for r in found[11:]) < 0.1


def test_fingerprints_of_small_tables(spark):
    schema = "doc_id long, text string"
    assert fp.compare_with_edits(spark.createDataFrame([], schema)).count() == 0
    alone = fp.compare_with_edits(spark.createDataFrame([(1, "abcdef")], schema)).first()
    assert (alone["edited"], alone["near_next"]) == ("abcdab", 1.0)
