"""Phrase mining and its trie, against plain counting and the reference SQL."""

from __future__ import annotations

import pickle
import random
import re

import duckdb
import numpy as np
import pytest

from quantlane.llm import phrases, phrases_sql, queries
from quantlane.llm.double_array import DEAD, ROOT, DoubleArrayTrie


@pytest.mark.parametrize("size", [0, 1, 40, 5000])
def test_trie_finds_exactly_its_keys(size):
    rng = np.random.default_rng(size)
    keys = np.unique(np.minimum(rng.zipf(1.3, (size, 2)), 70_000), axis=0)
    asked = np.concatenate([keys, np.minimum(rng.zipf(1.3, (2000, 2)), 70_000)])
    trie = DoubleArrayTrie(keys)
    states = trie.advance(trie.advance(ROOT, asked[:, 0]), asked[:, 1])
    known = {*map(tuple, keys.tolist())}
    assert (states != DEAD).tolist() == [tuple(x) in known for x in asked.tolist()]
    assert len({*states[:len(keys)].tolist()}) == len(keys)


def test_trie_takes_little_memory_and_travels_compressed():
    rng = np.random.default_rng(0)
    numbers = rng.permutation(70_000) + 1
    keys = np.unique(numbers[(60_000 * rng.random((500_000, 2)) ** 3).astype(np.int64)], axis=0)
    trie = DoubleArrayTrie(keys)
    size = trie.base.nbytes + trie.check.nbytes
    sent = pickle.dumps(trie)
    assert size < 110 * len(keys) and len(sent) < size / 3
    asked = np.concatenate([keys, keys[:, ::-1]])
    found, expected = (t.advance(t.advance(ROOT, asked[:, 0]), asked[:, 1]) for t in (pickle.loads(sent), trie))
    assert (found == expected).all() and (found[:len(keys)] != DEAD).all()


def counted(rows):
    """Phrases of one to three words with their counts, by language."""
    found = {}
    for lang, text in rows:
        for piece in re.split("[.,;:!?\n-\r]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall("[^ \t]+", piece)
            for size in (1, 2, 3):
                for i in range(len(words) - size + 1):
                    key = "und" if lang is None else lang, tuple(words[i:i + size])
                    found[key] = found.get(key, 0) + 1
    return found


def expected(rows, least, share, top):
    counts = counted(rows)
    by_lang = {}
    for (lang, words), a in counts.items():
        if len(words) == 1 or a < least:
            continue
        around = [n for (x, w), n in counts.items() if x == lang and len(w) == 3 and words in (w[:2], w[1:])]
        if len(words) == 2 and any(100 * n >= share * a for n in around if n >= least):
            continue
        cuts = [(10**6 * a * a // (counts[lang, words[:k]] * counts[lang, words[k:]]), k)
                for k in range(1, len(words))]
        score, k = min(cuts)
        n = sum(x for (other, w), x in counts.items() if other == lang and len(w) == 1)
        by_lang.setdefault(lang, []).append(
            (-score, -a, " ".join(words).encode(), counts[lang, words[:k]], counts[lang, words[k:]], n))
    return sorted((lang, i + 1, p.decode(), -a, left, right, n, -score) for lang, found in by_lang.items()
                  for i, (score, a, p, left, right, n) in enumerate(sorted(found)[:top]))


def made_up_texts():
    rng = random.Random(1)
    words = ["New", "york", "city", "é", "É", "a-b", "x y", " ", *"abcdefgh"]
    texts = [rng.choice(["", " ", "\t\t"]).join(
        rng.choice(words) + rng.choice([" ", " ", "  ", "\t", ". ", ",", "\r\n"]) for _ in range(rng.randint(0, 60)))
        for _ in range(60)]
    texts += ["new york city hall"] * 12 + [None, "", "...", " ", "one", "no end", "long word " * 5000]
    return [(rng.choice(["en", "de", None, ""]), x) for x in texts]


@pytest.mark.parametrize("at_once", [4_000_000, 9])
def test_phrases_match_plain_counting(spark, monkeypatch, at_once):
    # With small bounds the words and pairs come in many blocks.
    monkeypatch.setattr(phrases, "WORDS_AT_ONCE", at_once)
    monkeypatch.setattr(phrases, "PAIRS_AT_ONCE", at_once * 20)
    rows = made_up_texts()
    docs = spark.createDataFrame([(*r, "x") for r in rows], "lang string, text string, words string").repartition(3)
    found = phrases.collocations(docs, least=5, top=40)
    assert sorted(map(tuple, found.collect())) == expected(rows, least=5, share=50, top=40)


def test_phrases_of_empty_tables(spark):
    for rows in ([], [(None, None)], [("en", "one two")]):
        docs = spark.createDataFrame(rows, "lang string, text string")
        assert phrases.collocations(docs).count() == 0


def test_phrases_match_reference_sql(spark, data_root):
    folder = f"{data_root}/sf0.01"
    con = duckdb.connect()
    con.execute(f"CREATE VIEW documents AS SELECT * FROM read_parquet('{folder}/documents.parquet')")
    found = sorted(map(tuple, queries.common_phrases(spark, folder).collect()))
    assert found == sorted(con.execute(phrases_sql.COLLOCATIONS_SQL).fetchall())
    assert len(found) > 1000
