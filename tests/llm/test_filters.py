"""Url rules, line removal, near copies and classifiers, against brute force and held-out labels."""

from __future__ import annotations

import random
import re
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from quantlane.llm import queries, shingle_join
from quantlane.llm.line_dedup import remove_repeated_lines
from quantlane.llm.packing import pack
from quantlane.llm.tables import staged, tidy
from quantlane.llm.toxicity import ToxicityModel
from quantlane.llm.url_rules import judge_urls


def judged(url, rules):
    """Host, path, rule and verdict by trying every rule."""
    host = path = ""
    if url and "://" in url:
        rest = url.split("://", 1)[1]
        host = re.split("[/?#]", rest)[0]
        path = re.split("[?#]", rest[len(host):])[0]
        host = re.sub("[A-Z]", lambda m: m[0].lower(), host)
    fitting = [(len(r), r, v) for r, v in rules if host and path.startswith("/" + r.split("/", 1)[1])
               and ("." + host).endswith("." + r.split("/", 1)[0])]
    return (host, path, *(max(fitting)[1:] if fitting else (None, "allow")))


def test_url_rules_match_brute_force(spark):
    rng = random.Random(2)
    rules = {".".join(rng.choices("abc", k=rng.randint(1, 3))) + "/" + "".join(
        rng.choices("xy/", k=rng.randint(0, 5))): rng.choice(["allow", "block"]) for _ in range(60)}
    urls = [None, "", "://", "http:///x", "http://A.b/x", "http://A.b/x"] + [
        rng.choice(["http://", "", "x://y://"]) + ".".join(rng.choices("abcAB", k=rng.randint(1, 4)))
        + rng.choice(["", "/", "?", "#"]) + "".join(rng.choices("xy/?é", k=rng.randint(0, 7)))
        for _ in range(500)]
    pages = spark.createDataFrame(list(enumerate(urls)), "id int, url string").withColumn("rule", F.lit(1))
    found = judge_urls(pages, spark.createDataFrame([*rules.items()], "rule string, verdict string"))
    got = {r["id"]: (r["host"], r["path"], r["rule"], r["verdict"]) for r in found.collect()}
    assert got == {i: judged(u, rules.items()) for i, u in enumerate(urls)}


#: Made-up sentences for the tests below.
RUN = "One sentence that several documents share word for word. And a second one right after it, shared too. "


def test_later_runs_of_lines_go_and_the_first_stays(spark):
    rows = [(1, "Own start. " + RUN + "Own end."), (2, RUN + "Something else."), (3, "Half a line " + RUN),
            (4, None), (5, ""), (6, "Short. Short."), (7, "Short. Short."), (8, "Own start. " + RUN + "Own end."),
            (8, "Own start. " + RUN + "Own end."), (None, "No key.\n" + "x" * 150)]
    docs = spark.createDataFrame([(*r, 0) for r in rows], "doc_id long, text string, _at int")
    kept = defaultdict(list)
    for r in remove_repeated_lines(docs).collect():
        kept[r["doc_id"]].append(r["text"])
    assert kept[1] == [rows[0][1]] and kept[2] == ["Something else."]
    assert kept[3] == [rows[2][1]] or RUN not in kept[3][0]
    assert kept[4] == [None] and kept[5] == [""] and kept[6] == kept[7] == ["Short. Short."]
    assert kept[8] == ["", ""] and kept[None] == [rows[-1][1]]
    assert remove_repeated_lines(docs.limit(0)).count() == 0


def test_repeated_lines_with_blank_lines_between_them_go(spark):
    rng = random.Random(5)
    passages = ["\n\n".join(f"{rng.random()} {rng.random()}" for _ in range(12)) for _ in range(20)]
    rows = [*enumerate(passages), *((i + 20, f"Own {i}.\n\n{x}\n\nEnd {i}") for i, x in enumerate(passages))]
    kept = dict(remove_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect())
    assert kept == dict(rows[:20]) | {i + 20: f"Own {i}.\n\nEnd {i}" for i in range(20)}


def without_earlier_runs(docs, least):
    """Each document's lines outside of all runs that start earlier too, trying every run."""
    runs = [(tuple(lines[i:k]), (doc, i)) for doc, lines in enumerate(docs) for i in range(len(lines))
            for k in range(i + 1, len(lines) + 1) if sum(len(x) + 1 for x in lines[i:k]) >= least]
    first, cut = {}, set()
    for run, (doc, i) in runs:
        if first.setdefault(run, (doc, i)) != (doc, i):
            cut |= {(doc, i + n) for n in range(len(run))}
    return [[x for i, x in enumerate(lines) if (doc, i) not in cut] for doc, lines in enumerate(docs)]


def test_removed_lines_match_trying_every_run(spark):
    rng = random.Random(6)
    known = [f"{i}" + "x" * rng.choice([0, 3, 20, 40, 60, 97, 98, 130]) for i in range(60)]
    docs = []
    for _ in range(300):
        lines = rng.choices(known, k=rng.randint(1, 6))
        for _ in range(rng.randint(0, 2)):
            other = rng.choice(docs or [known])
            start = rng.randrange(len(other))
            lines += other[start:start + rng.randint(1, 7)] + rng.choices(known, k=rng.randint(0, 2))
        docs.append(lines)
    rows = [(i, rng.choice(["", "\n "]) + "".join(x + rng.choice(["\n", " \n\n", "\r\n\t"]) for x in lines))
            for i, lines in enumerate(docs)]
    kept = dict(remove_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect())
    assert [kept[i].split() for i in range(len(docs))] == without_earlier_runs(docs, 100)


def test_short_lines_that_came_earlier_apart_stay_together(spark):
    lines = [f"Short line {i} of forty characters or so.\n" for i in range(60)]
    rows = [(i, f"Before {i}.\n{x}After {i}, {'y' * 60}.\n") for i, x in enumerate(lines)] + [(60, "".join(lines))]
    assert sorted(remove_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()) == rows


def grouped(rows, words, percent):
    """Key, set size and smallest linked key of every row, comparing all pairs."""
    sets, label = [], list(range(len(rows)))
    for _, text in rows:
        found = (text or "").lower().split()
        sets.append({tuple(found[i:i + words]) for i in range(max(1, len(found) - words + 1))} if found else set())
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and 100 * len(a & b) >= percent * len(a | b) and label[i] != label[j]:
                old, new = label[i], label[j]
                label = [new if x == old else x for x in label]
    least = {}
    for (key, _), group in zip(rows, label, strict=True):
        least[group] = min(key, least.get(group, key))
    return sorted((k, len(s), least[g]) for (k, _), s, g in zip(rows, sets, label, strict=True))


@pytest.mark.parametrize(("words", "percent"), [(4, 85), (5, 80)])
def test_near_copies_match_comparing_all_pairs(spark, words, percent):
    rng = random.Random(words)
    texts = ["", None, "a", "A  a", "a b c", "\n", *["a b c d e"] * 40]
    for size in (12, 60, 200):
        base = [f"w{rng.randrange(3000)}" for _ in range(size)]
        for _ in range(70):
            copy = list(base)
            for _ in range(rng.randint(0, max(1, size // 40))):
                copy[rng.randrange(size)] = f"x{rng.randrange(99)}"
            texts.append(" ".join(copy))
    rng.shuffle(texts)
    rows = list(enumerate(texts))
    found = shingle_join.similar_documents(
        spark.createDataFrame(rows, "doc_id long, text string"), words, percent).collect()
    assert sorted(map(tuple, found)) == grouped(rows, words, percent)


def test_combinations_are_shuffled_once(spark, capsys):
    profiles = spark.createDataFrame([(5, [16, 24]), (3, [16]), (9, [24, 40]), (5, [16]), (7, [56])],
                                     "node long, keys array<long>")
    shared = shingle_join._shared_combinations(profiles)
    shared.explain()
    assert capsys.readouterr().out.count("Exchange hashpartitioning(key") == 1
    assert {tuple(r) for r in shared.collect()} == {(5, 3, 0), (9, 5, 1)}


def test_combinations_are_not_stored(spark, monkeypatch):
    stored = []
    monkeypatch.setattr(shingle_join, "staged", lambda df, name: stored.append(df.columns) or staged(df, name))
    rows = [(i, " ".join(f"w{j}" for j in range(i % 2, 90))) for i in range(6)]
    found = shingle_join.similar_documents(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r["component_id"] for r in found} == {0}
    assert stored and not any("keys" in columns for columns in stored)


def test_whole_sets_meet_only_where_sketches_allow_similarity():
    rng = np.random.default_rng(3)
    # Made-up families: 200 sets share half of their shingles, 200 others nearly all.
    half, most = (rng.integers(0, 1 << 63, n, dtype=np.uint64) for n in (150, 295))
    sets = [np.unique(np.append(x, rng.integers(0, 1 << 63, 300 - len(x), dtype=np.uint64)))
            for x in [half] * 200 + [most] * 200]
    group = int(np.searchsorted(shingle_join._size_bounds(80), 300, side="right")) - 1
    table = pa.table({"size": [len(x) for x in sets], "own": [True] * 400, "side": [False] * 400,
                      "label": range(400), "sketch": [shingle_join._sketch(x, group, 80) for x in sets]})
    every = list(zip(*shingle_join._near_pairs(table, 80, every=True), strict=True))
    assert sorted(every) == [(a, b) for a in range(200, 400) for b in range(a + 1, 400)]
    few = list(zip(*shingle_join._near_pairs(table, 80, every=False), strict=True))
    assert len(few) < 400 and {200} | {a for a, b in few if b == 200} == set(range(200, 400))


def test_near_copies_of_an_empty_table(spark):
    assert shingle_join.similar_documents(
        spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_insults_weigh_by_their_clause():
    model = ToxicityModel({"moron": 3.0})

    def weight(text):
        return model.clause_weight(text.split())

    assert weight("you are a moron") > weight("what a moron") > weight("he said moron") > weight("not a moron")
    assert weight("i will kill you") > 0 == weight("i will kill time") == weight("the weather is fine")


@pytest.mark.parametrize(("job", "label", "least"), [
    (queries.quality_scores, "quality", 0.97), (queries.toxicity_scores, "toxic", 0.95)])
def test_classifiers_hold_on_labels_they_have_not_seen(spark, data_root, job, label, least):
    folder = f"{data_root}/sf0.1"
    rows = job(spark, folder).join(spark.read.parquet(f"{folder}/labels.parquet"), "doc_id").filter(
        "held_out").select("predicted", label, "score").toPandas()
    assert len(rows) > 500 and rows["score"].between(0, 1).all()
    assert np.mean(rows["predicted"] == rows[label]) >= least


def test_columns_of_any_name_pass_through(spark):
    names = ["row", "own", "cut", "doc", "version", "best", "excess", "length"]
    docs = spark.createDataFrame([(1, RUN * 2, "http://a.b/c", *range(8)), (2, RUN * 2, None, *range(8))],
                                 "doc_id long, text string, url string, " + ", ".join(f"{n} int" for n in names))
    rules = spark.createDataFrame([("b/", "block")], "rule string, verdict string")
    for found in (remove_repeated_lines(docs), judge_urls(docs, rules), pack(docs.withColumn("length", F.lit(9)))):
        assert [r[:7] for r in found.select(*names).collect()] == [tuple(range(7))] * 2


def test_only_the_result_of_a_tidy_operator_stays(spark):
    seen = []

    @tidy
    def doubled(rows):
        seen.append(staged(rows, "step"))
        return seen[0].union(seen[0])

    result = doubled(spark.range(3))
    assert result.count() == 6
    with pytest.raises(Exception, match="FILE_NOT_EXIST|PATH_NOT_FOUND|does not exist"):
        seen[0].collect()
