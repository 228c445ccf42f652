"""Phrases whose words stand together more often than chance, counted exactly over all texts.

A phrase can only be frequent if the phrases within it are. So words are counted first, then pairs of
frequent words, then triples of two frequent pairs. Frequent pairs go to all tasks as double-array tries of
bounded size. There numpy advances the states of all text positions together, one level at a time, and only
positions that reach accepting states are counted; Spark adds up the counts of all parts.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from quantlane.llm.double_array import DEAD, ROOT, DoubleArrayTrie
from quantlane.llm.tables import staged, tidy
from quantlane.llm.text_slices import text_slices

#: Bytes of text that are cut into words and counted together.
TEXT_AT_ONCE = 2_000_000
#: Words and pairs that tasks hold at once; more make more passes over the texts.
WORDS_AT_ONCE = 1_000_000
PAIRS_AT_ONCE = 500_000

_BLANK, _BREAK = 1, 2
_KINDS = np.zeros(256, dtype=np.uint8)
_KINDS[list(b" \t")] = _BLANK
_KINDS[list(b".,;:!?\n\x0b\f\r")] = _BREAK
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A"):ord("Z") + 1] += 32


def cut_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """All words of all texts, A-Z lowered; whether each opens a new piece of text; and its text's place.

    Spaces and tabs end words; the marks ``.,;:!?`` and line breaks end pieces, as texts do.
    """
    texts = texts.cast(pa.large_string())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data or b"", dtype=np.uint8)[offsets[0]:offsets[-1]]
    offsets = offsets - offsets[0]
    kinds = _KINDS[data]
    inside = kinds == 0
    opens = np.append(True, ~inside[:-1])[:len(data)]
    opens[offsets[:-1][offsets[:-1] < len(data)]] = True
    starts = np.flatnonzero(opens & inside)
    if not len(starts):
        return pa.array([], pa.string()), np.zeros(0, dtype=bool), np.zeros(0, dtype=np.int64)
    places = np.searchsorted(offsets, starts, side="right") - 1
    breaks = np.add.reduceat(kinds == _BREAK, starts) > 0
    ends = np.cumsum(np.add.reduceat(inside, starts, dtype=np.int32), dtype=np.int32)
    words = pa.Array.from_buffers(pa.string(), len(starts), [
        None, pa.py_buffer(np.append(np.int32(0), ends)), pa.py_buffer(_LOWER[data[inside]])])
    return words, np.append(True, breaks[:-1] | (places[1:] != places[:-1])), places


def _by_language(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, pa.RecordBatch]]:
    """Parts of the batches whose texts have one language and a bounded size."""
    for batch in batches:
        for lang in batch.column("lang").unique():
            rows = batch.filter(pc.equal(batch.column("lang"), lang))
            start = 0
            for texts in text_slices(rows.column("text"), TEXT_AT_ONCE):
                yield lang.as_py(), rows.slice(start, len(texts))
                start += len(texts)


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for lang, rows in _by_language(batches):
        words = cut_words(rows.column("text"))[0].dictionary_encode()
        counts = np.bincount(words.indices.to_numpy(), minlength=len(words.dictionary))
        yield pa.RecordBatch.from_arrays(
            [pa.repeat(lang, len(counts)), words.dictionary, pa.array(counts)], names=["lang", "word", "n"])


def _numbered(docs: DataFrame, frequent: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(numbers) of every text's words, and (number, lang, word, f) of the frequent words.

    `numbers` packs 32-bit integers, 0 for rare words and between pieces of text. With more words than tasks
    should hold, each pass fills in those of one block.
    """
    blocks = max(1, -(-frequent.count() // WORDS_AT_ONCE))
    names, first = None, 1
    docs = docs.withColumn("numbers", F.lit(None).cast("binary"))
    for block in range(blocks):
        known = frequent.filter(F.pmod(F.xxhash64("lang", "word"), F.lit(blocks)) == block).toArrow()
        numbers = pa.array(np.arange(first, first + len(known), dtype=np.int64))
        block_names = docs.sparkSession.createDataFrame(known.append_column("number", numbers))
        names = staged(block_names if names is None else names.unionByName(block_names), "numbered-words")
        columns = ["lang", "text", "numbers"] if block < blocks - 1 else ["numbers"]
        docs = staged(docs.mapInArrow(_adding_numbers(known, first, columns), docs.select(columns).schema),
                      "numbered-texts")
        first += len(known)
    return docs, names


def _adding_numbers(known: pa.Table, first: int, columns: list[str]):
    known = {lang.as_py(): (known["word"].filter(chosen := pc.equal(known["lang"], lang)).combine_chunks(),
                            np.append(np.flatnonzero(chosen.to_numpy()) + first, 0).astype(np.int32))
             for lang in known["lang"].unique()}

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, rows in _by_language(batches):
            words, opens, places = cut_words(rows.column("text"))
            words = words.dictionary_encode()
            names, numbers = known.get(lang, (pa.array([], pa.string()), np.zeros(1, dtype=np.int32)))
            found = pc.fill_null(pc.index_in(words.dictionary, value_set=names), -1).to_numpy()
            found = np.insert(numbers[found][words.indices.to_numpy()], np.flatnonzero(opens), np.int32(0))
            before = rows.column("numbers")
            if before.null_count < len(before):
                found = found | np.frombuffer(b"".join(before.to_pylist()), dtype=np.int32)
            sizes = np.bincount(places, minlength=len(rows)) + np.bincount(places, opens, len(rows)).astype(np.int64)
            packed = pa.Array.from_buffers(pa.binary(), len(rows), [
                None, pa.py_buffer(np.append(0, 4 * np.cumsum(sizes)).astype(np.int32)), pa.py_buffer(found)])
            yield pa.RecordBatch.from_pydict({x: packed if x == "numbers" else rows.column(x) for x in columns})

    return add


def _positions(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """The word numbers at all positions of many texts, one after another."""
    for batch in batches:
        for packed in text_slices(batch.column("numbers"), TEXT_AT_ONCE):
            offsets = np.frombuffer(packed.buffers()[1], dtype=np.int32)[packed.offset:packed.offset + len(packed) + 1]
            if offsets[-1] > offsets[0]:
                yield np.frombuffer(packed.buffers()[2], dtype=np.int32)[
                    offsets[0] // 4:offsets[-1] // 4].astype(np.int64)


def _frequent_pairs(numbered: DataFrame, least: int) -> DataFrame:
    """(first, second, f) of word numbers next to each other."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for at in _positions(batches):
            pairs, counts = np.unique((at[:-1] << 32 | at[1:])[(at[:-1] > 0) & (at[1:] > 0)], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(pairs), pa.array(counts)], names=["pair", "n"])

    found = numbered.mapInArrow(count, "pair long, n long")
    return found.groupBy("pair").agg(F.sum("n").alias("f")).filter(F.col("f") >= least).select(
        F.shiftright("pair", 32).alias("first"), F.expr("pair & 4294967295").alias("second"), "f")


def _frequent_triples(numbered: DataFrame, pairs: DataFrame, least: int) -> DataFrame:
    """(first, second, third, f) of word numbers in a row, by way of the pairs within them.

    With more pairs than tasks should hold, each pass counts the triples around some of the middle words.
    """
    count = pairs.count()
    passes = -(-2 * count // PAIRS_AT_ONCE) if count > PAIRS_AT_ONCE else 1
    tables = []
    for turn in range(passes):
        around = pairs.filter((F.col("first") % passes == turn) | (F.col("second") % passes == turn))
        trie = DoubleArrayTrie(np.column_stack([
            x.to_numpy() for x in around.select("first", "second").toArrow().columns]))
        found = numbered.mapInArrow(
            _counting_triples(trie, passes, turn), "first long, second long, third long, n long")
        # Written in every pass, so that the driver holds one trie at a time.
        tables.append(staged(found.groupBy("first", "second", "third").agg(F.sum("n").alias("f")).filter(
            F.col("f") >= least), "frequent-triples"))
    return reduce(DataFrame.unionByName, tables)


def _counting_triples(trie: DoubleArrayTrie, passes: int, turn: int):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for at in _positions(batches):
            states = trie.advance(trie.advance(ROOT, at[:-1]), at[1:])
            starts = np.flatnonzero((states[:-1] != DEAD) & (states[1:] != DEAD) & (at[1:-1] % passes == turn))
            # A triple is two accepting states in a row.
            _, found, counts = np.unique(states[starts] << 32 | states[starts + 1],
                                         return_index=True, return_counts=True)
            starts = starts[found]
            yield pa.RecordBatch.from_arrays(
                [pa.array(at[starts]), pa.array(at[starts + 1]), pa.array(at[starts + 2]), pa.array(counts)],
                names=["first", "second", "third", "n"])

    return count


def _cut(words: int, left: str, right: str) -> Column:
    """What cutting a phrase after some words gives: floor(1000000 * a * a / (left * right)), exactly."""
    a, b, c = (f"cast({x} AS decimal(19, 0))" for x in ("a", left, right))
    return F.expr(f"named_struct('score', (1000000 * {a} * {a}) div ({b} * {c}), 'words', {words}, "
                  f"'l', {left}, 'r', {right})")


@tidy
def collocations(docs: DataFrame, least: int = 10, share: int = 50, top: int = 2000,
                 text: str = "text", lang: str = "lang") -> DataFrame:
    """(lang, rank, phrase, a, l, r, n, score): the phrases of two or three words that belong together most.

    Everything is counted per language (null: `und`); null texts count as empty. See `cut_words` for
    words and pieces; phrases lie within pieces. `a` is how often a phrase occurs, at least `least`
    times, and `n` the number of all words. A phrase is cut in two where that gives the lowest score (then
    after the fewest words); `l` and `r` count its parts. A pair is left out if a triple around it
    occurs at least `share` hundredths as often. The `top` phrases by score, count and then text are
    returned. Repeated rows count as often as they occur; an empty table gives no rows.
    """
    docs = docs.select(F.coalesce(F.col(lang).cast("string"), F.lit("und")).alias("lang"),
                       F.coalesce(text, F.lit("")).alias("text"))
    counts = staged(docs.mapInArrow(_count_words, "lang string, word string, n long").groupBy("lang", "word").agg(
        F.sum("n").alias("f")), "word-counts")
    numbered, words = _numbered(docs, counts.filter(F.col("f") >= least))
    pairs = staged(_frequent_pairs(numbered, least), "frequent-pairs")
    triples = _frequent_triples(numbered, pairs, least)

    def word(place: str) -> DataFrame:
        return words.select(F.col("number").alias(place), "lang", F.col("word").alias(f"{place}_word"),
                            F.col("f").alias(f"{place}_f"))

    around = triples.select("f", F.explode(F.array(
        F.struct("first", "second"), F.struct(F.col("second").alias("first"), F.col("third").alias("second")))
        ).alias("pair")).groupBy("pair.first", "pair.second").agg(F.max("f").alias("longer"))
    of_two = pairs.withColumnRenamed("f", "a").join(around, ["first", "second"], "left").filter(
        f"longer IS NULL OR 100 * longer < {share} * a").join(word("first"), "first").join(
        word("second").drop("lang"), "second").select(
        "lang", F.concat_ws(" ", "first_word", "second_word").alias("phrase"), "a",
        _cut(1, "first_f", "second_f").alias("cut"))
    of_three = triples.withColumnRenamed("f", "a").join(
        pairs.withColumnRenamed("f", "start_f"), ["first", "second"]).join(
        pairs.toDF("second", "third", "end_f"), ["second", "third"]).join(word("first"), "first").join(
        word("second").drop("lang"), "second").join(word("third").drop("lang"), "third").select(
        "lang", F.concat_ws(" ", "first_word", "second_word", "third_word").alias("phrase"), "a",
        F.least(_cut(1, "first_f", "end_f"), _cut(2, "start_f", "third_f")).alias("cut"))

    order = [F.desc("cut.score"), F.desc("a"), "phrase"]
    # The best of each part first, so that no task ranks all phrases of a language.
    best = of_two.unionByName(of_three).withColumn("part", F.pmod(F.xxhash64("phrase"), F.lit(64)))
    for keys in (["lang", "part"], ["lang"]):
        best = best.withColumn("rank", F.row_number().over(Window.partitionBy(*keys).orderBy(*order))).filter(
            F.col("rank") <= top)
    sizes = counts.groupBy("lang").agg(F.sum("f").alias("n"))
    return best.join(F.broadcast(sizes), "lang").select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
