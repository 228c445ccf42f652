"""Joining documents whose sets of word shingles have a high Jaccard similarity, without losing a pair.

Two sets of limited sizes that are similar enough differ in at most d shingles. Cut by hash into more
than d classes, they must agree in a whole class. So each set is indexed by the combination of its
shingles in every class, and only sets that share a combination, or are connected by such, are compared.
Equal sets count as one from the start. Families of sets are compared by short sketches, which rule out
most pairs for certain; whole sets travel only for the pairs that are left.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quantlane.llm.components import components
from quantlane.llm.tables import discard, staged, tidy

#: Sets and bytes of sketches that one block of a family holds.
BLOCK_SETS = 4000
BLOCK_BYTES = 16_000_000
#: 64-bit words of sketches that are compared at once.
WORDS_AT_ONCE = 1 << 20
#: Tells a set's two size groups apart.
_ODD_GROUP = 0x1E3779B97F4A7C15
_NO_PARTNER = np.iinfo(np.int64).max
_REMEMBERED_WORDS = 200_000
#: Documents whose sets one worker holds at once.
_ROWS_AT_ONCE = 1000

_MIX = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9], dtype=np.uint64)


def _in_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, _ROWS_AT_ONCE):
            yield batch.slice(start, _ROWS_AT_ONCE)


class _WordHashes(dict):
    def __missing__(self, word: bytes) -> int:
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value


_word_hashes = _WordHashes()


def _scrambled(values: np.ndarray) -> np.ndarray:
    """Hashes whose high bits depend on every bit of the input."""
    values = (values ^ (values >> np.uint64(31))) * _MIX[0]
    values = (values ^ (values >> np.uint64(29))) * _MIX[1]
    return values ^ (values >> np.uint64(32))


def shingle_set(text: str | None, words: int) -> np.ndarray:
    """Sorted hashes of the distinct runs of `words` words, A-Z lowered.

    Words are what ASCII white space separates. A text with fewer words is one run; without any
    word the set is empty.
    """
    found = (text or "").encode().lower().split()
    if not found:
        return np.empty(0, dtype=np.uint64)
    if len(_word_hashes) > _REMEMBERED_WORDS:
        _word_hashes.clear()
    hashes = np.fromiter(map(_word_hashes.__getitem__, found), dtype=np.uint64, count=len(found))
    size = min(words, len(hashes))
    runs = np.full(len(hashes) - size + 1, size, dtype=np.uint64)
    for i in range(size):
        runs = runs * _MIX[2] + hashes[i:len(hashes) - size + 1 + i]
    return np.unique(_scrambled(runs))


@lru_cache(maxsize=8)
def _size_bounds(percent: int) -> np.ndarray:
    """Least sizes of the size classes. Similar sets lie in the same class or in neighbouring ones."""
    bounds = [1]
    while bounds[-1] < 1 << 40:
        bounds.append(bounds[-1] * 100 // percent + 1)
    return np.array(bounds)


def combinations(shingles: np.ndarray, percent: int) -> np.ndarray:
    """Keys of which any two sets with a similarity of `percent` or more share enough.

    The lowest four bits of a key hold its size group's parity and how many keys of that group are
    enough: one for small sets, more for larger ones, which chance agreements rarely reach.
    """
    bounds = _size_bounds(percent)
    own = int(np.searchsorted(bounds, len(shingles), side="right")) - 1
    keys = []
    for group in (own, own + 1):
        differing = 2 * (int(bounds[group + 1]) - 1) * (100 - percent) // (100 + percent)
        # Spare classes, so that sets agree in enough that are not empty. Sets with more empty
        # classes than that allows index those too.
        enough = 6 if differing >= 60 else 3 if differing >= 20 else 1
        spare = 2 * enough + 2 + differing // 15
        classes = differing + 1 + spare
        at = ((shingles >> np.uint64(32)) * np.uint64(classes)) >> np.uint64(32)
        starts = np.flatnonzero(np.append(True, at[1:] != at[:-1]))
        filled = at[starts]
        combined = np.add.reduceat(_scrambled(shingles), starts)
        label = np.uint64(group << 40)
        found = _scrambled(combined + _scrambled(label + filled))
        if classes - len(filled) > spare + 1 - enough:
            empty = np.setdiff1d(np.arange(classes, dtype=np.uint64), filled)
            found = np.append(found, _scrambled(_scrambled(label + empty)))
        keys.append(found & ~np.uint64(15) | np.uint64(group % 2 << 3 | enough))
    return np.concatenate(keys)


def _long(values: np.ndarray) -> pa.Array:
    return pa.array(values.astype(np.uint64).view(np.int64))


def _sets(docs: DataFrame, words: int) -> DataFrame:
    """(node, shingles): every distinct set among the texts once, packed as 64-bit integers."""
    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _in_parts(batches):
            sets = [shingle_set(x, words) for x in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [_long(np.array([_node(x) for x in sets], dtype=np.uint64)),
                 pa.array([x.tobytes() for x in sets], pa.binary())], names=["node", "shingles"])

    return docs.mapInArrow(packed, "node long, shingles binary").dropDuplicates(["node"])


def _node(shingles: np.ndarray) -> int:
    """One number for a set."""
    return xxhash.xxh3_64_intdigest(shingles.tobytes())


def _sketch(shingles: np.ndarray, group: int, percent: int) -> bytes:
    """For each part of the hash range whether the set has an odd number of shingles in it, as bits.

    Two sets have at least as many differing shingles as their sketches have differing bits. All sets of a
    size group have sketches of the same length, with two to four bits for each shingle.
    """
    bits = max(64, 1 << int(2 * _size_bounds(percent)[group + 1]).bit_length())
    at = ((shingles >> np.uint64(32)) * np.uint64(bits)) >> np.uint64(32)
    return np.packbits(np.bincount(at.astype(np.int64), minlength=bits) & 1).tobytes()


def _members(sets: DataFrame, percent: int) -> DataFrame:
    """(node, odd, size, own, sketch): each set in both size groups that it has combinations of.

    `odd` is the group's parity, and `own` tells whether the set is of the group's own size class.
    """
    def sketched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _in_parts(batches):
            rows = []
            for node, packed in zip(batch.column("node").to_pylist(), batch.column("shingles"), strict=True):
                shingles = np.frombuffer(packed.as_buffer(), dtype=np.uint64)
                own = int(np.searchsorted(_size_bounds(percent), len(shingles), side="right")) - 1
                rows += [(node, group % 2, len(shingles), group == own, _sketch(shingles, group, percent))
                         for group in (own, own + 1)]
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in zip(*rows, strict=True)],
                                                 names=["node", "odd", "size", "own", "sketch"])

    return sets.select("node", "shingles").mapInArrow(
        sketched, "node long, odd long, size long, own boolean, sketch binary")


def _member(node: str, odd: str) -> Column:
    """One number for a set in one of its two size groups."""
    return F.col(node).bitwiseXOR(F.expr(f"{odd} * {_ODD_GROUP}"))


def _near_pairs(table: pa.Table, percent: int, every: bool) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of rows whose sketches allow that the sets are similar, unless their labels are equal.

    Unless `every` pair is wanted, each row is paired only with the smallest such set and with the likest.
    """
    size, own, side, label = (table[c].to_numpy() for c in ("size", "own", "side", "label"))
    sketch = np.frombuffer(b"".join(table["sketch"].to_pylist()), dtype=np.uint64).reshape(len(size), -1)
    largest = np.searchsorted(size, size * 100 // percent, side="right")
    both = side.any() and not side.all()
    # For each row the first partner, and the one with the fewest differing bits before its number.
    first, likest = np.full((2, len(size)), _NO_PARTNER)
    at_once = max(1, WORDS_AT_ONCE // sketch.shape[1])
    left, right, start = [], [], 0
    while start < len(size):
        rows = max(1, at_once // max(1, int(largest[start]) - start))
        end = min(len(size), start + rows)
        row, other = np.arange(start, end)[:, None], np.arange(start, largest[end - 1])
        # Two sets of the smaller size class meet in their own group.
        wanted = (other > row) & (own[row] | own[other]) & (label[row] != label[other])
        if both:
            wanted &= side[row] != side[other]
        i, j = np.nonzero(wanted)
        i, j = i + start, j + start
        for part in range(0, len(i), at_once):
            a, b = i[part:part + at_once], j[part:part + at_once]
            differing = np.bitwise_count(sketch[a] ^ sketch[b]).sum(axis=1, dtype=np.int64)
            near = differing * (100 + percent) <= (size[a] + size[b]) * (100 - percent)
            a, b, differing = a[near], b[near], differing[near] << 32
            if every:
                left.append(a)
                right.append(b)
            else:
                np.minimum.at(first, b, a)
                np.minimum.at(likest, b, differing | a)
                np.minimum.at(likest, a, differing | b)
        start = end
    for partner in (first, likest):
        left.append(np.flatnonzero(partner < _NO_PARTNER))
        right.append(partner[left[-1]] & 0xFFFFFFFF)
    return np.concatenate(left), np.concatenate(right)


def _links(families: DataFrame, sets: DataFrame, percent: int, every: bool) -> DataFrame:
    """Links (a, b) within families among sets with different labels; see `_near_pairs`."""
    def near(table: pa.Table) -> pa.Table:
        table = table.sort_by([("size", "ascending"), ("node", "ascending")])
        a, b = _near_pairs(table, percent, every)
        return pa.table({"a": table["node"].take(pa.array(a)), "b": table["node"].take(pa.array(b))})

    # Large families are cut into blocks, and each pair of blocks is a group of its own.
    blocks = families.groupBy("family").agg(F.ceil(F.greatest(
        F.sum(F.length("sketch")) / BLOCK_BYTES, F.count("*") / BLOCK_SETS)).cast("int").alias("blocks"))
    dealt = families.join(blocks, "family").withColumn(
        "block", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")).withColumn(
        "other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).select(
        "family", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"),
        (F.col("block") > F.col("other")).alias("side"), "node", "size", "own", "label", "sketch")
    pairs = staged(dealt.repartition("family", "low", "high").groupBy("family", "low", "high").applyInArrow(
        near, "a long, b long").select(
            F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(), "near-pairs")
    pairs = pairs.join(sets.toDF("a", "left"), "a").join(sets.toDF("b", "right"), "b")

    def verified(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _in_parts(batches):
            kept = []
            for left, right in zip(batch.column("left"), batch.column("right"), strict=True):
                left = np.frombuffer(left.as_buffer(), dtype=np.uint64)
                right = np.frombuffer(right.as_buffer(), dtype=np.uint64)
                common = len(np.intersect1d(left, right, assume_unique=True))
                kept.append(100 * common >= percent * (len(left) + len(right) - common))
            yield batch.select(["a", "b"]).filter(pa.array(kept, pa.bool_()))

    return pairs.select("a", "b", "left", "right").mapInArrow(verified, "a long, b long")


def _combinations(docs: DataFrame, words: int, percent: int) -> DataFrame:
    """(node, keys): the combinations of every set. Copies that lie together have them once."""
    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _in_parts(batches):
            sets = {_node(x): x for x in (shingle_set(text, words) for text in batch.column("text").to_pylist()) if len(x)}
            if sets:
                keys = [combinations(x, percent) for x in sets.values()]
                offsets = np.append(0, np.cumsum([len(x) for x in keys])).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [_long(np.array(list(sets), dtype=np.uint64)),
                     pa.ListArray.from_arrays(pa.array(offsets), _long(np.concatenate(keys)))], names=["node", "keys"])

    return docs.select("text").mapInArrow(found, "node long, keys array<long>")


def _shared_combinations(profiles: DataFrame) -> DataFrame:
    """(node, first, odd): each set with the smallest one that has a combination in common with it.

    The combinations outweigh the texts, so they are shuffled once: a window needs no join with their counts. The rows
    of a large group of similar sets spread over all its combinations.
    """
    keyed = profiles.select("node", F.explode("keys").alias("key"))
    first = F.min("node").over(Window.partitionBy("key"))
    return keyed.withColumn("first", first).filter("node != first").select(
        "node", "first", F.expr("key >> 3 & 1").alias("odd"))


@tidy
def similar_documents(docs: DataFrame, words: int = 5, percent: int = 80,
                      key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, n_shingles, component_id) of every document.

    Documents are linked when their sets of `words`-word shingles have a Jaccard similarity of
    `percent` hundredths or more; `component_id` is the smallest key that links lead to, the own one
    included. Null and empty texts have no shingles and no links. Repeated keys stay separate rows, and
    null keys never name a component unless all its keys are null.
    """
    docs = docs.select(F.col(key).cast("long").alias("doc"), F.col(text).alias("text"))

    def profile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _in_parts(batches):
            sets = [shingle_set(x, words) for x in batch.column("text").to_pylist()]
            nodes = _long(np.array([_node(x) for x in sets], dtype=np.uint64))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc"), pa.array([len(x) for x in sets], pa.int64()), nodes],
                names=["doc", "n_shingles", "node"])

    # Finding the sets again takes less than storing their combinations next to the shuffled ones.
    shared = staged(_shared_combinations(_combinations(docs, words, percent)).distinct(), "shared-combinations")
    # Spark keeps the plan of a step for a moment, so the shuffle files go after the next step.
    profiles = staged(docs.mapInArrow(profile, "doc long, n_shingles long, node long"), "shingle-counts")
    discard()
    needed = profiles.join(shared.select("node").union(shared.select("first")).distinct(), "node", "left_semi")
    # One document stands for each set; the text may lie in other documents with the same key too.
    keys = needed.groupBy("node").agg(F.min("doc").alias("doc"), F.max(F.col("doc").isNull()).alias("none"))
    texts = docs.join(keys.select("doc").union(keys.filter("none").select(F.lit(None).cast("long"))).distinct()
                      .withColumnRenamed("doc", "wanted"), F.col("doc").eqNullSafe(F.col("wanted")), "left_semi")
    # All texts are shuffled to find these; that is off the disk before their sets, which are larger, are written.
    texts = staged(texts, "wanted-texts")
    # Sets of a size group that share a combination, or are connected by such, are a family.
    families = components(shared.select(_member("node", "odd").alias("a"), _member("first", "odd").alias("b")))
    discard()
    sets = staged(_sets(texts, words), "shingle-sets")
    discard("wanted-texts")
    families = staged(_members(sets, percent).withColumn("member", _member("node", "odd")).join(
        families.toDF("member", "family"), "member").drop("member", "odd"), "families")
    # Few links for each set connect most copies. Then all pairs that are not connected yet are compared.
    labels, links = families.withColumn("label", F.col("node")), None
    for every in (False, False, True):
        found = _links(labels, sets, percent, every)
        links = staged(found if links is None else links.unionByName(found), "shingle-links")
        discard("near-pairs")
        if not every:
            labels = families.join(components(links).toDF("node", "label"), "node", "left").withColumn(
                "label", F.coalesce("label", "node"))
    for name in ("families", "shingle-sets"):
        discard(name)
    nodes = profiles.filter("n_shingles > 0").groupBy("node").agg(F.min("doc").alias("least"))
    connected = nodes.join(components(links), "node", "left").select(
        "node", "least", F.coalesce("component", "node").alias("component"))
    least = connected.groupBy("component").agg(F.min("least").alias("component_id"))
    named = connected.join(least, "component").select("node", "component_id")
    return profiles.join(named, "node", "left").select(
        F.col("doc").alias(key), "n_shingles",
        F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc")).alias("component_id"))
