"""Compressed token files: canonical Huffman codes over ids, decodable in independent blocks.

A folder of token files is a Parquet table, so writes commit as a whole and any store works. One row
holds a run of documents: their keys and id counts, the coded ids as one bit string, and the bit
offset of every block of 512 ids. Code lengths come from the counts over the whole corpus and are
limited, so a decoder needs one table lookup per id. The lengths lie beside the runs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quantlane.llm.tables import staged
from quantlane.llm.word_ids import load_word_ids

#: Ids between two bit-offset checkpoints.
BLOCK = 512
#: Longest code in bits; grows only for vocabularies that need more.
CODE_BITS = 16
#: Ids coded together in one row, except where a single document is longer.
RUN_IDS = 1_000_000
#: Documents in one range of keys, which one task tokenizes and orders.
DOCUMENTS_PER_RANGE = 10_000


def code_lengths(counts: np.ndarray, limit: int) -> np.ndarray:
    """Optimal prefix-code lengths of at most `limit` bits (package-merge); 0 for unused ids."""
    used = np.flatnonzero(counts)
    lengths = np.zeros(len(counts), dtype=np.uint8)
    if len(used) < 2:
        lengths[used] = 1
        return lengths
    order = used[np.argsort(counts[used], kind="stable")]
    coins, packages, levels = counts[order].astype(np.int64), np.empty(0, dtype=np.int64), []
    for _ in range(limit):
        values = np.concatenate((coins, packages))
        by_value = np.argsort(values, kind="stable")
        levels.append(by_value < len(coins))
        values = values[by_value]
        packages = values[:len(values) // 2 * 2].reshape(-1, 2).sum(axis=1)
    taken = 2 * len(coins) - 2
    for is_coin in reversed(levels):
        own = int(is_coin[:taken].sum())
        lengths[order[:own]] += 1
        taken = 2 * (taken - own)
    return lengths


class HuffmanCode:
    """The canonical code for given lengths: shorter codes first, then smaller ids."""

    def __init__(self, lengths: np.ndarray):
        self.lengths = lengths.astype(np.uint64)
        self.bits = max(int(lengths.max(initial=1)), 1)
        used = np.flatnonzero(lengths)
        order = used[np.lexsort((used, lengths[used]))]
        spans = np.uint64(1) << (np.uint64(self.bits) - self.lengths[order])
        firsts = np.cumsum(spans) - spans
        self.codes = np.zeros(len(lengths), dtype=np.uint64)
        self.codes[order] = firsts >> (np.uint64(self.bits) - self.lengths[order])
        self._table = np.zeros(1 << self.bits, dtype=np.uint32)
        self._table[:int(spans.sum())] = np.repeat(order, spans.astype(np.int64))

    def encode(self, ids: np.ndarray) -> tuple[bytes, np.ndarray]:
        """The ids' codes as a bit string, and the bit offset of every block."""
        size = self.lengths[ids]
        ends = np.cumsum(size)
        starts = ends - size
        words = (starts >> np.uint64(6)).astype(np.int64)
        over = (starts & np.uint64(63)).astype(np.int64) + size.astype(np.int64) - 64
        codes = self.codes[ids]
        out = np.zeros(int(ends[-1] >> np.uint64(6)) + 1, dtype=np.uint64)
        fits = np.where(over <= 0, codes << np.maximum(-over, 0).astype(np.uint64),
                        codes >> np.maximum(over, 0).astype(np.uint64))
        first = np.flatnonzero(np.append(True, words[1:] != words[:-1]))
        out[words[first]] = np.bitwise_or.reduceat(fits, first)
        split = np.flatnonzero(over > 0)
        out[words[split] + 1] |= codes[split] << (64 - over[split]).astype(np.uint64)
        return out.astype(">u8").tobytes(), starts[::BLOCK].astype(np.int64)

    def decode(self, packed: bytes, checkpoints: np.ndarray, count: int) -> np.ndarray:
        """The `count` ids of a bit string; all blocks advance together, one id per step."""
        words = np.append(np.frombuffer(packed, dtype=">u8").astype(np.uint64), np.zeros(2, np.uint64))
        at = checkpoints.astype(np.uint64)
        out = np.empty((len(at), BLOCK), dtype=np.uint32)
        last, one, edge = np.uint64(len(words) - 2), np.uint64(1), np.uint64(63)
        for step in range(min(BLOCK, count)):
            word = np.minimum(at >> np.uint64(6), last).astype(np.int64)
            shift = at & edge
            window = (words[word] << shift) | (words[word + 1] >> one >> (edge - shift))
            ids = self._table[(window >> np.uint64(64 - self.bits)).astype(np.int64)]
            out[:, step] = ids
            at = at + self.lengths[ids]
        return out.reshape(-1)[:count]


def _ordered_ids(docs: DataFrame, tokenizer: str, end_id: int) -> DataFrame:
    """(range, start, key, ids): ids per document in key order; `start` counts within the range."""
    docs = docs.toDF("key", "text")
    schema = f"range int, start long, key {docs.schema['key'].dataType.simpleString()}, ids binary"

    def ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, seen = load_word_ids(tokenizer), 0
        for batch in batches:
            found, counts = encoder.encode(batch.column(1))
            found = np.insert(found, np.cumsum(counts), np.uint32(end_id))
            ends = np.cumsum(counts + 1)
            packed = pa.Array.from_buffers(
                pa.binary(), len(counts),
                [None, pa.py_buffer(np.append(0, 4 * ends).astype(np.int32)), pa.py_buffer(found)])
            number = np.full(len(counts), TaskContext.get().partitionId(), dtype=np.int32)
            yield pa.RecordBatch.from_arrays(
                [pa.array(number), pa.array(seen + ends - counts - 1), batch.column(0), packed],
                names=["range", "start", "key", "ids"])
            seen += int(ends[-1]) if len(ends) else 0

    ranges = max(1, -(-docs.count() // DOCUMENTS_PER_RANGE))
    # The text splits ranges where many documents share one key.
    ranged = docs.repartitionByRange(ranges, "key", F.xxhash64("text"))
    return ranged.sortWithinPartitions("key").mapInArrow(ids, schema)


def _count_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often each id occurs in a partition."""
    total = np.zeros(0, dtype=np.int64)
    for batch in batches:
        for ids in batch.column(0).to_pylist():
            counts = np.bincount(np.frombuffer(ids, dtype="<u4"), minlength=len(total))
            counts[:len(total)] += total
            total = counts
    used = np.flatnonzero(total)
    yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], names=["id", "n"])


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int,
                      key: str = "doc_id", text: str = "text") -> None:
    """Tokenize every document and write token files in ascending key order to a new folder.

    A document is its text's ids and then `end_id`; a null text counts as empty. Null keys come
    first and repeated keys stay separate documents. An empty table gives files without runs.
    """
    spark = docs.sparkSession
    ordered = staged(_ordered_ids(docs.select(key, text), tokenizer, end_id), "token-ids")
    # One row per id of the vocabulary at most.
    counted = ordered.select("ids").mapInArrow(_count_ids, "id long, n long").groupBy("id").agg(
        F.sum("n").alias("n")).toPandas()
    counts = np.zeros(int(counted["id"].max()) + 1 if len(counted) else 1, dtype=np.int64)
    counts[counted["id"].to_numpy(dtype=np.int64)] = counted["n"].to_numpy(dtype=np.int64)
    lengths = code_lengths(counts, max(CODE_BITS, int(len(counted)).bit_length()))
    spark.createDataFrame([(lengths.tobytes(),)], "lengths binary").coalesce(1).write.parquet(
        f"{path}/code")
    kind = ordered.schema["key"].dataType.simpleString()
    schema = (f"range int, start long, keys array<{kind}>, counts array<long>, "
              "checkpoints array<long>, bits binary")

    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        code = HuffmanCode(lengths)
        for batch in batches:
            numbers, starts = batch.column(0).to_numpy(), batch.column(1).to_numpy()
            packed = batch.column(3).to_pylist()
            sizes = np.fromiter(map(len, packed), dtype=np.int64, count=len(packed)) // 4
            i = 0
            while i < len(packed):
                # Rows that follow each other in one range, up to the size of a run.
                room = np.searchsorted(np.cumsum(sizes[i:]), RUN_IDS, side="right")
                joined = (numbers[i + 1:] == numbers[i]) & (starts[i + 1:] == starts[i:-1] + sizes[i:-1])
                stop = np.flatnonzero(~joined)
                j = i + max(1, min(int(room), int(stop[0]) + 1 if len(stop) else len(packed)))
                bits, checkpoints = code.encode(np.frombuffer(b"".join(packed[i:j]), dtype="<u4"))
                keys = batch.column(2).slice(i, j - i)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(numbers[i:i + 1]), pa.array(starts[i:i + 1]),
                     pa.ListArray.from_arrays(pa.array([0, j - i], pa.int32()), keys),
                     pa.array([sizes[i:j]]), pa.array([checkpoints]), pa.array([bits])],
                    names=["range", "start", "keys", "counts", "checkpoints", "bits"])
                i = j

    ordered.mapInArrow(runs, schema).write.option("compression", "none").parquet(f"{path}/runs")


def read_token_files(spark: SparkSession, path: str, key: str = "doc_id") -> DataFrame:
    """Every document of a folder of token files: (key, start, ids).

    `start` is the number of ids of all documents before it. `ids` is binary: little-endian unsigned
    32-bit integers.
    """
    lengths = np.frombuffer(spark.read.parquet(f"{path}/code").first()[0], dtype=np.uint8)
    runs = spark.read.parquet(f"{path}/runs")
    kind = runs.schema["keys"].dataType.elementType.simpleString()

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        code = HuffmanCode(lengths)
        for batch in batches:
            for i, run in enumerate(batch.select(["range", "start", "counts", "checkpoints", "bits"]
                                                 ).to_pylist()):
                counts = np.array(run["counts"], dtype=np.int64)
                ends = np.cumsum(counts)
                ids = code.decode(run["bits"], np.array(run["checkpoints"]), int(ends[-1]))
                packed = pa.Array.from_buffers(
                    pa.binary(), len(counts),
                    [None, pa.py_buffer(np.append(0, 4 * ends).astype(np.int32)), pa.py_buffer(ids)])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(counts), run["range"], dtype=np.int32)),
                     batch.column("keys")[i].values, pa.array(run["start"] + ends - counts), packed],
                    names=["range", "key", "start", "ids"])

    # One row per range of keys: a ten-thousandth of the documents, in three numbers.
    sizes = runs.groupBy("range").agg(
        F.sum(F.aggregate("counts", F.lit(0).cast("long"), lambda a, x: a + x)).alias("n"))
    before = sizes.selectExpr(
        "range", "coalesce(sum(n) OVER (ORDER BY range ROWS BETWEEN UNBOUNDED PRECEDING "
                 "AND 1 PRECEDING), 0) AS before")
    found = runs.mapInArrow(documents, f"range int, key {kind}, start long, ids binary")
    return found.join(F.broadcast(before), "range").select(
        F.col("key").alias(key), (F.col("start") + F.col("before")).alias("start"), "ids")
