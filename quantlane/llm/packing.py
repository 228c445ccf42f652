"""Packing tokenized documents into sequences of fixed capacity, with certified counts.

Pieces are dealt evenly to partitions, and each partition is packed by best-fit decreasing. Bounds
from dual-feasible functions say how few sequences a partition could need at least. Partitions that
use more than their bound exchange their pieces and are packed again.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quantlane.llm.tables import staged, unused_name
from quantlane.llm.word_ids import load_word_ids

CAPACITY = 4096
#: Pieces that one partition packs together.
PIECES_PER_PARTITION = 100_000
#: How often partitions above their bound exchange pieces.
EXCHANGES = 2


def token_pieces(docs: DataFrame, tokenizer: str, end_id: int, capacity: int = CAPACITY,
                 key: str = "doc_id", text: str = "text") -> DataFrame:
    """Token ids of every document in pieces of at most `capacity` ids.

    Returns (key, piece, start, length, ids). A document is its text's ids and then `end_id`; a null
    text counts as empty. `ids` is binary: little-endian unsigned 32-bit integers. Repeated keys and
    rows stay separate documents.
    """
    schema = docs.select(F.col(key), F.lit(0).alias("piece"), F.lit(0).cast("long").alias("start"),
                         F.lit(0).cast("long").alias("length"), F.lit(b"").alias("ids")).schema

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end = load_word_ids(tokenizer), np.uint32(end_id)
        for batch in batches:
            ids, counts = encoder.encode(batch.column(1))
            ends = np.cumsum(counts)
            ids = np.insert(ids, ends, end)
            counts = counts + 1
            pieces = -(-counts // capacity)
            row = np.repeat(np.arange(len(counts)), pieces)
            piece = np.arange(len(row)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
            start = piece * capacity
            length = np.minimum(counts[row] - start, capacity)
            offsets = np.append(0, np.cumsum(4 * length)).astype(np.int32)
            packed = pa.Array.from_buffers(
                pa.binary(), len(row), [None, pa.py_buffer(offsets), pa.py_buffer(ids)])
            yield pa.RecordBatch.from_arrays(
                [pc.take(batch.column(0), pa.array(row)), pa.array(piece.astype(np.int32)),
                 pa.array(start), pa.array(length), packed], names=schema.names)

    return docs.select(key, text).mapInArrow(cut, schema)


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """The bin of each length and its place there.

    Longest first, each into the fullest bin that has room. Open bins are kept by the room they have
    left; a bit mask of the rooms on offer finds the best one.
    """
    bins = np.empty(len(lengths), dtype=np.int64)
    places = np.empty(len(lengths), dtype=np.int64)
    by_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms, used = 0, 0
    order = np.argsort(-lengths, kind="stable")
    for i, length in zip(order.tolist(), lengths[order].tolist(), strict=True):
        fitting = rooms >> length
        if fitting:
            room = length + (fitting & -fitting).bit_length() - 1
            chosen = by_room[room].pop()
            if not by_room[room]:
                rooms ^= 1 << room
        else:
            room, chosen, used = capacity, used, used + 1
        bins[i], places[i] = chosen, capacity - room
        if room > length:
            by_room[room - length].append(chosen)
            rooms |= 1 << (room - length)
    return bins, places


def least_bins(lengths: np.ndarray, capacity: int) -> int:
    """A number of bins that no packing can go below.

    The best of two families of dual-feasible functions. One counts lengths over capacity - t as
    full, drops those under t and keeps the rest; the other rounds lengths down to steps of
    capacity / k, except for exact multiples of capacity / (k + 1).
    """
    count = np.bincount(lengths, minlength=capacity + 1)
    size = np.arange(capacity + 1)
    many = np.append(0, np.cumsum(count))
    total = np.append(0, np.cumsum(count * size))
    t = np.arange(capacity // 2 + 1)
    kept = total[capacity - t + 1] - total[t]
    best = int((many[-1] - many[capacity - t + 1] + -(-kept // capacity)).max())
    for k in range(1, 21):
        scaled = size * (k + 1)
        steps = np.where(scaled % capacity == 0, size * k, scaled // capacity * capacity)
        best = max(best, -(-int((count * steps).sum()) // (capacity * k)))
    return best


def pack(pieces: DataFrame, capacity: int = CAPACITY, length: str = "length",
         per_partition: int = PIECES_PER_PARTITION) -> DataFrame:
    """Every piece with `sequence_id` and its `offset` there, using as few sequences as it can.

    Lengths must be from 1 to `capacity`. Pieces of one sequence follow each other without gaps.
    Input columns called sequence_id or offset are replaced. An empty input gives an empty result.
    """
    pieces = pieces.drop("sequence_id", "offset")
    placed = pieces.select("*", F.lit(0).cast("long").alias("sequence_id"),
                           F.lit(0).cast("long").alias("offset"))
    excess = unused_name(placed, "excess")
    schema = placed.select("*", F.lit(0).cast("long").alias(excess)).schema

    def packed_in_round(df: DataFrame, turn: int) -> DataFrame:
        def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            batches = [x for x in batches if x.num_rows]
            if not batches:
                return
            table = pa.Table.from_batches(batches)
            lengths = table.column(length).to_numpy().astype(np.int64)
            bins, places = best_fit_decreasing(lengths, capacity)
            first = (turn << 56) + (TaskContext.get().partitionId() << 32)
            above = bins.max() + 1 - least_bins(lengths, capacity)
            for name, values in (("sequence_id", first + bins), ("offset", places),
                                 (excess, np.full(len(bins), above))):
                table = table.append_column(name, pa.array(values))
            yield from table.to_batches()

        partitions = max(1, -(-df.count() // per_partition))
        return staged(df.repartition(partitions).mapInArrow(fill, schema), "packed")

    done = packed_in_round(pieces, 0)
    for turn in range(1, EXCHANGES + 1):
        above = done.filter(F.col(excess) > 0)
        partition = F.shiftright("sequence_id", 32)
        before = above.groupBy(partition).agg(F.countDistinct("sequence_id").alias("n")).agg(
            F.count("*"), F.sum("n")).first()
        if before[0] < 2:
            break
        again = packed_in_round(above.select(pieces.columns), turn)
        if again.select("sequence_id").distinct().count() >= before[1]:
            break
        done = done.filter(F.col(excess) == 0).unionByName(again)
    return done.drop(excess)
