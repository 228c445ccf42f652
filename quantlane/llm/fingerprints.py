"""Fingerprints of documents that tell how much of one text is contained in another.

A fingerprint holds every shingle hash below a fixed threshold, so it grows with its text. Fingerprints of
parts merge into that of the whole, and a short text can be found within a long one, which sketches of fixed
size miss. Everything is column expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from quantlane.llm.tables import staged

#: Words in a shingle, bits of its hash, and how many hashes there are for each one kept.
WORDS, BITS, ONE_IN = 5, 40, 6

_SPACE = r" \t\n\x0B\f\r"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def _bound(value: Column, body) -> Column:
    """`body(value)` with the value computed once for each row."""
    return F.transform(F.array(value), body)[0]


def fingerprint(text: Column | str, words: int = WORDS, one_in: int = ONE_IN) -> Column:
    """The sorted distinct hashes, below the threshold, of the runs of `words` words of a text.

    Words are what ASCII white space separates, with A-Z lowered. A text with fewer words is one run. A text
    of which no hash is below the threshold keeps its smallest one, so short texts can be told apart. Null
    texts and those without words have no hashes.
    """
    text = F.col(text) if isinstance(text, str) else text
    found = F.filter(F.split(F.translate(F.coalesce(text, F.lit("")), _UPPER, _LOWER), f"[{_SPACE}]+"),
                     lambda word: word != "")
    threshold = F.lit((1 << BITS) // one_in)

    def below(hashes: Column) -> Column:
        return F.when(F.exists(hashes, lambda x: x < threshold), F.array_sort(F.array_distinct(
            F.filter(hashes, lambda x: x < threshold)))).otherwise(F.filter(
                F.array(F.array_min(hashes)), lambda x: x.isNotNull()))

    def runs(hashes: Column) -> Column:
        # Places behind the last word are null, which the hash skips, so a short text is one run.
        starts = F.filter(F.sequence(F.lit(0), F.greatest(F.size(hashes) - words, F.lit(0))),
                          lambda i: i < F.size(hashes))
        return F.transform(starts, lambda i: F.shiftrightunsigned(
            F.xxhash64(*[F.get(hashes, i + k) for k in range(words)]), 64 - BITS))

    return _bound(F.transform(found, lambda word: F.xxhash64(word)), lambda x: _bound(runs(x), below))


def containment(one: Column | str, other: Column | str) -> Column:
    """How much of the smaller fingerprint's text the other one holds, from 0 to 1; 1 if both are empty."""
    smaller = F.least(F.size(one), F.size(other))
    return F.when(smaller > 0, F.size(F.array_intersect(one, other)) / smaller).otherwise(
        (F.size(one) == F.size(other)).cast("double"))


def merged(one: Column | str, other: Column | str) -> Column:
    """The fingerprint of two texts together, but for runs of words across their border."""
    both = F.array_sort(F.array_union(one, other))
    below = F.filter(both, lambda x: x < (1 << BITS) // ONE_IN)
    return F.when(F.size(below) > 0, below).otherwise(F.slice(both, 1, 1))


def as_text(hashes: Column | str) -> Column:
    """A fingerprint as one string with ten hexadecimal digits for each hash."""
    return F.array_join(F.transform(hashes, lambda x: F.lpad(F.lower(F.hex(x)), BITS // 4, "0")), "")


def _row() -> Column:
    return F.struct("id", F.xxhash64("text").alias("version")).alias("row")


def _followed(texts: DataFrame) -> DataFrame:
    """(row, before, size): the row before each one by falling id, and the length of its text.

    The first row follows the last one. Only ids and lengths are sorted, each part of their range by itself;
    the parts' ends are then joined up.
    """
    order = [F.desc_nulls_last("row.id"), F.asc("row.version")]
    rows = texts.select("row", F.length("text").alias("size")).distinct().repartitionByRange(*order)
    rows = staged(rows.withColumn("part", F.spark_partition_id()), "ordered-rows")
    within = Window.partitionBy("part").orderBy(*order)
    own = F.struct("row", "size")
    rows = rows.select("part", own.alias("own"), F.lag(own).over(within).alias("before"),
                       F.lead(own).over(within).isNull().alias("last"))
    # One row for each part.
    ends = rows.filter("last").select("part", "own")
    parts = Window.orderBy("part")
    ends = ends.select("part", F.coalesce(F.lag("own").over(parts), F.last("own").over(
        parts.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))).alias("end"))
    return rows.join(F.broadcast(ends), "part").withColumn("before", F.coalesce("before", "end")).select(
        "own.row", F.col("before.row").alias("before"), F.col("before.size").alias("size"))


def compare_with_edits(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, n_chars, edited, fingerprint, edited_fingerprint, near_edited, near_next) of every document.

    The edited text has its last third, floor(n_chars / 3) characters, replaced by the first as many of the next
    document by falling key, or by all of it if that is shorter; the first document follows the last.
    `near_edited` and `near_next` say how much the fingerprints of the text and of the edited text, or
    of the next document, contain of each other. Null texts count as empty. Null keys come last, and equal
    keys in any fixed order; rows that repeat both key and text are one document, returned each time.
    """
    texts = docs.select(F.col(key).alias("id"), F.coalesce(text, F.lit("")).alias("text"))
    texts = texts.select(_row(), "text", fingerprint("text").alias("hashes"))
    starts = texts.join(_followed(texts), "row").select(
        F.col("before").alias("row"), F.expr("left(text, size div 3)").alias("start"),
        F.col("hashes").alias("next_hashes")).dropDuplicates(["row"])
    both = texts.join(starts, "row").withColumn("n_chars", F.length("text").cast("long"))
    both = both.withColumn("edited", F.expr("concat(left(text, cast(n_chars - n_chars div 3 AS int)), start)"))
    both = both.withColumn("edited_hashes", fingerprint("edited"))
    return both.select(
        F.col("row.id").alias(key), "n_chars", "edited", F.col("hashes").alias("fingerprint"),
        F.col("edited_hashes").alias("edited_fingerprint"),
        containment("hashes", "edited_hashes").alias("near_edited"),
        containment("hashes", "next_hashes").alias("near_next"))
