"""Removing runs of lines that an earlier document, or the same one, already has.

Lines end at line breaks and at full stops followed by a space; blank lines belong to the line before
them. A run is long enough to go if it has a least number of characters. Every line of such a run lies
in a passage within it that is just long enough: one that would be too short without its last line, or
without its first. So all these passages of the corpus are hashed, and each is cut from all places but its
first. That removes exactly the lines of runs that came earlier, without comparing documents.
Everything is DataFrame expressions; a passage with any number of copies costs one small row for each.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quantlane.llm.tables import discard, staged, tidy

#: Characters that a repeated run must have to be removed.
LEAST_CHARACTERS = 100
#: A passage is frequent with more than one in so many of all passages, so there are fewer such ones.
FREQUENT = 1000

#: Stands after each line; texts that lose lines lose their own characters 1E too.
_END = "\x1e"
_SPACE = " \t\n\x0b\f\r"
#: White space that ends a line, from its first character on.
_BREAK = r"\s(?<!\s\s)(?:(?<=\n|[.] )|\s*\n)\s*"


def _without_ends(text: Column | str) -> Column:
    return F.replace(text, F.lit(_END), F.lit(""))


def _passages(texts: DataFrame, least: int) -> DataFrame:
    """(hash, doc, version, at, lines): passages just long enough, their first line and number of lines.

    Each line counts with one character for its end, whatever white space follows it.
    """
    plain = texts.select("doc", "version", F.regexp_replace(
        F.btrim(_without_ends("text"), F.lit(_SPACE)), _BREAK, _END).alias("text"))
    # Read backwards, a text shows the passages that are just long enough from their last line on.
    ways = F.array(
        F.struct(F.lit(None).cast("int").alias("last"), F.concat("text", F.lit(_END)).alias("text")),
        F.struct((F.length("text") - F.length(_without_ends("text"))).alias("last"),
                 F.concat(F.reverse("text"), F.lit(_END)).alias("text")))
    line = f"[^{_END}]*{_END}"
    found = plain.select("doc", "version", F.explode(ways).alias("way")).select(
        "doc", "version", "way.last", F.posexplode(F.regexp_extract_all(
            "way.text", F.lit(f"(?s)(?=(.{{{least - 1}}}{line})){line}"), F.lit(1))).alias("pos", "passage"))
    # Those that are just long enough both ways were found forwards.
    found = found.filter(F.col("last").isNull() | (
        F.length("passage") - F.instr("passage", _END) >= least)).withColumn(
        "lines", F.length("passage") - F.length(_without_ends("passage")))
    return found.select(F.xxhash64("passage", F.col("last").isNull()).alias("hash"), "doc", "version",
                        F.coalesce(F.col("last") - F.col("pos") - F.col("lines") + 1, "pos").alias("at"), "lines")


def _joined_by_hash(passages: DataFrame, known: DataFrame) -> DataFrame:
    """Passages with what `known` says of their hash, for the hashes it has.

    Frequent ones are fewer than `FREQUENT`, so they go to every task instead of gathering their
    passages in one.
    """
    frequent = F.broadcast(known.filter("frequent"))
    others = passages.join(frequent.select("hash"), "hash", "left_anti")
    return others.join(known.filter("NOT frequent"), "hash").unionByName(passages.join(frequent, "hash"))


def _other_lines(text: Column, cut: Column) -> Column:
    """The text without the lines at the places in `cut`."""
    ended = F.regexp_replace(F.ltrim(_without_ends(text), F.lit(_SPACE)), _BREAK, "$0" + _END)
    # The outer transform binds the lines once; otherwise each step would split the text again.
    return F.transform(F.array(F.split(ended, _END)), lambda lines: F.array_join(F.transform(
        F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), cut), lambda i: F.get(lines, i)), ""))[0]


@tidy
def _later_copies(texts: DataFrame, least: int) -> DataFrame:
    """(doc, version, cut): places of the lines to remove from each text that has any."""
    passages = staged(_passages(texts, least), "passages")
    repeated = staged(passages.groupBy("hash").count().filter("count > 1").withColumn(
        "frequent", F.col("count") * FREQUENT > passages.count()).drop("count"), "repeated-hashes")
    common = staged(_joined_by_hash(passages, repeated), "repeated-passages")
    discard("passages")
    first = common.groupBy("hash", "frequent").agg(F.min(F.struct("doc", "version", "at")).alias("first"))
    later = _joined_by_hash(common.drop("frequent"), first).filter(
        "NOT (doc <=> first.doc AND version = first.version AND at = first.at)")
    # A text has at most two such passages for each of its lines.
    runs = later.groupBy("doc", "version").agg(F.collect_set(F.struct("at", "lines")).alias("runs"))
    return runs.select("doc", "version", F.expr(
        "array_distinct(flatten(transform(runs, x -> sequence(x.at, x.at + x.lines - 1))))").alias("cut"))


def remove_repeated_lines(docs: DataFrame, least: int = LEAST_CHARACTERS,
                          key: str = "doc_id", text: str = "text") -> DataFrame:
    """All rows and columns of `docs`, with later copies of repeated runs cut from the text.

    A run is one line or several in a row with at least `least` characters together. Its first place,
    by key and then by position, stays, so exact copies of a document lose all their text. A copy may
    overlap the first place: of a line repeated many times in a row, one stays. Null and empty texts stay
    as they are; texts that lose lines lose white space at their start too. Rows that repeat both key and
    text count as one document. Other columns, whatever their names, pass through unchanged.
    """
    cut = _later_copies(docs.filter(F.length(text) >= least - 1).select(
        F.col(key).alias("doc"), F.xxhash64(text).alias("version"), F.col(text).alias("text")), least)
    rows = docs.select(F.struct("*").alias("row")).select(
        "row", F.xxhash64(f"row.{text}").alias("own"), F.col(f"row.{text}").alias("text"))
    joined = rows.join(cut, F.col(f"row.{key}").eqNullSafe(F.col("doc")) & (F.col("own") == F.col("version")), "left")
    left = F.when(F.col("cut").isNull(), F.col("text")).otherwise(_other_lines(F.col("text"), F.col("cut")))
    return joined.select(*[(left if c == text else F.col(f"row.`{c}`")).alias(c) for c in docs.columns])
