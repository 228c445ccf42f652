"""One function per job over a folder of text, embedding and page tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quantlane.llm import (
    bpe,
    exact_topk,
    fingerprints,
    line_dedup,
    multi_index,
    packing,
    phrases,
    quality,
    shingle_join,
    token_files,
    toxicity,
    url_rules,
    whitening,
)
from quantlane.llm.labelled import fold
from quantlane.llm.tables import new_folder, read_table, staged, tokenizer_file

BYTE_BPE = "byte_bpe_50k.json"
WORD_BPE = "word_bpe_49k.json"
END_ID = 1
URL_RULES = [
    ("org/", "allow"),
    ("example.org/es/", "block"),
    ("example.org/en/1", "block"),
    ("com/fr/", "allow"),
    ("com/de/", "block"),
]


def held_out_quality() -> Column:
    """Whether a row's quality label is kept for tests: a fifth of all keys."""
    return F.coalesce(fold("doc_id", 5) == 0, F.lit(False))


def held_out_toxicity() -> Column:
    """Whether a row's toxicity label is kept for tests: a third of all keys."""
    return F.coalesce(fold("doc_id", 3) == 1, F.lit(False))


def bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Token count and digests of ids and decoded text of every document.

    Comparing the digests with those of another tokenizer shows whether a corpus would be encoded
    the same way.
    """
    path = tokenizer_file(BYTE_BPE)
    docs = read_table(spark, folder, "documents")
    encoded = docs.select("doc_id", bpe.encode("text", path).alias("ids"))
    decoded = encoded.withColumn("decoded", bpe.decode("ids", path))
    return decoded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where every piece of every document lies in training sequences of 4096 tokens."""
    pieces = packing.token_pieces(
        read_table(spark, folder, "documents"), tokenizer_file(WORD_BPE), END_ID)
    digests = pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"))
    return packing.pack(staged(digests, "pieces"))


def token_file_contents(spark: SparkSession, folder: str) -> DataFrame:
    """Place, length and checksum of every document, as read back from token files just written."""
    path = new_folder(spark, "token-files")
    token_files.write_token_files(
        read_table(spark, folder, "documents"), path, tokenizer_file(WORD_BPE), END_ID)
    found = token_files.read_token_files(spark, path)
    return found.select("doc_id", "start", (F.length("ids") / 4).cast("long").alias("n_tokens"),
                        F.crc32("ids").alias("ids_crc32"))


def judged_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page may be crawled, and the rule that decides it."""
    rules = spark.createDataFrame(URL_RULES, "rule string, verdict string")
    pages = read_table(spark, folder, "pages").select("page_id", "url")
    return url_rules.judge_urls(pages, rules).drop("url")


def near_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest other vectors found for every twentieth id, by inner product."""
    return multi_index.nearest_neighbours(
        read_table(spark, folder, "embeddings"), F.col("id") % 20 == 0, k=20)


def best_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 5 other vectors with the highest whole-number inner product for every fiftieth id."""
    return exact_topk.top_k(read_table(spark, folder, "embeddings"), F.col("id") % 50 == 0, k=5)


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is of good quality; a fifth of the labels is held out for tests."""
    docs = read_table(spark, folder, "documents")
    model = quality.fit_quality(docs, read_table(spark, folder, "labels"), ~held_out_quality())
    scored = docs.select("doc_id", held_out_quality().alias("held_out"),
                         quality.quality_score("text", model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.3).cast("int"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is toxic; a third of the labels is held out for tests."""
    docs = read_table(spark, folder, "documents")
    model = toxicity.fit_toxicity(docs, read_table(spark, folder, "labels"), ~held_out_toxicity())
    scored = docs.select("doc_id", held_out_toxicity().alias("held_out"),
                         toxicity.toxicity_score("text", model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.7).cast("int"))


def documents_without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its text as it stays after removing runs of lines that came earlier."""
    docs = read_table(spark, folder, "documents")
    return line_dedup.remove_repeated_lines(docs).withColumn("kept_chars", F.length("text"))


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near copies that each document belongs to, by its four-word shingles."""
    return shingle_join.similar_documents(read_table(spark, folder, "documents"), words=4, percent=85)


def whitened_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding in the coordinates of the eight strongest components, with unit variance."""
    return whitening.whiten(read_table(spark, folder, "embeddings"))


def common_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The 2000 phrases of each language whose words belong together most."""
    return phrases.collocations(read_table(spark, folder, "documents"))


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of every document and of a text with its last third replaced, and how close they are."""
    found = fingerprints.compare_with_edits(read_table(spark, folder, "documents"))
    return found.select(
        "doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"),
        fingerprints.as_text("fingerprint").alias("fingerprint"),
        fingerprints.as_text("edited_fingerprint").alias("edited_fingerprint"), "near_edited", "near_next")
