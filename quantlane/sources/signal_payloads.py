"""Saved signal payloads: write per-run documents, read them back as rows.

Documents are parsed with ``try_parse_json`` into a variant, so a broken
document yields null (and is set aside) instead of failing the read, and
numbers written as strings are cast to their declared type field by field.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Declared types of the fields read from each signal element.
SIGNAL_TYPES = (
    ("ticker", "string"),
    ("spot", "double"),
    ("direction", "string"),
    ("contract", "string"),
    ("confidence", "double"),
    ("option_entry", "double"),
    ("option_target", "double"),
    ("option_stop", "double"),
    ("lot_size", "int"),
)
PLAN_TYPES = (
    ("required_lots", "int"),
    ("required_qty", "bigint"),
    ("capital_required", "double"),
    ("gross_profit", "double"),
    ("total_taxes_fees", "double"),
    ("net_profit", "double"),
)


def _parsed(runs: DataFrame) -> DataFrame:
    """Adds ``_doc``, null unless the payload is exactly one JSON value.

    The parser stops after the first value and ignores the rest of the text.
    So the payload becomes the first of two elements of an array; the second,
    a hash of the payload, is only found there when the payload before it is
    one whole value.
    """
    mark = F.xxhash64("payload")
    pair = F.try_parse_json(F.concat(F.lit("["), F.col("payload"), F.lit(","), mark.cast("string"), F.lit("]")))
    whole = (F.size("_pair") == 2) & (F.try_variant_get(F.get("_pair", F.lit(1)), "$", "bigint") == mark)
    return runs.withColumn("_pair", F.try_variant_get(pair, "$", "array<variant>")).withColumn(
        "_doc", F.when(whole, F.get("_pair", F.lit(0)))).drop("_pair")


def quarantined_payloads(runs: DataFrame) -> DataFrame:
    """payload_id, written_at and reason of documents that are not valid JSON."""
    return _parsed(runs).where(F.col("_doc").isNull()).select(
        "payload_id", "written_at", F.lit("invalid_json").alias("reason")
    )


def _get(v, path: str, typ: str):
    return F.try_variant_get(v, path, typ)


def signals_json_scan(runs: DataFrame) -> DataFrame:
    """One row per signal of every valid document; one all-null row for an empty document."""
    doc = _parsed(runs).where(F.col("_doc").isNotNull())
    doc = doc.select(
        "payload_id",
        _get(F.col("_doc"), "$.meta.timestamp_ist", "string").alias("timestamp_ist"),
        _get(F.col("_doc"), "$.signals", "array<variant>").alias("_signals"),
    )
    rows = doc.select("payload_id", "timestamp_ist", F.posexplode_outer("_signals").alias("position", "_s"))
    s = F.col("_s")
    return rows.select(
        "payload_id", "timestamp_ist", F.col("position").cast("int").alias("position"),
        *[_get(s, f"$.{name}", typ).alias(name) for name, typ in SIGNAL_TYPES],
        *[_get(s, f"$.execution_plan.{name}", typ).alias(name) for name, typ in PLAN_TYPES],
    )


def write_run_documents(payloads: DataFrame, path: str) -> None:
    """Overwrite each run's document in place, one document per line.

    Documents are partitioned by run date and run (``run_date=<yyyy-mm-dd>/
    run_id=<id>``), so a rewrite replaces exactly the runs it covers and every
    document keeps its run.
    """
    (payloads.select("run_date", "run_id", F.col("payload").alias("value"))
     .repartition("run_date", "run_id")
     .write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic")
     .partitionBy("run_date", "run_id")
     .text(path))


def write_json_lines(df: DataFrame, path: str) -> None:
    """Write a large result as plain JSON lines, replacing the previous output."""
    df.write.mode("overwrite").json(path)
