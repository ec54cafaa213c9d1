"""Turns raw documents into tokenised training text.

``run(spark, root)`` takes the documents table through STAGES in order: poorly
written documents go, then toxic ones, then all but one of each group of
near-duplicates, then those that repeat benchmark passages; the rest is encoded.
Every stage writes its documents before the next one reads them, so a lost
executor repeats at most one stage.

A stage is a function (spark, docs, root) -> documents. All but the last keep the
columns of ``docs``, whatever they are besides doc_id and text. Documents with
NULL or empty texts are judged like any other text without words. ``root`` also
holds the labels and the benchmark that stages use.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmark.llm import decontaminate, jobs, pieces, quality, simhash, toxicity
from shelfmark.llm.storage import materialize


def keep_fair_quality(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that are more likely fairly written than poor."""
    grade = quality.grade(F.col("text"), jobs.quality_model(spark, root))
    return docs.where(quality.reaches(grade["tails"], 0) >= 0.5)


def keep_civil(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents with a toxicity below 0.7."""
    return docs.where(toxicity.toxicity(F.col("text"), jobs.toxicity_lexicon(spark, root)) < 0.7)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Of each group of near-duplicates, the row with the smallest id.

    Exactly one row stays, also where rows share an id or have none; one without
    an id stays only if the whole group has none.
    """
    rows, key = _with_row_key(docs)
    groups = materialize(simhash.near_duplicates(rows, id_col=key, shingle_words=4, max_bits=4)
                         .select(F.col("doc_id").alias(key), "component_id")
                         .join(rows.select(key, "doc_id"), key), "groups")
    first = groups.groupBy("component_id").agg(
        F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", key)).alias("first"))
    dropped = groups.join(first.select(f"first.{key}"), key, "left_anti")
    return _without(rows, dropped, key).drop(key)


def drop_contaminated(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents of which benchmark passages are less than a twentieth.

    Each row is judged by its own text, also where rows share an id or have none.
    """
    rows, key = _with_row_key(docs)
    found = decontaminate.find_benchmark(rows, spark.read.parquet(f"{root}/benchmark.parquet"), id_col=key)
    dropped = found.where(decontaminate.is_contaminated(F.size("hit_positions"), F.col("n_words")))
    return _without(rows, dropped.select(F.col("doc_id").alias(key)), key).drop(key)


def encode(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Adds ``token_ids``, the SentencePiece ids of the text."""
    return pieces.encode(docs, jobs.default_model_file())


def _with_row_key(docs: DataFrame) -> tuple[DataFrame, str]:
    """``docs``, written with a column that numbers its rows, and that column's name."""
    key = "row_key".ljust(max(map(len, docs.columns)) + 1, "_")  # longer than every other name
    return materialize(docs.withColumn(key, F.monotonically_increasing_id()), "rows"), key


def _without(docs: DataFrame, dropped: DataFrame, key: str) -> DataFrame:
    """``docs`` but for the keys in ``dropped``, written first so that a short list is joined without moving texts."""
    return docs.join(materialize(dropped.select(key), "dropped"), key, "left_anti").select(
        *[f"`{name}`" for name in docs.columns])


STAGES = [
    ("quality", keep_fair_quality),
    ("toxicity", keep_civil),
    ("near-duplicates", keep_one_of_each_group),
    ("decontamination", drop_contaminated),
    ("tokens", encode),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    docs = spark.read.parquet(f"{root}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, root), name)
    return docs
