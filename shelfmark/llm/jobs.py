"""Jobs that apply the training-data operators to the stored tables.

Each takes (spark, root), where ``root`` holds the tables as Parquet, covers
every row of its table and returns one row per input row.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmark.llm import (decontaminate, html_text, near_vectors, pieces, quality, sharding, simhash, storage,
                           token_counts, toxicity, warc, whitening)


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def near_duplicate_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Links and near-duplicate class of every embedding, at a cosine of 0.95 or more."""
    return near_vectors.near_duplicate_vectors(_table(spark, root, "embeddings"), threshold=0.95)


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint and near-duplicate class of every document."""
    return simhash.near_duplicates(_table(spark, root, "documents"))


def benchmark_contamination(spark: SparkSession, root: str) -> DataFrame:
    """Words of every document that repeat benchmark passages, and whether they are a twentieth of it."""
    found = decontaminate.find_benchmark(_table(spark, root, "documents"), _table(spark, root, "benchmark"))
    n_hit = F.size("hit_positions").cast("long")
    return found.select("doc_id", F.col("n_words").cast("long").alias("n_words"), n_hit.alias("n_hit"),
                        F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                        decontaminate.is_contaminated(n_hit, F.col("n_words")).alias("contaminated"))


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """The shard, of 40 with near-equal bytes, and the place in it of every document."""
    placed = sharding.assign_shards(_table(spark, root, "documents"), shards=40)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard",
                         F.col("slot").cast("long").alias("slot"), F.lit(None).cast("int").alias("grown_shard"))


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Write every page to WARC archives, then read the records back from them."""
    read = warc.read_archives(warc.write_archives(_table(spark, root, "pages")))
    return read.where("problem IS NULL").select(
        F.col("record_id").cast("long").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        F.col("refers_to").cast("long").alias("refers_to"))


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every page."""
    return html_text.extract_text(_table(spark, root, "pages")).select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def _labelled(spark: SparkSession, root: str, docs: DataFrame, rows: Column, max_rows: int) -> DataFrame:
    """Texts and labels of about ``max_rows`` labelled documents, chosen by a hash of their ids."""
    labels = storage.bounded_sample(_table(spark, root, "labels").where(rows), F.col("doc_id"), max_rows)
    found = docs.select("doc_id", "text").join(F.broadcast(labels), "doc_id")  # at most about max_rows labels
    return storage.materialize(found, "labelled")


def _held_out(doc_id: Column) -> Column:
    """A third of all documents, by id, from which no toxicity label is learned."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1


def toxicity_lexicon(spark: SparkSession, root: str, max_labelled: int = 20_000) -> toxicity.Lexicon:
    """The lexicon learned from at most about ``max_labelled`` labelled documents."""
    learnable = ~_held_out(F.col("doc_id")) & F.col("toxic").isin(0, 1)
    return toxicity.learn_lexicon(_labelled(spark, root, _table(spark, root, "documents"), learnable, max_labelled))


def document_toxicity(spark: SparkSession, root: str, toxic_from: float = 0.7) -> DataFrame:
    """A toxicity score of every document."""
    lexicon = toxicity_lexicon(spark, root)
    return (_table(spark, root, "documents")
            .select("doc_id", _held_out(F.col("doc_id")).alias("held_out"),
                    toxicity.toxicity(F.col("text"), lexicon).alias("score"))
            .withColumn("predicted", (F.col("score") >= toxic_from).cast("int")))


def quality_model(spark: SparkSession, root: str, max_labelled: int = 10_000) -> quality.GradeModel:
    """Grades 0 (poor), 1 (fair writing, toxic) and 2 (fair writing), learned from labelled documents."""
    labelled = _labelled(spark, root, _table(spark, root, "documents"), F.col("quality").isin(0, 1), max_labelled)
    grades = F.when(F.col("quality") == 0, 0).when(F.col("toxic") == 1, 1).otherwise(2)
    return quality.learn_grades(labelled.select("text", grades.alias("grade")))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Expected grade of every document, the chance that it is not poor, and whether to select it."""
    model = quality_model(spark, root)
    graded = _table(spark, root, "documents").select("doc_id", quality.grade(F.col("text"), model).alias("g"))
    return graded.select("doc_id", F.col("g.expected_grade").alias("expected_grade"),
                         quality.reaches(F.col("g.tails"), 0).alias("fair_probability"),
                         (quality.reaches(F.col("g.tails"), 0) >= 0.5).alias("selected"))


def document_tokens(spark: SparkSession, root: str, model_file: str | None = None) -> DataFrame:
    """Piece ids of every document, and whether decoding them restores its text."""
    model_file = model_file or default_model_file()
    encoded = pieces.encode(_table(spark, root, "documents").select("doc_id", "text"), model_file)
    return pieces.decode(encoded, model_file).select(
        "doc_id", "token_ids", F.size("token_ids").alias("n_tokens"), F.col("decoded").eqNullSafe(F.col("text")).alias("restored"))


def default_model_file() -> str:
    """The byte-pair SentencePiece model in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def document_token_counts(spark: SparkSession, root: str, limit: int = 512, tokenizer_file: str | None = None) -> DataFrame:
    """Bytes and tokens of every document, and whether it has more than ``limit`` tokens."""
    tokenizer_file = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    counted = token_counts.count_tokens(_table(spark, root, "documents").select("doc_id", "text"), tokenizer_file)
    n_tokens = token_counts.total_tokens(F.col("prefix_tokens")).cast("long")
    return counted.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
                          n_tokens.alias("n_tokens"), (n_tokens > limit).alias("over_limit"))


def whitened_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Up to 16 whitened coordinates of every embedding, one row each."""
    whitened = whitening.whiten(_table(spark, root, "embeddings"))
    return whitened.select("*", F.posexplode("whitened").alias("at", "value")).select(
        "vec_id", (F.col("at") + 1).alias("component"), "n", "deviation", F.col("value").alias("whitened"),
        F.get("explained", F.col("at")).alias("explained"), "identity_error")
