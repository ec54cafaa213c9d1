"""The stages of the corpus pipeline on the small test tables with odd rows."""

from __future__ import annotations

from pyspark.sql import functions as F

import corpus_pipeline
from shelfmark.llm.storage import materialize


def test_each_stage_drops_only_what_it_should(spark, data_dir):
    root = f"{data_dir}/odd"
    docs = spark.read.parquet(f"{root}/documents.parquet").withColumn("row", F.lit("an extra column"))
    labels = spark.read.parquet(f"{root}/labels.parquet")
    for name, stage in corpus_pipeline.STAGES:
        kept = materialize(stage(spark, docs, root), "stage")
        assert kept.columns[:len(docs.columns)] == docs.columns
        dropped = docs.join(kept, "doc_id", "left_anti").join(labels, "doc_id")
        if name == "quality":
            assert dropped.where("quality = 1").count() <= 0.1 * dropped.count()
        if name == "toxicity":
            assert 0 < dropped.count() and dropped.where("toxic = 0").count() <= 0.1 * dropped.count()
        assert 0.8 * docs.count() < kept.count() <= docs.count()
        assert stage(spark, docs.limit(0), root).count() == 0
        docs = kept
    assert docs.where("text IS NOT NULL AND text != '' AND size(token_ids) = 0").count() == 0


def test_one_row_of_each_group_stays_whatever_its_id(spark, data_dir):
    texts = {name: " ".join(f"{name}{i}" for i in range(50)) for name in "abcd"}
    rows = [(1, "a"), (1, "a"), (2, "a"), (None, "b"), (None, "b"), (None, "c"), (7, "c"), (1, "d")]
    docs = spark.createDataFrame([(i, texts[t]) for i, t in rows], "doc_id long, text string")
    kept = corpus_pipeline.keep_one_of_each_group(spark, docs, data_dir)
    assert sorted((r.text[0], r.doc_id) for r in kept.collect()) == [("a", 1), ("b", None), ("c", 7), ("d", 1)]


def test_contamination_is_judged_row_by_row_whatever_the_id(spark, data_dir):
    root = f"{data_dir}/odd"
    item = (spark.read.parquet(f"{root}/benchmark.parquet").where("size(split(text, ' ')) >= 20")
            .orderBy("item_id").first().text)
    rows = [(1, item), (1, "plain words only"), (None, item), (None, "other words"), (2, None)]
    kept = corpus_pipeline.drop_contaminated(spark, spark.createDataFrame(rows, "doc_id long, text string"), root)
    assert {(r.doc_id, r.text) for r in kept.collect()} == {(1, "plain words only"), (None, "other words"), (2, None)}
