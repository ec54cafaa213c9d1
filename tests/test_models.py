"""Learning jobs: quality on held-out loans and no use of later facts."""

from __future__ import annotations

import datetime as dt

from pyspark.ml import PipelineModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from shelfmark.operators import lateness
from shelfmark.plans import models
from shelfmark.sources.tables import Library


def test_late_return_model_quality(spark, data_dir, scratch):
    root = f"{data_dir}/sf0.1"
    scores = models.late_return_model(spark, root, f"{scratch}/late")
    feats = spark.read.parquet(f"{scratch}/late/features")
    train, scored = lateness.split(feats)
    assert train.count() >= 20_000
    assert scores.count() == scores.select("issued_id").distinct().count() == scored.count()
    assert scores.where(~F.col("p_late").between(0.0, 1.0) | F.col("p_late").isNull()).count() == 0
    held_out = (scores.join(feats.select("issued_id", "late", "first_return_date"), "issued_id")
                .where(F.col("first_return_date") <= F.lit(dt.date(2024, 12, 31)))
                .withColumn("label", F.col("late").cast("double")))
    auc = BinaryClassificationEvaluator(rawPredictionCol="p_late", labelCol="label").evaluate(held_out)
    assert auc >= 0.57, auc
    reloaded = PipelineModel.load(f"{scratch}/late/model")
    again = lateness.score(reloaded, scored)
    assert again.join(scores, ["issued_id", "p_late"]).count() == scores.count()


def test_late_features_use_only_earlier_facts(spark, data_dir):
    # Cutting every loan and return from a date on must not change the
    # features of loans issued before it.
    root = f"{data_dir}/sf0.01"
    lib = Library.read(spark, root)
    cut = dt.date(2023, 3, 1)
    cut_lib = lib.replace(loans=lib.loans.where(F.col("issued_date") < F.lit(cut)),
                          returns=lib.returns.where(F.col("return_date") < F.lit(cut)))
    cols = ["issued_id"] + lateness.NUMERIC + lateness.CATEGORICAL

    def before_cut(library):
        feats = lateness.loan_features(library, lateness.model_loans(library))
        rows = feats.where(F.col("issued_date") < F.lit(cut)).select(*cols).collect()
        return {r["issued_id"]: tuple(r) for r in rows}

    # Which ids count as loans depends on later reuse of an id (a cleaning
    # rule); the features of every loan in both sets must be equal.
    full, cut_rows = before_cut(lib), before_cut(cut_lib)
    common = full.keys() & cut_rows.keys()
    assert len(common) > 1000
    assert [full[k] for k in sorted(common)] == [cut_rows[k] for k in sorted(common)]


def test_late_features_move_loan_rows_few_times(spark, data_dir):
    lib = Library.read(spark, f"{data_dir}/sf0.01")
    facts = lateness.loan_facts(lib)
    small = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        plan = facts._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", small)
    assert plan.count("Exchange hashpartitioning") == 2  # the loans, and the returns that join them
