"""Learning jobs: late-return scoring, book suggestions and demand forecasts.

Each job reads the tables under ``root``, writes what it learns and produces
under ``out`` (a fresh folder under the session's shared checkpoint folder
when not given), and returns its result read back from the written files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfmark.operators import cooccurrence, forecast, lateness, recommend
from shelfmark.session import ensure_checkpoint_dir, work_dir
from shelfmark.sources.sinks import write_table
from shelfmark.sources.tables import Library, read_table


def _out(spark: SparkSession, name: str, out: str | None) -> str:
    return out.rstrip("/") if out else work_dir(spark, name)


def late_return_model(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Trains the late-return model, saves it to ``out/model`` and the scores of
    recent and open loans to ``out/scores``; returns (issued_id, p_late). The
    loans with their returns are kept in ``out/loans``, as three steps read them."""
    base = _out(spark, "late_return_model", out)
    lib = Library.read(spark, root)
    write_table(lateness.loan_facts(lib), f"{base}/loans")
    facts = spark.read.parquet(f"{base}/loans")
    write_table(lateness.loan_features(lib, lateness.model_loans(lib, facts), facts), f"{base}/features")
    features = spark.read.parquet(f"{base}/features")
    train, scored = lateness.split(features)
    model = lateness.fit(train)
    model.write().overwrite().save(f"{base}/model")
    write_table(lateness.score(model, scored), f"{base}/scores")
    return spark.read.parquet(f"{base}/scores")


def book_recommendations(spark: SparkSession, root: str, out: str | None = None,
                         k: int = 10) -> DataFrame:
    """Up to ``k`` suggested books per member from co-borrowing; the book
    similarities are saved to ``out/similar`` and the suggestions to ``out/suggestions``."""
    base = _out(spark, "book_recommendations", out)
    ensure_checkpoint_dir(spark)
    pairs = cooccurrence.borrowed(read_table(spark, root, "issued_status")).checkpoint()
    write_table(recommend.book_similarity(pairs), f"{base}/similar")
    similar = spark.read.parquet(f"{base}/similar")
    write_table(recommend.recommend(pairs, similar, k), f"{base}/suggestions")
    return spark.read.parquet(f"{base}/suggestions")


def demand_forecast(spark: SparkSession, root: str, out: str | None = None,
                    horizon: int = 8) -> DataFrame:
    """Weekly loans per category for the ``horizon`` weeks after the data;
    the weekly history goes to ``out/weekly`` and the forecast to ``out/forecast``."""
    base = _out(spark, "demand_forecast", out)
    write_table(forecast.weekly_loans(Library.read(spark, root)), f"{base}/weekly")
    write_table(forecast.forecast(spark.read.parquet(f"{base}/weekly"), horizon),
                f"{base}/forecast")
    return spark.read.parquet(f"{base}/forecast")
