"""Predicting late returns from what is known on the day a loan is issued.

A loan here is an issued_id carried by exactly one distinct row with an issue
date (ids reused with different content are left out, since their returns
cannot be told apart). It is late when its earliest dated return came more
than 30 days after issue.

Features use only facts dated before the issue day: the member's and the
book's earlier loans, returns and late returns, plus the loan's own book,
category, issuing employee's position, member tenure and calendar. The
history counts come from one row per (key, day) and a running sum over the
key's days, so a member or book with a large share of the loans still has
at most one row per calendar day in its window.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfmark.sources.tables import Library

LATE_AFTER_DAYS = 30
TRAIN_UNTIL = dt.date(2024, 6, 30)
SCORE_FROM, SCORE_UNTIL = dt.date(2024, 7, 1), dt.date(2024, 9, 30)

CATEGORICAL = ["category", "position"]
NUMERIC = ["m_loans", "m_returned", "m_late", "m_late_rate", "b_loans", "b_returned", "b_late",
           "b_late_rate", "tenure_days", "no_reg_date", "rental", "no_rental", "month", "weekday"]


def _first_returns(returns: DataFrame) -> DataFrame:
    return (returns.where(F.col("issued_id").isNotNull() & F.col("return_date").isNotNull())
            .groupBy("issued_id").agg(F.min("return_date").alias("first_return_date")))


def _late(returned_on: str) -> Column:
    return F.datediff(returned_on, "issued_date") > LATE_AFTER_DAYS


def loan_facts(lib: Library) -> DataFrame:
    """Every distinct dated loan row with its id's number of distinct rows (``id_rows``) and earliest dated return.

    Whole rows move once, to where all rows of their id are compared, counted and joined to the returns.
    """
    rows = lib.loans.repartition("issued_id").dropDuplicates()
    return (rows.withColumn("id_rows", F.count(F.lit(1)).over(Window.partitionBy("issued_id")))
            .where(F.col("issued_date").isNotNull())
            .join(_first_returns(lib.returns), "issued_id", "left"))


def model_loans(lib: Library, facts: DataFrame | None = None) -> DataFrame:
    """Loans with one distinct row and an issue date, with their earliest dated
    return and the late label (NULL while not returned)."""
    facts = loan_facts(lib) if facts is None else facts
    return (facts.where(F.col("issued_id").isNotNull() & (F.col("id_rows") == 1)).drop("id_rows")
            .withColumn("late", F.when(F.col("first_return_date").isNotNull(),
                                       _late("first_return_date"))))


def history_loans(facts: DataFrame) -> DataFrame:
    """Every distinct dated loan row as a fact for later loans' history.

    A return counts for a row only if dated on or after the row's issue day,
    so a row's history entries are all dated on or after its own issue day
    and a later loan sees them only once they happened.
    """
    returned = F.col("first_return_date") >= F.col("issued_date")
    return (facts.withColumn("late", F.when(returned, _late("first_return_date")))
            .withColumn("first_return_date", F.when(returned, F.col("first_return_date"))))


def prior_history(loans: DataFrame, key: str, prefix: str) -> DataFrame:
    """Per (key, issue day) of a loan: the key's loans, returns and late returns
    dated strictly before that day."""
    def event(day: str, loan: int, late: Column) -> Column:
        return F.struct(F.col(day).alias("day"), F.lit(loan).alias("_loans"), F.lit(1 - loan).alias("_returned"),
                        late.cast("int").alias("_late"))

    events = F.array(event("issued_date", 1, F.lit(False)),
                     event("first_return_date", 0, F.coalesce("late", F.lit(False))))
    daily = (loans.where(F.col(key).isNotNull()).select(key, F.explode(events).alias("event"))
             .select(key, "event.*").where(F.col("day").isNotNull())
             .groupBy(key, "day").agg(*(F.sum(c).alias(c) for c in ("_loans", "_returned", "_late"))))
    before = Window.partitionBy(key).orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    prior = daily.select(
        key, "day",
        F.coalesce(F.sum("_loans").over(before), F.lit(0)).alias(f"{prefix}_loans"),
        F.coalesce(F.sum("_returned").over(before), F.lit(0)).alias(f"{prefix}_returned"),
        F.coalesce(F.sum("_late").over(before), F.lit(0)).alias(f"{prefix}_late"))
    return prior.withColumn(f"{prefix}_late_rate",
                            (F.col(f"{prefix}_late") + 0.5) / (F.col(f"{prefix}_returned") + 1))


def loan_features(lib: Library, loans: DataFrame, facts: DataFrame | None = None) -> DataFrame:
    """``loans``, which are loans of ``lib``, with the feature columns of CATEGORICAL and NUMERIC.

    What is known of a member or book joins their history, which has at most one
    row per day, and reaches the loans with it.
    """
    history = history_loans(loan_facts(lib) if facts is None else facts)
    books = lib.books.select(F.col("isbn").alias("issued_book_isbn"), "category", "rental")
    staff = lib.employees.select(F.col("emp_id").alias("issued_emp_id"), "position")
    regs = lib.members.select(F.col("member_id").alias("issued_member_id"), "reg_date")
    member = prior_history(history, "issued_member_id", "m").join(regs, "issued_member_id", "left")
    book = prior_history(history, "issued_book_isbn", "b").join(books, "issued_book_isbn", "left")
    df = (loans.join(member.withColumnRenamed("day", "issued_date"), ["issued_member_id", "issued_date"], "left")
          .join(book.withColumnRenamed("day", "issued_date"), ["issued_book_isbn", "issued_date"], "left")
          .join(staff, "issued_emp_id", "left"))
    return (df.fillna(0, ["m_loans", "m_returned", "m_late", "b_loans", "b_returned", "b_late"])
            .fillna(0.5, ["m_late_rate", "b_late_rate"])
            .fillna("unknown", CATEGORICAL)
            .withColumn("tenure_days", F.coalesce(F.datediff("issued_date", "reg_date"), F.lit(0)))
            .withColumn("no_reg_date", F.col("reg_date").isNull().cast("int"))
            .withColumn("no_rental", F.col("rental").isNull().cast("int"))
            .withColumn("rental", F.coalesce("rental", F.lit(0.0)))
            .withColumn("month", F.month("issued_date"))
            .withColumn("weekday", F.dayofweek("issued_date")))


def pipeline() -> Pipeline:
    indexed = [f"{c}_idx" for c in CATEGORICAL]
    encoded = [f"{c}_vec" for c in CATEGORICAL]
    return Pipeline(stages=[
        StringIndexer(inputCols=CATEGORICAL, outputCols=indexed, handleInvalid="keep"),
        OneHotEncoder(inputCols=indexed, outputCols=encoded, handleInvalid="keep"),
        VectorAssembler(inputCols=encoded + NUMERIC, outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=40, regParam=0.001),
    ])


def split(features: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Training rows (returned loans issued up to TRAIN_UNTIL) and scored rows
    (loans issued in the scoring window, and every loan not yet returned)."""
    train = (features.where(F.col("late").isNotNull() & (F.col("issued_date") <= F.lit(TRAIN_UNTIL)))
             .withColumn("label", F.col("late").cast("double")))
    scored = features.where(F.col("issued_date").between(F.lit(SCORE_FROM), F.lit(SCORE_UNTIL))
                            | F.col("first_return_date").isNull())
    return train, scored


def fit(train: DataFrame) -> PipelineModel:
    return pipeline().fit(train)


def score(model: PipelineModel, scored: DataFrame) -> DataFrame:
    """(issued_id, p_late): the model's probability of a late return."""
    return (model.transform(scored)
            .select("issued_id", vector_to_array("probability")[1].alias("p_late")))
