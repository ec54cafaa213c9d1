"""Erasing the personal records of members who have long been inactive."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfmark.functions.dates import as_date

ERASE_BEFORE = dt.date(2023, 1, 1)


def _loan_activity(loans: DataFrame, returns: DataFrame, earlier: Column) -> DataFrame:
    """member_id, day, over, loan_rows of every loan row: over if it came back and all its dates are ``earlier``."""
    back = (returns.where(F.col("issued_id").isNotNull()).select("issued_id", F.col("return_date").alias("day"))
            .groupBy("issued_id").agg(F.bool_and(earlier).alias("_back"), F.max("day").alias("_last")))
    return (loans.where(F.col("issued_member_id").isNotNull())
            .select(F.col("issued_member_id").alias("member_id"), "issued_id", F.col("issued_date").alias("day"))
            .join(back, "issued_id", "left")
            .select("member_id", F.greatest("day", "_last").alias("day"),
                    (earlier & F.coalesce("_back", F.lit(False))).alias("over"), F.lit(1).alias("loan_rows")))


def inactive_members(members: DataFrame, loans: DataFrame, returns: DataFrame, balances: DataFrame,
                     activity: list[tuple[DataFrame, str]], before: dt.date | str = ERASE_BEFORE) -> DataFrame:
    """Members whose records may go: member_id, last_active, loan_rows.

    Nothing is known of them since ``before``, all their loans came back, and by
    ``balances`` they owe nothing. ``activity`` lists further tables with a
    member_id and the column that dates their rows. A missing date counts as recent.
    """
    earlier = F.coalesce(F.col("day") < F.lit(as_date(before)), F.lit(False))
    dated = [table.select("member_id", F.to_date(column).alias("day"))
             .select("member_id", "day", earlier.alias("over"), F.lit(0).alias("loan_rows"))
             for table, column in [(members, "reg_date"), *activity]]
    quiet = (reduce(DataFrame.unionAll, dated, _loan_activity(loans, returns, earlier))
             .where(F.col("member_id").isNotNull()).groupBy("member_id")
             .agg(F.bool_and("over").alias("over"), F.max("day").alias("last_active"), F.sum("loan_rows").alias("loan_rows"))
             .where("over").drop("over"))
    return (quiet.join(members.select("member_id"), "member_id", "left_semi")
            .join(balances.where("balance > 0").select("member_id"), "member_id", "left_anti")
            .select("member_id", "last_active", "loan_rows"))


def without_members(table: DataFrame, erased: DataFrame) -> DataFrame:
    """``table`` without the rows of erased members."""
    return table.join(erased.select("member_id"), "member_id", "left_anti").select(*table.columns)


def anonymized(table: DataFrame, column: str, erased: DataFrame) -> DataFrame:
    """``table`` with every row, and NULL where ``column`` named an erased member."""
    gone = erased.select(F.col("member_id").alias(column), F.lit(True).alias("_gone"))
    return (table.join(gone, column, "left")
            .withColumn(column, F.when(F.col("_gone").isNull(), F.col(column))).select(*table.columns))
