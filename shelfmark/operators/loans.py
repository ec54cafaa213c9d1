"""Facts about loans shared by many reports.

A loan row may repeat exactly (a double load) and an issued_id may be reused
with different content. Reports that count "loans" take distinct rows, so a
repeat counts once while reused ids count separately.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfmark.functions.dates import month_of


def distinct_loans(loans: DataFrame) -> DataFrame:
    return loans.dropDuplicates()


def returned_ids(returns: DataFrame) -> DataFrame:
    """issued_id values that have at least one return row (dated or not)."""
    return returns.where(F.col("issued_id").isNotNull()).select("issued_id").distinct()


def return_facts(returns: DataFrame) -> DataFrame:
    """Per issued_id: whether any return row has a NULL date, and the earliest dated return."""
    return (returns.where(F.col("issued_id").isNotNull())
            .groupBy("issued_id")
            .agg(F.max(F.col("return_date").isNull()).alias("has_undated_return"),
                 F.min("return_date").alias("first_return_date")))


def with_open_flag(loans: DataFrame, returns: DataFrame) -> DataFrame:
    """Adds is_open: no return row names the loan's issued_id."""
    flags = returned_ids(returns).withColumn("_returned", F.lit(True))
    return (loans.join(flags, "issued_id", "left")
            .withColumn("is_open", F.col("_returned").isNull())
            .drop("_returned"))


def with_unreturned_flag(loans: DataFrame, returns: DataFrame) -> DataFrame:
    """Adds is_unreturned: no return row, or a return row without a date."""
    facts = return_facts(returns).select("issued_id", "has_undated_return")
    return (loans.join(facts, "issued_id", "left")
            .withColumn("is_unreturned",
                        F.col("has_undated_return").isNull() | F.col("has_undated_return"))
            .drop("has_undated_return"))


def returned_loan_days(loans: DataFrame, returns: DataFrame) -> DataFrame:
    """Distinct loans with a date that came back: days from issue to the earliest dated return."""
    first = (returns.where(F.col("issued_id").isNotNull() & F.col("return_date").isNotNull())
             .groupBy("issued_id").agg(F.min("return_date").alias("first_return_date")))
    return (distinct_loans(loans).where(F.col("issued_date").isNotNull())
            .join(first, "issued_id", "inner")
            .withColumn("days", F.datediff("first_return_date", "issued_date")))


def with_branch(loans: DataFrame, employees: DataFrame) -> DataFrame:
    """Attaches the issuing employee's branch; loans without a known employee
    or with a NULL branch are left out."""
    staff = employees.select(F.col("emp_id").alias("issued_emp_id"), "branch_id")
    return (loans.join(staff, "issued_emp_id", "inner")
            .where(F.col("branch_id").isNotNull()))


def with_month(loans: DataFrame) -> DataFrame:
    return loans.where(F.col("issued_date").isNotNull()).withColumn("month", month_of("issued_date"))


def with_rental(loans: DataFrame, books: DataFrame, how: str = "left") -> DataFrame:
    """Attaches the named book's current rental (and catalogue columns) by exact isbn."""
    cat = books.select(F.col("isbn").alias("issued_book_isbn"), "rental", "category",
                       "author", "publisher", "book_title")
    return loans.join(cat, "issued_book_isbn", how)
