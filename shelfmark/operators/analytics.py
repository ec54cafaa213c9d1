"""Circulation analytics: activity by member, branch, category, month and weekday,
loan durations, and approximate distinct counts and percentiles.

Here a "loan" is a distinct issued_status row: an exact repeat counts once,
while rows sharing an issued_id with different content count separately.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfmark.functions.dates import iso_weekday, month_boundaries, month_of
from shelfmark.functions.text import norm_status
from shelfmark.operators.loans import (distinct_loans, returned_ids, returned_loan_days,
                                       with_branch, with_month, with_open_flag, with_rental)
from shelfmark.sources.tables import Library


def _distinct_members(col: str = "issued_member_id") -> Column:
    return F.count_distinct(F.col(col))


def member_activity_summary(lib: Library) -> DataFrame:
    """One line per member: loans, open loans, first and last loan dates, rental spent."""
    loans = with_open_flag(distinct_loans(lib.loans), lib.returns)
    prices = lib.books.select(F.col("isbn").alias("issued_book_isbn"), "rental")
    per_member = (loans.join(prices, "issued_book_isbn", "left")
                  .groupBy(F.col("issued_member_id").alias("member_id"))
                  .agg(F.count(F.lit(1)).alias("loans"),
                       F.count_if("is_open").alias("open_loans"),
                       F.min("issued_date").alias("first_loan_date"),
                       F.max("issued_date").alias("last_loan_date"),
                       F.sum("rental").alias("total_rent")))
    return (lib.members.select("member_id").join(per_member, "member_id", "left")
            .select("member_id",
                    F.coalesce("loans", F.lit(0)).cast("bigint").alias("loans"),
                    F.coalesce("open_loans", F.lit(0)).cast("bigint").alias("open_loans"),
                    "first_loan_date", "last_loan_date", "total_rent"))


def branch_monthly_circulation(lib: Library) -> DataFrame:
    loans = with_month(with_branch(distinct_loans(lib.loans), lib.employees))
    prices = lib.books.select(F.col("isbn").alias("issued_book_isbn"), "rental")
    return (loans.join(prices, "issued_book_isbn", "left")
            .groupBy("branch_id", "month")
            .agg(F.count(F.lit(1)).alias("loans"),
                 _distinct_members().alias("members"),
                 F.sum("rental").alias("revenue")))


def category_monthly_trend(lib: Library) -> DataFrame:
    loans = with_month(distinct_loans(lib.loans))
    cats = lib.books.select(F.col("isbn").alias("issued_book_isbn"), "category")
    return (loans.join(cats, "issued_book_isbn", "inner")
            .groupBy("category", "month")
            .agg(F.count(F.lit(1)).alias("loans"), _distinct_members().alias("members")))


def employee_monthly_workload(lib: Library) -> DataFrame:
    loans = with_month(distinct_loans(lib.loans)).where(F.col("issued_emp_id").isNotNull())
    return loans.groupBy("issued_emp_id", "month").agg(F.count(F.lit(1)).alias("loans"))


def weekday_profile(lib: Library) -> DataFrame:
    loans = (with_branch(distinct_loans(lib.loans), lib.employees)
             .where(F.col("issued_date").isNotNull()))
    return (loans.groupBy("branch_id", iso_weekday(F.col("issued_date")).alias("weekday"))
            .agg(F.count(F.lit(1)).alias("loans")))


def loan_duration_stats(lib: Library) -> DataFrame:
    """Days kept (issue to earliest dated return) of returned loans, per category."""
    days = returned_loan_days(lib.loans, lib.returns)
    cats = lib.books.select(F.col("isbn").alias("issued_book_isbn"), "category")
    return (days.join(cats, "issued_book_isbn", "inner")
            .groupBy("category")
            .agg(F.count(F.lit(1)).alias("returned_loans"),
                 F.avg("days").alias("avg_days"),
                 F.min("days").cast("int").alias("min_days"),
                 F.max("days").cast("int").alias("max_days")))


def late_return_rate_by_branch(lib: Library, grace: int = 30) -> DataFrame:
    days = with_branch(returned_loan_days(lib.loans, lib.returns), lib.employees)
    return (days.groupBy("branch_id")
            .agg(F.count(F.lit(1)).alias("returned_loans"),
                 F.count_if(F.col("days") > F.lit(grace)).alias("late_loans"))
            .withColumn("late_rate", F.col("late_loans") / F.col("returned_loans")))


def member_cohort_activity(lib: Library) -> DataFrame:
    """Registration cohorts (by month) and the members active n months after registering."""
    people = (lib.members.where(F.col("reg_date").isNotNull())
              .select("member_id", "reg_date", month_of("reg_date").alias("cohort_month")))
    sizes = people.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    activity = (lib.loans.where(F.col("issued_date").isNotNull())
                .select(F.col("issued_member_id").alias("member_id"), "issued_date")
                .join(people, "member_id", "inner")
                .withColumn("months_since",
                            month_boundaries(F.col("reg_date"), F.col("issued_date")).cast("int"))
                .where(F.col("months_since") >= 0)
                .groupBy("cohort_month", "months_since")
                .agg(F.count_distinct("member_id").alias("active_members")))
    return activity.join(sizes, "cohort_month", "inner").select(
        "cohort_month", "months_since", "cohort_size", "active_members")


def top_members_by_rent(lib: Library, k: int = 10) -> DataFrame:
    """The k members whose loans brought in the most rental (ties to the smaller id)."""
    loans = with_rental(distinct_loans(lib.loans).where(F.col("issued_member_id").isNotNull()),
                        lib.books, "left")
    return (loans.groupBy("issued_member_id")
            .agg(F.sum("rental").alias("total_rent"), F.count(F.lit(1)).alias("loans"))
            .where(F.col("total_rent").isNotNull())
            .orderBy(F.desc("total_rent"), F.asc("issued_member_id"))
            .limit(k))


def author_popularity(lib: Library) -> DataFrame:
    loans = with_rental(distinct_loans(lib.loans), lib.books, "inner")
    return (loans.groupBy("author")
            .agg(F.count(F.lit(1)).alias("loans"),
                 F.count_distinct("issued_book_isbn").alias("books"),
                 _distinct_members().alias("members")))


def publisher_income(lib: Library) -> DataFrame:
    loans = with_rental(distinct_loans(lib.loans), lib.books, "inner")
    return (loans.groupBy("publisher")
            .agg(F.count(F.lit(1)).alias("loans"), F.sum("rental").alias("revenue")))


def branch_open_loans(lib: Library) -> DataFrame:
    loans = with_branch(with_open_flag(distinct_loans(lib.loans), lib.returns), lib.employees)
    prices = lib.books.select(F.col("isbn").alias("issued_book_isbn"), "rental")
    return (loans.where(F.col("is_open"))
            .join(prices, "issued_book_isbn", "left")
            .groupBy("branch_id")
            .agg(F.count(F.lit(1)).alias("open_loans"),
                 _distinct_members().alias("open_members"),
                 F.sum("rental").alias("rental_value")))


def status_conflicts(lib: Library) -> DataFrame:
    """Books whose stored availability contradicts the open loans naming them."""
    open_per_book = (lib.loans.select("issued_id", "issued_book_isbn")
                     .where(F.col("issued_book_isbn").isNotNull())
                     .join(returned_ids(lib.returns), "issued_id", "left_anti")
                     .groupBy(F.col("issued_book_isbn").alias("isbn"))
                     .agg(F.count_distinct("issued_id").alias("open_loans")))
    status = norm_status("status")
    return (lib.books.select("isbn", "status")
            .join(open_per_book, "isbn", "left")
            .withColumn("open_loans", F.coalesce("open_loans", F.lit(0)).cast("bigint"))
            .withColumn("conflict",
                        F.when((status == "yes") & (F.col("open_loans") > 0), "available_but_lent")
                        .when((status == "no") & (F.col("open_loans") == 0), "lent_but_free"))
            .where(F.col("conflict").isNotNull()))


# ---- approximate answers -------------------------------------------------

def approx_distinct_borrowers(lib: Library, lg_buckets: int = 12) -> DataFrame:
    """Estimated distinct borrowers per ISBN, from HyperLogLog sketches.

    A sketch holds few borrowers almost exactly in a few bytes, as most books need,
    and grows to at most 2**lg_buckets buckets (relative std. dev. about 1.6% at 12).
    """
    sketch = F.hll_sketch_agg("issued_member_id", lg_buckets)
    return (lib.loans.where(F.col("issued_book_isbn").isNotNull())
            .groupBy(F.col("issued_book_isbn").alias("isbn"))
            .agg(F.hll_sketch_estimate(sketch).cast("double").alias("borrowers_est")))


def approx_monthly_active_members(lib: Library, rsd: float = 0.01) -> DataFrame:
    loans = lib.loans.where(F.col("issued_date").isNotNull())
    return (loans.groupBy(month_of("issued_date").alias("month"))
            .agg(F.approx_count_distinct("issued_member_id", rsd).cast("double")
                 .alias("active_est")))


def loan_duration_quantiles(lib: Library, accuracy: int = 10000) -> DataFrame:
    """Median, 90th and 99th percentile days kept per category (rank error 1/accuracy)."""
    days = returned_loan_days(lib.loans, lib.returns)
    cats = lib.books.select(F.col("isbn").alias("issued_book_isbn"), "category")
    q = F.percentile_approx("days", [0.5, 0.9, 0.99], accuracy)
    return (days.join(cats, "issued_book_isbn", "inner")
            .groupBy("category")
            .agg(F.count(F.lit(1)).alias("returned_loans"), q.alias("_q"))
            .select("category", "returned_loans",
                    F.col("_q")[0].cast("int").alias("p50_days"),
                    F.col("_q")[1].cast("int").alias("p90_days"),
                    F.col("_q")[2].cast("int").alias("p99_days")))



# ---- borrower and request behaviour ----------------------------------------

LATE_AFTER_DAYS = 30


def member_lateness_profile(lib: Library, late_after_days: int = LATE_AFTER_DAYS) -> DataFrame:
    """Per member, how their returned loans came back: count, late count (kept
    longer than ``late_after_days``), late share and average days kept.

    A returned loan is a distinct dated loan row with a dated return; its
    earliest return counts.
    """
    days = returned_loan_days(lib.loans, lib.returns).where(F.col("issued_member_id").isNotNull())
    late = F.col("days") > F.lit(late_after_days)
    return (days.groupBy(F.col("issued_member_id").alias("member_id"))
            .agg(F.count(F.lit(1)).alias("returned_loans"),
                 F.count_if(late).alias("late_returns"),
                 F.avg("days").alias("avg_days_kept"))
            .withColumn("late_share", F.col("late_returns") / F.col("returned_loans"))
            .select("member_id", "returned_loans", "late_returns", "late_share", "avg_days_kept"))


def request_latency(issues: DataFrame, returns_req: DataFrame) -> DataFrame:
    """Per server hour and request kind: requests, and the delay between client
    time and server time (average and largest, in seconds, plus how many waited
    over a minute). Long delays show clients queueing requests offline."""
    def delays(df: DataFrame, kind: str) -> DataFrame:
        micros = (F.unix_micros(F.col("received_at").cast("timestamp"))
                  - F.unix_micros(F.col("requested_at").cast("timestamp")))
        return df.select(F.date_trunc("hour", "received_at").alias("hour_start"),
                         F.lit(kind).alias("kind"), (micros / 1e6).alias("delay_s"))

    rows = delays(issues, "checkout").unionByName(delays(returns_req, "return"))
    return (rows.groupBy("hour_start", "kind")
            .agg(F.count(F.lit(1)).alias("requests"),
                 F.avg("delay_s").alias("avg_delay_s"),
                 F.max("delay_s").alias("max_delay_s"),
                 F.count_if(F.col("delay_s") > 60).alias("delayed_over_minute")))
