"""Where books are short: loans beyond the copies, waiting members, and copies idle elsewhere."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfmark.functions.text import is_available, is_usable
from shelfmark.operators.circulation import ISSUED, UNAVAILABLE_BOOK
from shelfmark.operators.loans import distinct_loans, return_facts
from shelfmark.operators.running import number_by_seq


def stock_shortfall(loans: DataFrame, returns: DataFrame, copies: DataFrame) -> DataFrame:
    """Books of which more were out on one day than there are usable copies:
    isbn, peak_loans, peak_date (the first such day), copies, shortfall.

    Each loan adds one on its first day and takes one off on the day it comes
    back. These changes are summed per book and day first, so that the running
    count of a bestseller has one row per day at most, however often it is lent.
    """
    back = return_facts(returns).select("issued_id", "first_return_date")
    out = (distinct_loans(loans).where(F.col("issued_book_isbn").isNotNull() & F.col("issued_date").isNotNull())
           .join(back, "issued_id", "left")
           .where(F.col("first_return_date").isNull() | (F.col("first_return_date") > F.col("issued_date"))))
    changes = (out.select(F.col("issued_book_isbn").alias("isbn"), F.explode(F.array(
        F.struct(F.col("issued_date").alias("day"), F.lit(1).alias("change")),
        F.struct(F.col("first_return_date").alias("day"), F.lit(-1).alias("change")))).alias("c"))
        .where(F.col("c.day").isNotNull())
        .groupBy("isbn", F.col("c.day").alias("day")).agg(F.sum("c.change").alias("change")))
    so_far = Window.partitionBy("isbn").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    counted = changes.withColumn("out", F.sum("change").over(so_far))
    first = F.struct("out", (-F.unix_date("day")).alias("before"))
    peaks = (counted.groupBy("isbn").agg(F.max(first).alias("peak"))
             .select("isbn", F.col("peak.out").alias("peak_loans"),
                     F.date_from_unix_date((-F.col("peak.before")).cast("int")).alias("peak_date")))
    stock = (copies.where(F.col("isbn").isNotNull() & is_usable("status"))
             .groupBy("isbn").agg(F.count(F.lit(1)).alias("copies")))
    return (peaks.join(stock, "isbn", "left").withColumn("copies", F.coalesce("copies", F.lit(0)).cast("long"))
            .withColumn("shortfall", F.col("peak_loans") - F.col("copies")).where(F.col("shortfall") > 0))


def waiting_list(checkouts: DataFrame) -> DataFrame:
    """Members who still wait for a book they were refused: isbn, member_id, position, waiting_since, refusals.

    ``checkouts`` are judged checkout requests (seq, isbn, member_id, received_at,
    outcome). Only requests after the member's last successful one count, so a
    member who got the book and was refused it later waits again, from then on.
    Positions run in order of each member's first refusal.
    """
    requests = checkouts.where(F.col("isbn").isNotNull() & F.col("member_id").isNotNull())
    served = (requests.where(F.col("outcome") == ISSUED).groupBy("isbn", "member_id")
              .agg(F.max("seq").alias("_served")))
    refused = (requests.where(F.col("outcome") == UNAVAILABLE_BOOK).join(served, ["isbn", "member_id"], "left")
               .where(F.col("_served").isNull() | (F.col("seq") > F.col("_served"))))
    waiting = (refused.groupBy("isbn", "member_id")
               .agg(F.min(F.struct("seq", "received_at")).alias("first"), F.count(F.lit(1)).alias("refusals"))
               .select("isbn", "member_id", F.col("first.seq").alias("seq"),
                       F.col("first.received_at").alias("waiting_since"), "refusals"))
    return number_by_seq(waiting, "isbn", "seq", "position").select(
        "isbn", "member_id", "position", "waiting_since", "refusals")


def branch_transfer_suggestions(checkouts: DataFrame, requests: DataFrame, employees: DataFrame, branch: DataFrame,
                                copies: DataFrame) -> DataFrame:
    """Branches that refused a book and have no free copy, each with every branch that has one:
    isbn, to_branch, from_branch, refused_requests, free_copies.

    ``checkouts`` are the judged ``requests``. A request belongs to the branch of
    its employee. Both sides are summed per book and branch before they meet, so
    a book has at most one row for each pair of branches.
    """
    known = branch.select("branch_id").where(F.col("branch_id").isNotNull()).distinct()
    staff = employees.select("emp_id", "branch_id").join(known, "branch_id", "left_semi")
    refused = (checkouts.where(F.col("outcome") == UNAVAILABLE_BOOK).select("seq", "isbn")
               .join(requests.select("seq", "emp_id"), "seq").join(staff, "emp_id")
               .groupBy("isbn", "branch_id").agg(F.count(F.lit(1)).alias("refused_requests")))
    free = (copies.where(F.col("isbn").isNotNull() & is_available("status")).join(known, "branch_id", "left_semi")
            .groupBy("isbn", "branch_id").agg(F.count(F.lit(1)).alias("free_copies")))
    short = refused.join(free, ["isbn", "branch_id"], "left_anti").withColumnRenamed("branch_id", "to_branch")
    return short.join(free.withColumnRenamed("branch_id", "from_branch"), "isbn").select(
        "isbn", "to_branch", "from_branch", "refused_requests", "free_copies")
