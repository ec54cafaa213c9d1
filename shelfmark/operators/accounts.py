"""What members owe: fines for late loans set against the payments made."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfmark.functions.dates import DEFAULT_AS_OF, as_date
from shelfmark.functions.money import DEFAULT_RATE, FINE_TYPE, fine
from shelfmark.operators.running import running_total


def _or_zero(amount: str) -> Column:
    return F.coalesce(F.col(amount), F.lit(Decimal("0.00"))).cast(FINE_TYPE)


def loan_fines(loans: DataFrame, returns: DataFrame, as_of: dt.date | str | None = DEFAULT_AS_OF, grace_days: int = 30,
               rate: Decimal = DEFAULT_RATE) -> DataFrame:
    """Loans with a fine above zero: member_id, issued_id, issued_date, fine.

    A loan runs until its earliest dated return up to ``as_of``, or until ``as_of``.
    """
    day = F.lit(as_date(as_of))
    back = (returns.where(F.col("issued_id").isNotNull() & (F.col("return_date") <= day))
            .groupBy("issued_id").agg(F.min("return_date").alias("_back")))
    late = F.datediff(F.coalesce("_back", day), "issued_date") - grace_days
    return (loans.where(F.col("issued_member_id").isNotNull() & F.col("issued_date").isNotNull())
            .select(F.col("issued_member_id").alias("member_id"), "issued_id", "issued_date").distinct()
            .join(back, "issued_id", "left").where(late > 0)
            .select("member_id", "issued_id", "issued_date", fine(late, rate).alias("fine")))


def payments_made(payments: DataFrame, as_of: dt.date | str | None = DEFAULT_AS_OF) -> DataFrame:
    """member_id, paid: what each member paid up to ``as_of``, refunds taken off; a repeated row counts once."""
    return (payments.where(F.to_date("paid_at") <= F.lit(as_date(as_of))).dropDuplicates(["payment_id"])
            .groupBy("member_id").agg(F.sum("amount").cast(FINE_TYPE).alias("paid")))


def member_balances(loans: DataFrame, returns: DataFrame, payments: DataFrame,
                    as_of: dt.date | str | None = DEFAULT_AS_OF, grace_days: int = 30,
                    rate: Decimal = DEFAULT_RATE) -> DataFrame:
    """Per member with a fine or a payment: member_id, fines, paid, balance (negative for a credit)."""
    owed = (loan_fines(loans, returns, as_of, grace_days, rate).groupBy("member_id")
            .agg(F.sum("fine").cast(FINE_TYPE).alias("fines")))
    both = owed.join(payments_made(payments, as_of), "member_id", "full")
    return both.select("member_id", _or_zero("fines").alias("fines"), _or_zero("paid").alias("paid"),
                       (_or_zero("fines") - _or_zero("paid")).cast(FINE_TYPE).alias("balance"))


def settle_fines(loans: DataFrame, returns: DataFrame, payments: DataFrame,
                 as_of: dt.date | str | None = DEFAULT_AS_OF, grace_days: int = 30,
                 rate: Decimal = DEFAULT_RATE) -> DataFrame:
    """Each fine with the part of it that is paid: member_id, issued_id, issued_date, fine, settled, owed.

    A member's payments go to their fines in order of date and loan id, each in
    full before the next. What a loan gets is what is left of the payments after
    the fines before it, so a running total of fines settles all loans at once.
    """
    fines = loan_fines(loans, returns, as_of, grace_days, rate)
    total = running_total(fines, ["member_id"], "issued_date", ["issued_id"], "fine", "_up_to")
    left = _or_zero("paid") - (F.col("_up_to") - F.col("fine"))
    settled = F.greatest(F.least(left, F.col("fine")), F.lit(Decimal("0.00"))).cast(FINE_TYPE)
    return (total.join(payments_made(payments, as_of), "member_id", "left")
            .select("member_id", "issued_id", "issued_date", "fine", settled.alias("settled"),
                    (F.col("fine") - settled).cast(FINE_TYPE).alias("owed")))
