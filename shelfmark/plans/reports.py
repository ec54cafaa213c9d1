"""Report jobs: each reads the tables under ``root`` and returns the report.

These are the entry points a scheduler or notebook calls; the logic lives in
``shelfmark.operators``. Keyword parameters choose another date, key or limit. The five
reports the library keeps as tables (book_counts, cheap_books, branch_reports,
active_members, overdue_fines) are saved as new tables and returned read back.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from shelfmark.functions.dates import DEFAULT_AS_OF
from shelfmark.functions.money import DEFAULT_RATE
from shelfmark.operators import accounts, analytics, cooccurrence, demand, hierarchy, reports
from shelfmark.session import work_dir
from shelfmark.sources.sinks import materialize
from shelfmark.sources.tables import Library, read_table


def _lib(spark: SparkSession, root: str) -> Library:
    return Library.read(spark, root)


def _save(spark: SparkSession, df: DataFrame, table: str, out: str | None) -> DataFrame:
    """Saves a report as the new table ``out/<table>`` (a fresh folder under the
    shared checkpoint folder when ``out`` is not given), failing if that table
    already exists, and returns it read back."""
    base = out.rstrip("/") if out else work_dir(spark, "saved_reports")
    path = f"{base}/{table}"
    materialize(df, path)
    return spark.read.schema(df.schema).parquet(path)


def book_counts(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Loans per book that has been lent, saved as the new table book_counts."""
    return _save(spark, reports.book_counts(_lib(spark, root)), "book_counts", out)


def cheap_books(spark: SparkSession, root: str, out: str | None = None,
                threshold: float = 4.0) -> DataFrame:
    """Books with rental below 4.0, saved as the new table cheap_books."""
    return _save(spark, reports.cheap_books(_lib(spark, root), threshold=threshold), "cheap_books", out)


def branch_performance(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Loans, returns and revenue per branch, saved as the new table branch_reports."""
    return _save(spark, reports.branch_performance(_lib(spark, root)), "branch_reports", out)


def active_members(spark: SparkSession, root: str, out: str | None = None,
                   as_of: dt.date | str | None = DEFAULT_AS_OF, months: int = 2,
                   window: str = "calendar") -> DataFrame:
    """Members with a loan since the start of the previous calendar month, saved as
    the new table active_members."""
    return _save(spark, reports.active_members(_lib(spark, root),
                                               as_of=as_of, months=months, window=window), "active_members", out)


def overdue_fines(spark: SparkSession, root: str, out: str | None = None,
                  as_of: dt.date | str | None = DEFAULT_AS_OF, grace_days: int = 30,
                  rate: Decimal = DEFAULT_RATE) -> DataFrame:
    """Overdue loans and fines per member, with their total loans, saved as the new
    table overdue_fines."""
    return _save(spark, reports.overdue_fines(_lib(spark, root),
                                              as_of=as_of, grace_days=grace_days, rate=rate), "overdue_fines", out)


def loans_by_employee(spark: SparkSession, root: str, emp_id: str = "E0000001") -> DataFrame:
    """All loans one employee processed (default: the self-service kiosk)."""
    return reports.loans_by_employee(_lib(spark, root), emp_id=emp_id)


def repeat_borrowers(spark: SparkSession, root: str, more_than: int = 1) -> DataFrame:
    """Members with more than one loan, with their loan counts."""
    return reports.repeat_borrowers(_lib(spark, root), more_than=more_than)


def books_in_category(spark: SparkSession, root: str, category: str = "Classic") -> DataFrame:
    """The books of one category."""
    return reports.books_in_category(_lib(spark, root), category=category)


def income_by_category(spark: SparkSession, root: str) -> DataFrame:
    """Rental income per category, the current rental counted once per loan."""
    return reports.income_by_category(_lib(spark, root))


def recent_members(spark: SparkSession, root: str, as_of: dt.date | str | None = DEFAULT_AS_OF,
                   days: int = 180) -> DataFrame:
    """Members registered within 180 days before the report date (later dates included)."""
    return reports.recent_members(_lib(spark, root), as_of=as_of, days=days)


def staff_directory(spark: SparkSession, root: str) -> DataFrame:
    """Staff with their branch manager's name and the branch's address and phone."""
    return reports.staff_directory(_lib(spark, root))


def books_above_price(spark: SparkSession, root: str, threshold: float = 4.0) -> DataFrame:
    """Books whose rental is above the threshold."""
    return reports.books_above_price(_lib(spark, root), threshold=threshold)


def open_loans(spark: SparkSession, root: str) -> DataFrame:
    """Loans that no return row names."""
    return reports.open_loans(_lib(spark, root))


def overdue_loans(spark: SparkSession, root: str) -> DataFrame:
    """Loans kept over 60 days, open or returned late, with the days over."""
    return reports.overdue_loans(_lib(spark, root), grace_days=60)


def overdue_loans_30(spark: SparkSession, root: str) -> DataFrame:
    """Loans kept over 30 days, open or returned late, with the days over."""
    return reports.overdue_loans(_lib(spark, root), grace_days=30)


def active_members_rolling(spark: SparkSession, root: str,
                           as_of: dt.date | str | None = DEFAULT_AS_OF,
                           months: int = 2) -> DataFrame:
    """Members with a loan within the two months before the report date."""
    return reports.active_members_rolling(_lib(spark, root), as_of=as_of, months=months)


def top_employees_by_name(spark: SparkSession, root: str, k: int = 3) -> DataFrame:
    """Employees with loans, the first three by name in descending order, with counts."""
    return reports.top_employees_by_name(_lib(spark, root), k=k)


def top_employees(spark: SparkSession, root: str, k: int = 3, by: str = "count") -> DataFrame:
    """The employees who processed the most loans, with their counts and branch."""
    return reports.top_employees(_lib(spark, root), k=k, by=by)


def member_fines(spark: SparkSession, root: str, as_of: dt.date | str | None = DEFAULT_AS_OF,
                 grace_days: int = 30, rate: Decimal = DEFAULT_RATE,
                 overdue_only: bool = False) -> DataFrame:
    """Per member, all unreturned loans and their fines beyond 30 days (negative when recent)."""
    return reports.member_fines(_lib(spark, root),
                                as_of=as_of, grace_days=grace_days, rate=rate, overdue_only=overdue_only)


def member_history(spark: SparkSession, root: str, member_id: str = "C000000001") -> DataFrame:
    """One member's loans with any returns."""
    return reports.member_history(_lib(spark, root), member_id=member_id)


def books_by_status(spark: SparkSession, root: str, status: str = "yes") -> DataFrame:
    """Books with a given availability status (case and trailing spaces ignored)."""
    return reports.books_by_status(_lib(spark, root), status=status)


def loans_of_book(spark: SparkSession, root: str, isbn: str = "978-0-000-00001-9") -> DataFrame:
    """Every loan of one ISBN."""
    return reports.loans_of_book(_lib(spark, root), isbn=isbn)


def damaged_book_borrowers(spark: SparkSession, root: str, more_than: int = 2) -> DataFrame:
    """Members who borrowed damaged books more than twice, with titles and counts."""
    return reports.damaged_book_borrowers(_lib(spark, root), more_than=more_than)


def salary_summary(spark: SparkSession, root: str) -> DataFrame:
    """Headcount and pay per branch and position."""
    return reports.salary_summary(_lib(spark, root))


def registration_trend(spark: SparkSession, root: str) -> DataFrame:
    """New member registrations per calendar month."""
    return reports.registration_trend(_lib(spark, root))


def high_demand_books(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The most-lent books with their loan counts."""
    return reports.high_demand_books(_lib(spark, root), k=k)


def never_lent_books(spark: SparkSession, root: str) -> DataFrame:
    """Books that no loan names, for stock review."""
    return reports.never_lent_books(_lib(spark, root))


def loans_before_registration(spark: SparkSession, root: str) -> DataFrame:
    """Loans dated before the borrower registered."""
    return reports.loans_before_registration(_lib(spark, root))


def duplicate_returns(spark: SparkSession, root: str) -> DataFrame:
    """Loans recorded as returned more than once."""
    return reports.duplicate_returns(_lib(spark, root))


def title_mismatches(spark: SparkSession, root: str) -> DataFrame:
    """Loans whose copied title differs from the book's catalogue title."""
    return reports.title_mismatches(_lib(spark, root))


def dormant_members(spark: SparkSession, root: str, as_of: dt.date | str | None = DEFAULT_AS_OF,
                    days: int = 365) -> DataFrame:
    """Members who borrowed before but not within the last year."""
    return reports.dormant_members(_lib(spark, root), as_of=as_of, days=days)


def overdue_notices(spark: SparkSession, root: str, as_of: dt.date | str | None = DEFAULT_AS_OF,
                    grace_days: int = 30, rate: Decimal = DEFAULT_RATE) -> DataFrame:
    """One notice per unreturned loan past the grace period, with address and fine."""
    return reports.overdue_notices(_lib(spark, root), as_of=as_of, grace_days=grace_days, rate=rate)


def member_activity_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per member: loans, open loans, first and last loan dates and rental spent."""
    return analytics.member_activity_summary(_lib(spark, root))


def branch_monthly_circulation(spark: SparkSession, root: str) -> DataFrame:
    """Loans, borrowers and rental revenue per branch and month."""
    return analytics.branch_monthly_circulation(_lib(spark, root))


def category_monthly_trend(spark: SparkSession, root: str) -> DataFrame:
    """Loans and distinct borrowers per category and month."""
    return analytics.category_monthly_trend(_lib(spark, root))


def employee_monthly_workload(spark: SparkSession, root: str) -> DataFrame:
    """Loans processed per employee and month, the kiosk included."""
    return analytics.employee_monthly_workload(_lib(spark, root))


def loan_duration_stats(spark: SparkSession, root: str) -> DataFrame:
    """How long returned loans were kept, per category."""
    return analytics.loan_duration_stats(_lib(spark, root))


def late_return_rate_by_branch(spark: SparkSession, root: str, grace: int = 30) -> DataFrame:
    """Share of returned loans brought back after more than 30 days, per branch."""
    return analytics.late_return_rate_by_branch(_lib(spark, root), grace=grace)


def member_cohort_activity(spark: SparkSession, root: str) -> DataFrame:
    """Borrowing of registration cohorts by months since registration."""
    return analytics.member_cohort_activity(_lib(spark, root))


def weekday_profile(spark: SparkSession, root: str) -> DataFrame:
    """Loans per branch and day of the week, for staffing."""
    return analytics.weekday_profile(_lib(spark, root))


def top_members_by_rent(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The members whose loans brought in the most rental."""
    return analytics.top_members_by_rent(_lib(spark, root), k=k)


def author_popularity(spark: SparkSession, root: str) -> DataFrame:
    """Loans, lent titles and borrowers per author."""
    return analytics.author_popularity(_lib(spark, root))


def publisher_income(spark: SparkSession, root: str) -> DataFrame:
    """Rental income and loans per publisher."""
    return analytics.publisher_income(_lib(spark, root))


def branch_open_loans(spark: SparkSession, root: str) -> DataFrame:
    """Current open loans and their rental value per branch."""
    return analytics.branch_open_loans(_lib(spark, root))


def status_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Books whose stored availability contradicts the loan records."""
    return analytics.status_conflicts(_lib(spark, root))


def approx_distinct_borrowers(spark: SparkSession, root: str, lg_buckets: int = 12) -> DataFrame:
    """Estimated distinct borrowers per book (HyperLogLog sketches)."""
    return analytics.approx_distinct_borrowers(_lib(spark, root), lg_buckets)


def approx_monthly_active_members(spark: SparkSession, root: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct borrowers per month (HyperLogLog++)."""
    return analytics.approx_monthly_active_members(_lib(spark, root), rsd=rsd)


def loan_duration_quantiles(spark: SparkSession, root: str, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile days kept per category."""
    return analytics.loan_duration_quantiles(_lib(spark, root), accuracy=accuracy)


def book_pairs(spark: SparkSession, root: str, min_members: int = 3) -> DataFrame:
    """Pairs of books that at least ``min_members`` members have both borrowed."""
    return cooccurrence.book_pairs(read_table(spark, root, "issued_status"), min_members)


def management_chain(spark: SparkSession, root: str) -> DataFrame:
    """Each employee's chain of branch managers: top, length and whether it loops."""
    return hierarchy.management_chain(read_table(spark, root, "employees"),
                                      read_table(spark, root, "branch"))


def member_lateness_profile(spark: SparkSession, root: str,
                            late_after_days: int = analytics.LATE_AFTER_DAYS) -> DataFrame:
    """Per member: returned loans, late returns, late share and average days kept."""
    return analytics.member_lateness_profile(_lib(spark, root), late_after_days=late_after_days)


def request_latency(spark: SparkSession, root: str) -> DataFrame:
    """Per server hour and kind: requests and the client-to-server delay."""
    return analytics.request_latency(read_table(spark, root, "issue_requests"),
                                     read_table(spark, root, "return_requests"))


def overdue_reminders(spark: SparkSession, root: str, as_of: dt.date | str | None = DEFAULT_AS_OF,
                      since: dt.date | str | None = None, grace_days: int = 30) -> DataFrame:
    """Reminders due in the week before the report date, one per unreturned loan."""
    return reports.overdue_reminders(_lib(spark, root),
                                     as_of=as_of, since=since, grace_days=grace_days)


def stock_shortfall(spark: SparkSession, root: str) -> DataFrame:
    """Books of which more were out at the same time than there are usable copies."""
    lib = _lib(spark, root)
    return demand.stock_shortfall(lib.loans, lib.returns, read_table(spark, root, "copies"))


def member_balances(spark: SparkSession, root: str, as_of: dt.date | str | None = DEFAULT_AS_OF, grace_days: int = 30,
                    rate: Decimal = DEFAULT_RATE) -> DataFrame:
    """What each member owes: fines for late loans, returned or not, less the payments made."""
    lib = _lib(spark, root)
    return accounts.member_balances(lib.loans, lib.returns, read_table(spark, root, "fine_payments"), as_of, grace_days, rate)


def settle_fines(spark: SparkSession, root: str, as_of: dt.date | str | None = DEFAULT_AS_OF, grace_days: int = 30,
                 rate: Decimal = DEFAULT_RATE) -> DataFrame:
    """Each late loan's fine and how much of it the member's payments cover, oldest loan first."""
    lib = _lib(spark, root)
    return accounts.settle_fines(lib.loans, lib.returns, read_table(spark, root, "fine_payments"), as_of, grace_days, rate)
