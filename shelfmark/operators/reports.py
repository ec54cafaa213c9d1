"""Circulation reports over the six base tables.

Every function takes the Library bundle (and parameters) and returns a lazy
DataFrame; nothing is collected. Counts are taken before joining to a
dimension whenever the dimension's key is unique, so the large loan table is
reduced by a partial (map-side) aggregation before any join shuffle, and a
hot key (the self-service kiosk, a bestseller) is folded locally first.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfmark.functions.dates import DEFAULT_AS_OF, add_months, as_date, month_of, month_start
from shelfmark.functions.money import DEFAULT_RATE, FINE_TYPE, fine
from shelfmark.functions.text import norm_status
from shelfmark.operators.loans import returned_ids, with_unreturned_flag
from shelfmark.sources.tables import Library

LOAN_COLUMNS = ["issued_id", "issued_member_id", "issued_book_name", "issued_date",
                "issued_book_isbn", "issued_emp_id"]
BOOK_COLUMNS = ["isbn", "book_title", "category", "rental", "status", "author", "publisher"]
MEMBER_COLUMNS = ["member_id", "member_name", "member_address", "reg_date"]


# ---- lookups -------------------------------------------------------------

def loans_by_employee(lib: Library, emp_id: str = "E0000001") -> DataFrame:
    """All loans processed by one employee, repeated rows kept."""
    return lib.loans.where(F.col("issued_emp_id") == F.lit(emp_id)).select(*LOAN_COLUMNS)


def loans_of_book(lib: Library, isbn: str = "978-0-000-00001-9") -> DataFrame:
    """Every loan of one ISBN, repeated rows kept."""
    return lib.loans.where(F.col("issued_book_isbn") == F.lit(isbn)).select(*LOAN_COLUMNS)


def lookup(df: DataFrame, column: str, keys: Iterable[str] | DataFrame) -> DataFrame:
    """Rows of ``df`` whose ``column`` equals one of ``keys`` (exact match).

    A few keys become an IN filter that reaches the Parquet scan; a DataFrame
    of keys (first column) becomes a semi join, so a key list of any size is
    matched without passing through the driver.
    """
    if isinstance(keys, DataFrame):
        wanted = keys.select(F.col(keys.columns[0]).alias(column)).distinct()
        return df.join(wanted, column, "left_semi").select(*df.columns)
    return df.where(F.col(column).isin(list(keys)))


def not_in(df: DataFrame, column: str, keys: DataFrame) -> DataFrame:
    """Rows whose ``column`` is NOT IN the first column of ``keys``, with SQL's
    NULL rules: a NULL key makes the answer unknown for every row, so nothing
    is returned, and a row with a NULL value is never returned either. (A
    plain anti join would keep both.)"""
    key = keys.columns[0]
    has_null = keys.where(F.col(key).isNull()).limit(1).count() > 0
    if has_null:
        return df.where(F.lit(False))
    wanted = keys.select(F.col(key).alias(column)).distinct()
    return df.where(F.col(column).isNotNull()).join(wanted, column, "left_anti").select(*df.columns)


def books_in_category(lib: Library, category: str = "Classic") -> DataFrame:
    return lib.books.where(F.col("category") == F.lit(category)).select(*BOOK_COLUMNS)


def books_by_status(lib: Library, status: str = "yes") -> DataFrame:
    """Books whose status, trailing spaces removed, equals the parameter ignoring case."""
    return (lib.books.where(norm_status("status") == F.lit(status.lower()))
            .select(*BOOK_COLUMNS))


def books_by_price(lib: Library, threshold: float = 4.0, side: str = "below") -> DataFrame:
    """Books strictly below (or above) a rental threshold; NULL rentals never qualify."""
    rental = F.col("rental")
    cond = rental < F.lit(threshold) if side == "below" else rental > F.lit(threshold)
    return lib.books.where(cond).select(*BOOK_COLUMNS)


def cheap_books(lib: Library, threshold: float = 4.0) -> DataFrame:
    return books_by_price(lib, threshold, "below")


def books_above_price(lib: Library, threshold: float = 4.0) -> DataFrame:
    return books_by_price(lib, threshold, "above")


def recent_members(lib: Library, as_of: dt.date | str | None = DEFAULT_AS_OF,
                   days: int = 180) -> DataFrame:
    """Members registered on or after as_of - days (future dates included)."""
    cutoff = as_date(as_of) - dt.timedelta(days=days)
    return lib.members.where(F.col("reg_date") >= F.lit(cutoff)).select(*MEMBER_COLUMNS)


def member_history(lib: Library, member_id: str = "C000000001") -> DataFrame:
    """One member's loans, each with its returns (one row per return, or one with NULLs)."""
    loans = lib.loans.where(F.col("issued_member_id") == F.lit(member_id))
    rets = lib.returns.where(F.col("issued_id").isNotNull()).select("issued_id", "return_id",
                                                                    "return_date")
    return loans.join(rets, "issued_id", "left").select(*LOAN_COLUMNS, "return_id", "return_date")


# ---- counts and rankings -------------------------------------------------

def repeat_borrowers(lib: Library, more_than: int = 1) -> DataFrame:
    return (lib.loans.groupBy("issued_member_id")
            .agg(F.count(F.lit(1)).alias("issued_times"))
            .where(F.col("issued_times") > F.lit(more_than)))


def _loan_counts_per_book(lib: Library) -> DataFrame:
    counts = (lib.loans.where(F.col("issued_book_isbn").isNotNull())
              .groupBy(F.col("issued_book_isbn").alias("isbn"))
              .agg(F.count(F.lit(1)).alias("no_issued")))
    return counts.join(lib.books.select("isbn", "book_title"), "isbn", "inner")


def book_counts(lib: Library) -> DataFrame:
    """Loans per lent book; never-lent books and loans naming no book are absent."""
    return _loan_counts_per_book(lib).select("isbn", "book_title", "no_issued")


def high_demand_books(lib: Library, k: int = 10) -> DataFrame:
    """The k most-lent books; ties go to the smaller isbn. The limit is the report."""
    return (book_counts(lib).orderBy(F.desc("no_issued"), F.asc("isbn")).limit(k))


def income_by_category(lib: Library) -> DataFrame:
    """Current rental price summed once per loan row, by the book's category."""
    per_book = (lib.loans.where(F.col("issued_book_isbn").isNotNull())
                .groupBy(F.col("issued_book_isbn").alias("isbn"))
                .agg(F.count(F.lit(1)).alias("n")))
    return (per_book.join(lib.books.select("isbn", "category", "rental"), "isbn", "inner")
            .groupBy("category")
            .agg(F.sum(F.col("rental") * F.col("n")).alias("total_rent_by_category")))


def _employee_counts(lib: Library) -> DataFrame:
    counts = (lib.loans.where(F.col("issued_emp_id").isNotNull())
              .groupBy("issued_emp_id").agg(F.count(F.lit(1)).alias("total_book_issued")))
    staff = lib.employees.select(F.col("emp_id").alias("issued_emp_id"), "emp_name", "branch_id")
    return counts.join(staff, "issued_emp_id", "inner").select(
        "issued_emp_id", "emp_name", "total_book_issued", "branch_id")


def top_employees(lib: Library, k: int = 3, by: str = "count") -> DataFrame:
    """Top k employees by loans processed, or (by='name') first k by name descending."""
    if by == "name":
        order = [F.col("emp_name").desc_nulls_last(), F.asc("issued_emp_id")]
    else:
        order = [F.desc("total_book_issued"), F.asc("issued_emp_id")]
    return _employee_counts(lib).orderBy(*order).limit(k)


def top_employees_by_name(lib: Library, k: int = 3) -> DataFrame:
    return top_employees(lib, k, by="name")


# ---- joins across tables -------------------------------------------------

def staff_directory(lib: Library) -> DataFrame:
    """Staff with their branch's manager (who may work elsewhere) and branch contact."""
    staff = lib.employees.alias("e")
    managers = lib.employees.select(F.col("emp_id").alias("m_id"), F.col("emp_name").alias("manager_name"))
    branches = lib.branch.select("branch_id", "manager_id", "branch_address", "contact_no")
    return (staff.join(branches, "branch_id", "inner")
            .join(managers, F.col("manager_id") == F.col("m_id"), "inner")
            .select("emp_id", "emp_name", F.col("position").alias("emp_position"), "manager_name",
                    "branch_address", "contact_no"))


def open_loans(lib: Library) -> DataFrame:
    """Loans whose issued_id has no return row (an undated return still counts as a return)."""
    return lib.loans.join(returned_ids(lib.returns), "issued_id", "left_anti").select(*LOAN_COLUMNS)


def overdue_loans(lib: Library, as_of: dt.date | str | None = DEFAULT_AS_OF,
                  grace_days: int = 60) -> DataFrame:
    """Loans kept longer than the grace period: days to the return date, or to as_of if
    the return row's date is NULL or there is none. Late returns are included and a
    loan with two returns gives two rows."""
    day = as_date(as_of)
    rets = lib.returns.where(F.col("issued_id").isNotNull()).select("issued_id", "return_date")
    days = (F.datediff(F.coalesce(F.col("return_date"), F.lit(day)), F.col("issued_date"))
            - F.lit(grace_days))
    late = (lib.loans.join(rets, "issued_id", "left")
            .withColumn("days_overdue", days.cast("int"))
            .where(F.col("days_overdue") > 0))
    people = lib.members.select(F.col("member_id"), "member_name")
    return (late.join(people, F.col("issued_member_id") == F.col("member_id"), "inner")
            .select("member_id", "member_name", F.col("issued_book_name").alias("book_title"),
                    "issued_id", "issued_date", "return_date", "days_overdue"))


def branch_performance(lib: Library) -> DataFrame:
    """Loans, returns and revenue per branch of the issuing employee.

    Every loan row joins every return row of its issued_id, so a loan returned
    twice counts twice, as the source system's report does. Rows are first
    reduced to counts per (employee, isbn), which is exact because employees
    and books are keyed uniquely, and only those counts meet the dimensions.
    """
    rets = lib.returns.where(F.col("issued_id").isNotNull()).select(
        "issued_id", F.lit(1).alias("_ret"))
    per_emp_book = (lib.loans.select("issued_id", "issued_emp_id", "issued_book_isbn")
                    .where(F.col("issued_emp_id").isNotNull() & F.col("issued_book_isbn").isNotNull())
                    .join(rets, "issued_id", "left")
                    .groupBy("issued_emp_id", "issued_book_isbn")
                    .agg(F.count(F.lit(1)).alias("n"), F.count("_ret").alias("n_ret")))
    staff = lib.employees.select(F.col("emp_id").alias("issued_emp_id"), "branch_id")
    branches = lib.branch.select("branch_id", "manager_id")
    prices = lib.books.select(F.col("isbn").alias("issued_book_isbn"), "rental")
    return (per_emp_book.join(prices, "issued_book_isbn", "inner")
            .join(staff, "issued_emp_id", "inner")
            .join(branches, "branch_id", "inner")
            .groupBy("branch_id", "manager_id")
            .agg(F.sum("n").alias("num_of_issued_books"),
                 F.sum("n_ret").alias("num_of_returned_books"),
                 F.sum(F.col("rental") * F.col("n")).alias("revenue"))
            .select("branch_id", "manager_id",
                    F.col("num_of_issued_books").cast("bigint"),
                    F.col("num_of_returned_books").cast("bigint"), "revenue"))


def active_members(lib: Library, as_of: dt.date | str | None = DEFAULT_AS_OF,
                   months: int = 2, window: str = "calendar") -> DataFrame:
    """Members with a loan dated on or after a cutoff.

    window='calendar': fewer than ``months`` month boundaries back, i.e. from
    the first day of the month (months - 1) before as_of's month.
    window='rolling': as_of moved back ``months`` calendar months.
    Later dates, even after as_of, count.
    """
    day = as_date(as_of)
    if window == "calendar":
        cutoff = add_months(month_start(day), 1 - months)
    else:
        cutoff = add_months(day, -months)
    recent = lib.loans.where(F.col("issued_date") >= F.lit(cutoff)).select(
        F.col("issued_member_id").alias("member_id"))
    return lib.members.join(recent, "member_id", "left_semi").select(*MEMBER_COLUMNS)


def active_members_rolling(lib: Library, as_of: dt.date | str | None = DEFAULT_AS_OF,
                           months: int = 2) -> DataFrame:
    return active_members(lib, as_of, months, window="rolling")


def _fine_loans(lib: Library, as_of: dt.date) -> DataFrame:
    """Distinct (member, issued_id, issued_date) loans with unreturned flag and age."""
    loans = lib.loans.select("issued_member_id", "issued_id", "issued_date").dropDuplicates()
    return (with_unreturned_flag(loans, lib.returns)
            .withColumn("age", F.datediff(F.lit(as_of), F.col("issued_date"))))


def member_fines(lib: Library, as_of: dt.date | str | None = DEFAULT_AS_OF,
                 grace_days: int = 30, rate: Decimal = DEFAULT_RATE,
                 overdue_only: bool = False) -> DataFrame:
    """Fines per member over unreturned loans at ``rate`` per day beyond the grace period.

    overdue_only=False keeps every unreturned loan, so loans younger than the
    grace period give negative fines (the source system's query as written).
    overdue_only=True counts only loans past the grace period, lists only
    members with one, and adds num_of_issued_books over all their loans.
    """
    day = as_date(as_of)
    loans = _fine_loans(lib, day).withColumn("fine", fine(F.col("age") - F.lit(grace_days), rate))
    if not overdue_only:
        return (loans.where(F.col("is_unreturned"))
                .groupBy("issued_member_id")
                .agg(F.count(F.lit(1)).alias("num_of_overdue_books"),
                     F.sum("fine").cast(FINE_TYPE).alias("sum_fine")))
    overdue = F.col("is_unreturned") & (F.col("age") > F.lit(grace_days))
    return (loans.groupBy("issued_member_id")
            .agg(F.count_if(overdue).alias("num_of_overdue_books"),
                 F.sum(F.when(overdue, F.col("fine"))).cast(FINE_TYPE).alias("sum_fine"),
                 F.count(F.lit(1)).alias("num_of_issued_books"))
            .where(F.col("num_of_overdue_books") > 0))


def overdue_fines(lib: Library, as_of: dt.date | str | None = DEFAULT_AS_OF,
                  grace_days: int = 30, rate: Decimal = DEFAULT_RATE) -> DataFrame:
    return member_fines(lib, as_of, grace_days, rate, overdue_only=True)


def damaged_book_borrowers(lib: Library, more_than: int = 2) -> DataFrame:
    """Members with more than ``more_than`` loans of damaged books, one row per title."""
    damaged = (lib.books.where(norm_status("status") == F.lit("damaged"))
               .select(F.col("isbn").alias("issued_book_isbn"), "book_title"))
    people = lib.members.select(F.col("member_id").alias("issued_member_id"), "member_name")
    per_title = (lib.loans.join(damaged, "issued_book_isbn", "inner")
                 .groupBy("issued_member_id", "book_title")
                 .agg(F.count(F.lit(1)).alias("times_issued"))
                 .join(people, "issued_member_id", "inner"))
    totals = (per_title.groupBy("issued_member_id")
              .agg(F.sum("times_issued").alias("member_total"))
              .where(F.col("member_total") > F.lit(more_than)))
    return (per_title.join(totals, "issued_member_id", "inner")
            .select(F.col("issued_member_id").alias("member_id"), "member_name", "book_title",
                    F.col("times_issued").cast("bigint"), F.col("member_total").cast("bigint")))


# ---- staff and membership ------------------------------------------------

def salary_summary(lib: Library) -> DataFrame:
    return (lib.employees.groupBy("branch_id", "position")
            .agg(F.count(F.lit(1)).alias("headcount"),
                 F.sum("salary").cast("bigint").alias("total_salary"),
                 F.avg("salary").alias("avg_salary")))


def registration_trend(lib: Library) -> DataFrame:
    return (lib.members.where(F.col("reg_date").isNotNull())
            .groupBy(month_of("reg_date").alias("month"))
            .agg(F.count(F.lit(1)).alias("new_members")))


def never_lent_books(lib: Library) -> DataFrame:
    named = lib.loans.where(F.col("issued_book_isbn").isNotNull()).select(
        F.col("issued_book_isbn").alias("isbn"))
    return lib.books.join(named, "isbn", "left_anti").select(*BOOK_COLUMNS)


def loans_before_registration(lib: Library) -> DataFrame:
    people = lib.members.select(F.col("member_id").alias("issued_member_id"), "reg_date")
    return (lib.loans.select("issued_id", "issued_member_id", "issued_date")
            .join(people, "issued_member_id", "inner")
            .where(F.col("issued_date") < F.col("reg_date"))
            .select("issued_id", "issued_member_id", "issued_date", "reg_date")
            .dropDuplicates())


def duplicate_returns(lib: Library) -> DataFrame:
    return (lib.returns.where(F.col("issued_id").isNotNull())
            .groupBy("issued_id")
            .agg(F.count_distinct("return_id").alias("returns"),
                 F.min("return_date").alias("first_return_date"),
                 F.max("return_date").alias("last_return_date"))
            .where(F.col("returns") >= 2))


def title_mismatches(lib: Library) -> DataFrame:
    """Loans whose copied title differs from the catalogue title (NULL on one side differs)."""
    cat = lib.books.select(F.col("isbn"), "book_title")
    loan = F.col("issued_book_name")
    book = F.col("book_title")
    same_folded = F.coalesce(F.lower(F.trim(loan)) == F.lower(F.trim(book)), F.lit(False))
    return (lib.loans.select("issued_id", "issued_book_isbn", "issued_book_name")
            .join(cat, F.col("issued_book_isbn") == F.col("isbn"), "inner")
            .where(~loan.eqNullSafe(book))
            .select("issued_id", "isbn", "issued_book_name", "book_title",
                    same_folded.alias("case_or_space_only"))
            .dropDuplicates())


def dormant_members(lib: Library, as_of: dt.date | str | None = DEFAULT_AS_OF,
                    days: int = 365) -> DataFrame:
    cutoff = as_date(as_of) - dt.timedelta(days=days)
    last = (lib.loans.where(F.col("issued_date").isNotNull())
            .groupBy(F.col("issued_member_id").alias("member_id"))
            .agg(F.max("issued_date").alias("last_loan_date"))
            .where(F.col("last_loan_date") < F.lit(cutoff)))
    return lib.members.join(last, "member_id", "inner").select("member_id", "member_name",
                                                               "last_loan_date")


def overdue_notices(lib: Library, as_of: dt.date | str | None = DEFAULT_AS_OF,
                    grace_days: int = 30, rate: Decimal = DEFAULT_RATE) -> DataFrame:
    """One notice per unreturned loan past the grace period, with address and fine so far."""
    day = as_date(as_of)
    loans = (lib.loans.where(F.col("issued_date") < F.lit(day - dt.timedelta(days=grace_days)))
             .select("issued_member_id", "issued_id", "issued_date", "issued_book_isbn")
             .dropDuplicates())
    age = F.datediff(F.lit(day), F.col("issued_date"))
    late = (with_unreturned_flag(loans, lib.returns)
            .where("is_unreturned")
            .withColumn("days_overdue", (age - F.lit(grace_days)).cast("int")))
    people = lib.members.select(F.col("member_id").alias("issued_member_id"), "member_name",
                                "member_address")
    titles = lib.books.select(F.col("isbn").alias("issued_book_isbn"), "book_title")
    return (late.join(people, "issued_member_id", "inner")
            .join(titles, "issued_book_isbn", "left")
            .select(F.col("issued_member_id").alias("member_id"), "member_name", "member_address",
                    "issued_id", "book_title", "issued_date", "days_overdue",
                    fine(F.col("days_overdue"), rate).alias("fine")))



# Reminder stages: name and days overdue (past the grace period) at which each is sent.
REMINDER_STAGES = (("first", 1), ("second", 15), ("final", 30))


def overdue_reminders(lib: Library, as_of: dt.date | str | None = DEFAULT_AS_OF,
                      since: dt.date | str | None = None, grace_days: int = 30) -> DataFrame:
    """Reminders that fell due in the run window (since, as_of]: one row per
    unreturned loan that reached a reminder stage in the window, with the
    highest such stage, so a daily or weekly run sends each reminder once.

    ``since`` is the previous run's as_of (default: seven days before as_of).
    A stage is reached on issue date + grace_days + its day count.
    """
    day = as_date(as_of)
    start = as_date(since) if since is not None else day - dt.timedelta(days=7)
    days = [grace_days + n for _, n in REMINDER_STAGES]
    loans = (lib.loans.where((F.col("issued_date") > F.lit(start - dt.timedelta(days=max(days))))
                             & (F.col("issued_date") <= F.lit(day - dt.timedelta(days=min(days)))))
             .select("issued_member_id", "issued_id", "issued_date", "issued_book_isbn")
             .dropDuplicates())
    open_loans = with_unreturned_flag(loans, lib.returns).where("is_unreturned")
    due = [F.when(F.date_add("issued_date", grace_days + n).between(
                      F.date_add(F.lit(start), 1), F.lit(day)),
                  F.struct(F.lit(i).alias("level"), F.lit(name).alias("reminder"),
                           F.date_add("issued_date", grace_days + n).alias("due_date")))
           for i, (name, n) in enumerate(REMINDER_STAGES)]
    reached = (open_loans.withColumn("_due", F.array_max(F.filter(F.array(*due),
                                                                  lambda x: x.isNotNull())))
               .where(F.col("_due").isNotNull()))
    people = lib.members.select(F.col("member_id").alias("issued_member_id"), "member_name",
                                "member_address")
    titles = lib.books.select(F.col("isbn").alias("issued_book_isbn"), "book_title")
    return (reached.join(people, "issued_member_id", "inner")
            .join(titles, "issued_book_isbn", "left")
            .select(F.col("issued_member_id").alias("member_id"), "member_name", "member_address",
                    "issued_id", "book_title", "issued_date",
                    (F.datediff(F.lit(day), F.col("issued_date")) - grace_days).cast("int")
                    .alias("days_overdue"),
                    F.col("_due.reminder").alias("reminder"), F.col("_due.due_date").alias("due_date")))
