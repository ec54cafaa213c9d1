"""Set-based request processing against the one-at-a-time model."""

from __future__ import annotations

import datetime as dt

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from shelfmark.operators import circulation
from shelfmark.sources.schemas import TABLES
from shelfmark.sources.tables import Library, read_table
from tests.sequential_model import replay


def _collect_inputs(lib, issues, rets):
    books = {r.isbn: (r.book_title, r.status) for r in lib.books.collect()}
    members = {r.member_id for r in lib.members.collect()}
    employees = {r.emp_id for r in lib.employees.collect()}
    loans = [(r.issued_id, r.issued_book_isbn) for r in lib.loans.collect()]
    returns = [r.return_id for r in lib.returns.collect()]
    return (books, members, employees, loans, returns,
            [r.asDict() for r in issues.collect()], [r.asDict() for r in rets.collect()])


def check_against_model(lib, issues, rets, rows_per_bucket=1_000_000):
    result = circulation.apply_requests(lib, issues, rets, rows_per_bucket=rows_per_bucket)
    outcomes, status, new_loans, new_returns = replay(*_collect_inputs(lib, issues, rets))
    got = {r.seq: r.outcome for r in result.outcomes.collect()}
    assert got == outcomes
    final = {r.isbn: r.status for r in result.books.collect()}
    assert final == status
    stored = lib.loans.count()
    assert result.loans.count() == stored + len(new_loans)
    assert result.returns.count() == lib.returns.count() + len(new_returns)
    return result


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_apply_requests_matches_model(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    lib = Library.read(spark, root)
    check_against_model(lib, read_table(spark, root, "issue_requests"),
                        read_table(spark, root, "return_requests"))


def test_apply_requests_matches_model_with_small_buckets(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    lib = Library.read(spark, root)
    check_against_model(lib, read_table(spark, root, "issue_requests"),
                        read_table(spark, root, "return_requests"), rows_per_bucket=17)


# Made-up library for the property test: three books (one hot), two members,
# one employee and two stored loans, one of them already returned.
BOOKS = [("I1", "Title One", "yes"), ("I2", "Title Two", "no"), ("I3", "Title Three", "Yes ")]
IDS = ["IQ1", "IQ2", "IQ3", "IQ4", "IS1", None, "IQ0000000001X"]


def _small_library(spark):
    def table(name, rows):
        return spark.createDataFrame(rows, TABLES[name].schema)

    return Library(
        branch=table("branch", [("B1", "E1", "1 Main St", None)]),
        employees=table("employees", [("E1", "Kit", "Clerk", 100, "B1")]),
        members=table("members", [("M1", "Ann", "x", None), ("M2", "Bo", "y", None)]),
        books=table("books", [(i, t, "Fiction", 1.0, s, "A", "P") for i, t, s in BOOKS]),
        loans=table("issued_status", [("IS1", "M1", "Title One", None, "I1", "E1"),
                                      ("IS2", "M2", "Title Two", None, "I2", "E1")]).withColumn(
            "issued_date", F.to_date(F.lit("2024-01-01"))),
        returns=table("return_status", [("RS1", "IS1", None, None, None)]))


def _requests(spark, draws):
    at = dt.datetime(2025, 1, 2, 9, 0)
    issues, rets = [], []
    for seq, (kind, a, b) in enumerate(draws, start=1):
        if kind == "checkout":
            issues.append((seq, at, at, IDS[a % len(IDS)], ["M1", "M2", None, "M9"][b % 4],
                           ["I1", "I1", "I2", "I3", "I9", None][(a + b) % 6], "E1"))
        else:
            rets.append((seq, at, at, f"RQ{a % 4}", (IDS + ["IS2", "is2"])[b % 9]))
    return (spark.createDataFrame(issues, TABLES["issue_requests"].schema),
            spark.createDataFrame(rets, TABLES["return_requests"].schema))


def test_apply_requests_matches_model_on_generated_batches(spark):
    lib = _small_library(spark)
    draw = st.tuples(st.sampled_from(["checkout", "return"]), st.integers(0, 20), st.integers(0, 20))

    @settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
    @given(st.lists(draw, min_size=1, max_size=25), st.sampled_from([1, 3, 1_000_000]))
    def check(draws, bucket):
        issues, rets = _requests(spark, draws)
        check_against_model(lib, issues, rets, rows_per_bucket=bucket)

    check()


def test_a_book_lent_and_returned_a_thousand_times(spark):
    """A chain of dependent requests, with a second return of an old loan now and then."""
    at = dt.datetime(2025, 1, 2, 9, 0)
    issues, rets = [], []
    for i in range(1000):
        issues.append((10 * i, at, at, f"IQ{i}", "M1", "I1", "E1"))
        if i % 97 != 50:  # not returned in time, so the next checkout finds it lent
            rets.append((10 * i + 5, at, at, f"RQ{i}", f"IQ{i}"))
        if i % 97 == 52:
            rets.append((10 * i + 6, at, at, f"RX{i}", f"IQ{i - 2}"))
    result = check_against_model(
        _small_library(spark), spark.createDataFrame(issues, TABLES["issue_requests"].schema),
        spark.createDataFrame(rets, TABLES["return_requests"].schema))
    outcomes = {r.outcome for r in result.outcomes.collect()}
    assert outcomes == {"issued", "returned", "unavailable", "unknown_loan"}
    assert result.checkouts.where("seq = 10").first().message == "Book issued: Title One"
    assert result.checkouts.where("seq = 510").first().message == "Book not available: I1"
    assert result.return_outcomes.where("seq = 5").first().message == "Return recorded for loan IQ0"
    assert result.return_outcomes.where("seq = 515").first().message == "Return refused: unknown_loan"
