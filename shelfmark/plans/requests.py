"""Request-processing jobs: the checkout and return procedures applied to logs.

Each job applies the request logs under ``root`` to the stored tables, writes
the new tables and the outcome table under ``out`` (a fresh folder under the
shared checkpoint folder when not given), and returns the outcomes read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfmark.operators import circulation, demand
from shelfmark.session import work_dir
from shelfmark.sources.sinks import write_table
from shelfmark.sources.tables import Library, read_table


def _out(spark: SparkSession, name: str, out: str | None) -> str:
    return out.rstrip("/") if out else work_dir(spark, name)


def write_request_result(result: circulation.RequestResult, base: str,
                         issues: bool = True, returns: bool = True) -> None:
    """Writes the new tables and the outcome tables; without checkouts (``issues``)
    no loans table and without returns no returns table, as neither then changes."""
    if issues:
        write_table(result.checkouts, f"{base}/checkout_outcomes")
        write_table(result.loans, f"{base}/issued_status")
    if returns:
        write_table(result.return_outcomes, f"{base}/return_outcomes")
        write_table(result.returns, f"{base}/return_status")
    if issues and returns:
        write_table(result.outcomes, f"{base}/outcomes")
    write_table(result.books, f"{base}/books")


def process_checkouts(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Checkout requests in seq order: lend available books, one outcome per request."""
    base = _out(spark, "process_checkouts", out)
    result = circulation.process_checkouts(Library.read(spark, root),
                                           read_table(spark, root, "issue_requests"))
    write_request_result(result, base, returns=False)
    return spark.read.parquet(f"{base}/checkout_outcomes").select("seq", "issued_id", "isbn",
                                                                  "outcome")


def process_returns(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Return requests in seq order: record returns of stored loans, free their books."""
    base = _out(spark, "process_returns", out)
    result = circulation.process_returns(Library.read(spark, root),
                                         read_table(spark, root, "return_requests"))
    write_request_result(result, base, issues=False)
    return spark.read.parquet(f"{base}/return_outcomes").select("seq", "return_id", "issued_id",
                                                                "outcome")


def apply_requests(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Both request logs together in seq order; new tables plus one outcome per request."""
    base = _out(spark, "apply_requests", out)
    result = circulation.apply_requests(Library.read(spark, root),
                                        read_table(spark, root, "issue_requests"),
                                        read_table(spark, root, "return_requests"))
    write_request_result(result, base)
    return spark.read.parquet(f"{base}/outcomes")


def unmet_demand(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Checkout requests refused as unavailable, per ISBN."""
    base = _out(spark, "unmet_demand", out)
    result = circulation.process_checkouts(Library.read(spark, root),
                                           read_table(spark, root, "issue_requests"))
    write_table(result.checkouts, f"{base}/checkout_outcomes")
    return circulation.unmet_demand(spark.read.parquet(f"{base}/checkout_outcomes"))


def request_outcome_daily(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Daily counts of request outcomes after applying both logs."""
    base = _out(spark, "request_outcome_daily", out)
    result = circulation.apply_requests(Library.read(spark, root),
                                        read_table(spark, root, "issue_requests"),
                                        read_table(spark, root, "return_requests"))
    write_table(result.checkouts, f"{base}/checkout_outcomes")
    write_table(result.return_outcomes, f"{base}/return_outcomes")
    written = circulation.RequestResult(
        outcomes=None, loans=None, returns=None, books=None, new_loans=None, new_returns=None,
        status_writes=None,
        checkouts=spark.read.parquet(f"{base}/checkout_outcomes"),
        return_outcomes=spark.read.parquet(f"{base}/return_outcomes"))
    return circulation.outcome_daily(written)


def waiting_list(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Members still waiting for a book they were refused, in order, after applying both logs."""
    base = _out(spark, "waiting_list", out)
    result = circulation.apply_requests(Library.read(spark, root), read_table(spark, root, "issue_requests"),
                                        read_table(spark, root, "return_requests"))
    write_table(result.checkouts, f"{base}/checkout_outcomes")
    return demand.waiting_list(spark.read.parquet(f"{base}/checkout_outcomes"))


def branch_transfer_suggestions(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Books refused at one branch of which another branch has a free copy."""
    base = _out(spark, "branch_transfer_suggestions", out)
    lib, requests = Library.read(spark, root), read_table(spark, root, "issue_requests")
    write_table(circulation.process_checkouts(lib, requests).checkouts, f"{base}/checkout_outcomes")
    return demand.branch_transfer_suggestions(spark.read.parquet(f"{base}/checkout_outcomes"), requests, lib.employees,
                                              lib.branch, read_table(spark, root, "copies"))
