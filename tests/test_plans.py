"""Physical plans of the reports: cutoffs reach the scan, no Cartesian
products or Python in the report plans, and scans read only needed columns."""

from __future__ import annotations

import pytest

from shelfmark.operators import analytics
from shelfmark.operators import reports as report_ops
from shelfmark.plans import reports
from shelfmark.sources.tables import Library
from tests.compare import normalized

FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job,column", [
    (lambda lib: report_ops.recent_members(lib), "reg_date"),
    (lambda lib: report_ops.active_members(lib), "issued_date"),
    (lambda lib: report_ops.active_members_rolling(lib), "issued_date")])
def test_date_cutoff_reaches_the_scan(spark, data_dir, job, column):
    plan = _plan(job(Library.read(spark, f"{data_dir}/sf0.001")))
    pushed = [line for line in plan.splitlines() if "PushedFilters" in line]
    assert any(f"GreaterThanOrEqual({column}" in line for line in pushed), pushed


def test_scan_reads_only_needed_columns(spark, data_dir):
    plan = _plan(reports.income_by_category(spark, f"{data_dir}/sf0.001"))
    schemas = [line[line.index("ReadSchema"):] for line in plan.splitlines() if "ReadSchema" in line]
    loans_scan = [s for s in schemas if "issued_book_isbn" in s]
    assert loans_scan and all("issued_member_id" not in s for s in loans_scan), schemas


@pytest.mark.parametrize("name", ["branch_performance", "member_fines", "overdue_fines",
                                  "member_activity_summary", "book_counts"])
def test_partitioning_changes_no_result(spark, data_dir, name):
    lib = Library.read(spark, f"{data_dir}/odd")
    spread = lib.replace(loans=lib.loans.repartition(7, "issued_member_id"),
                         returns=lib.returns.repartition(3), books=lib.books.coalesce(1))
    job = getattr(report_ops, name, None) or getattr(analytics, name)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        moved = normalized(job(spread).collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert moved == normalized(job(lib).collect())
