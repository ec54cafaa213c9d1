"""The nightly refresh: every stage's tables follow from the one before."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from shelfmark.operators import reports
from shelfmark.plans import refresh
from shelfmark.plans import reports as report_jobs
from shelfmark.sources.tables import read_table
from tests.compare import normalized


def test_nightly_refresh_stages_agree(spark, data_dir, scratch):
    root = f"{data_dir}/sf0.001"
    out = f"{scratch}/night"
    summary = {(r.stage, r.table_name): r.rows for r in refresh.nightly_refresh(spark, root, out).collect()}
    requests = (read_table(spark, root, "issue_requests").count()
                + read_table(spark, root, "return_requests").count())
    assert summary[("requests", "outcomes")] == requests
    outcomes = spark.read.parquet(f"{out}/requests/outcomes")
    issued = outcomes.where(F.col("outcome") == "issued").count()
    returned = outcomes.where(F.col("outcome") == "returned").count()
    assert summary[("final", "issued_status")] == summary[("load", "issued_status")] + issued
    assert summary[("final", "return_status")] == summary[("load", "return_status")] + returned
    assert summary[("final", "members")] == summary[("members", "members")]
    final = refresh._library(spark, {name: f"{out}/{path}" for name, path in (
        ("branch", "load/accepted/branch"), ("employees", "load/accepted/employees"),
        ("members", "members/members"), ("books", "requests/books"),
        ("issued_status", "requests/issued_status"), ("return_status", "requests/return_status"))})
    saved = spark.read.parquet(f"{out}/reports/branch_reports")
    assert normalized(saved.collect()) == normalized(reports.branch_performance(final).collect())


def test_kept_reports_are_saved_once(spark, data_dir, scratch):
    root = f"{data_dir}/sf0.001"
    for job, table in ((report_jobs.book_counts, "book_counts"), (report_jobs.cheap_books, "cheap_books"),
                       (report_jobs.branch_performance, "branch_reports"),
                       (report_jobs.active_members, "active_members"),
                       (report_jobs.overdue_fines, "overdue_fines")):
        saved = job(spark, root, scratch)
        assert spark.read.parquet(f"{scratch}/{table}").count() == saved.count()
        with pytest.raises(Exception):
            job(spark, root, scratch)
