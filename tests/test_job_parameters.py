"""Report jobs take another date, key or limit, and loading reports empty tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from shelfmark.plans import maintenance, refresh, reports
from shelfmark.sources.schemas import LOAD_ORDER, TABLES


def test_jobs_follow_their_parameters(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    assert reports.top_employees(spark, root, k=1).count() == 1
    assert {r.issued_emp_id for r in reports.loans_by_employee(spark, root, emp_id="E0000002")
            .select("issued_emp_id").distinct().collect()} <= {"E0000002"}
    early = reports.overdue_fines(spark, root, as_of="2022-01-01").agg(F.sum("sum_fine")).first()[0]
    late = reports.overdue_fines(spark, root, as_of=dt.date(2025, 1, 1)).agg(F.sum("sum_fine")).first()[0]
    assert (early or 0) < late


def test_loading_reports_a_row_for_an_empty_table(spark, data_dir, scratch):
    for name in LOAD_ORDER:
        table = spark.read.parquet(f"{data_dir}/sf0.001/{name}.parquet")
        (table.limit(0) if name == "return_status" else table).write.parquet(f"{scratch}/in/{name}.parquet")
    rows = {r.table_name: r for r in maintenance.load_library_tables(spark, f"{scratch}/in").collect()}
    assert set(rows) == set(LOAD_ORDER) and len(TABLES) >= 6
    assert tuple(rows["return_status"])[1:] == (0, 0, 0)


def test_refreshed_fines_follow_the_given_date(spark, data_dir, scratch):
    fines = []
    for as_of in ("2025-01-01", "2025-04-01"):
        refresh.nightly_refresh(spark, f"{data_dir}/sf0.001", f"{scratch}/{as_of}", as_of=as_of).count()
        fines.append(spark.read.parquet(f"{scratch}/{as_of}/reports/overdue_fines").agg(F.sum("sum_fine")).first()[0])
    assert fines[0] < fines[1]
