"""CSV loading, table creation, column widening, row inserts and the named checks."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from shelfmark.operators import changes, integrity
from shelfmark.operators import reports as report_ops
from shelfmark.sources import files
from shelfmark.sources.schemas import TABLES
from shelfmark.sources.tables import Library, read_table

# Made-up employee rows: a decimal salary, a bad salary, a NULL word, a
# quoted name with a comma and a name over the declared width.
EMPLOYEES_CSV = """emp_id,emp_name,position,salary,branch_id
E0000101,"Ames, Kit",Clerk,52000.00,B001
E0000102,Lee Park,Manager,NULL,B002
E0000103,Jo Smith,Clerk,lots,B001
E0000104,A Name Much Longer Than Twenty Five,Clerk,41000,B999
"""
BRANCH_CSV = """branch_id,manager_id,branch_address,contact_no
B001,E0000102,"1 Main St, Springfield",+15550100
"""


def _write(folder, name, text):
    path = folder / f"{name}.csv"
    path.write_text(text)
    return str(path)


def test_load_csv_types_values_and_rejects(spark, tmp_path):
    emp = files.load_csv(spark, _write(tmp_path, "employees", EMPLOYEES_CSV), "employees")
    rows = {r.emp_id: r for r in emp.rows.collect()}
    assert set(rows) == {"E0000101", "E0000102", "E0000104"}
    assert rows["E0000101"].salary == 52000 and rows["E0000101"].emp_name == "Ames, Kit"
    assert rows["E0000102"].salary is None
    bad = emp.rejects.collect()
    assert [(r.emp_id, r.salary, r.bad_columns) for r in bad] == [("E0000103", "lots", ["salary"])]
    assert emp.rows.schema["emp_name"].metadata["max_length"] == 25
    branch = files.load_csv(spark, _write(tmp_path, "branch", BRANCH_CSV), "branch").rows.collect()
    assert branch[0].contact_no == "+15550100"


def test_create_table_and_widen_column(spark, tmp_path):
    path = str(tmp_path / "members")
    empty = files.create_table(spark, path, "members")
    assert empty.count() == 0 and empty.columns == TABLES["members"].columns
    with pytest.raises(Exception):
        files.create_table(spark, path, "members")
    assert files.create_table(spark, path, "members", replace=True).count() == 0
    emp = files.load_csv(spark, _write(tmp_path, "employees", EMPLOYEES_CSV), "employees").rows
    assert integrity.width_violations(emp, "employees").count() == 1
    wide = files.widen_column(emp, "emp_name", 40)
    assert wide.schema["emp_name"].metadata["max_length"] == 40
    assert integrity.width_violations(wide, "employees").count() == 0
    with pytest.raises(ValueError):
        files.widen_column(wide, "emp_name", 10)


def test_insert_rows_checks_keys_widths_and_parents(spark, data_dir):
    lib = Library.read(spark, f"{data_dir}/sf0.001")
    stored = lib.members.select("member_id").first().member_id
    # Made-up members: one new, one repeating a stored id, one with a NULL
    # key, two sharing a new id, and one given only its id.
    new = spark.createDataFrame(
        [("C900000001", "New Reader", "9 Elm St", dt.date(2024, 5, 1)),
         (stored, "Copy", "x", None), (None, "No Key", "y", None),
         ("C900000002", "Twin A", "a", None), ("C900000002", "Twin B", "b", None)],
        "member_id string, member_name string, member_address string, reg_date date")
    only_id = spark.createDataFrame([("C900000003",)], "member_id string")
    result = changes.insert_rows(lib.members, new.unionByName(only_id, allowMissingColumns=True),
                                 "members")
    reasons = {(r.member_id, r.reason) for r in result.refused.collect()}
    assert reasons == {(stored, "existing_key"), (None, "null_key"),
                       ("C900000002", "duplicate_key")}
    assert result.table.count() == lib.members.count() + 2
    added = result.table.where(F.col("member_id") == "C900000003").first()
    assert added.member_name is None and added.reg_date is None
    # A loan naming an unknown member is an orphan when members are given.
    loan = read_table(spark, f"{data_dir}/sf0.001", "issued_status").limit(1).withColumn(
        "issued_id", F.lit("IS99999999")).withColumn("issued_member_id", F.lit("C999999999"))
    refused = changes.insert_rows(lib.loans, loan, "issued_status",
                                  {"members": lib.members}).refused.collect()
    assert [r.reason for r in refused] == ["orphan"]


def test_named_checks_cover_the_report(spark, data_dir):
    root = f"{data_dir}/odd"
    tables = Library.read(spark, root).by_table_name()
    report = integrity.integrity_report(tables)
    orphan_rows = integrity.orphans(tables).count()
    assert report.where(F.col("rule") == "orphan").count() <= orphan_rows
    loans_named = tables["issued_status"].select("issued_id").distinct()
    blocked = integrity.blocked_changes(tables, "issued_status", loans_named)
    with_returns = (tables["return_status"].where(F.col("issued_id").isNotNull())
                    .select("issued_id").distinct())
    assert blocked.count() == loans_named.join(with_returns, "issued_id", "left_semi").count()
    keys = integrity.key_violations(tables["issued_status"], "issued_id")
    assert keys.where(F.col("rule") == "duplicate_key").count() > 0


def test_lookup_and_null_aware_not_in(spark, data_dir):
    loans = read_table(spark, f"{data_dir}/odd", "issued_status")
    some = [r.issued_id for r in loans.select("issued_id").distinct().limit(3).collect()]
    by_list = report_ops.lookup(loans, "issued_id", some)
    by_frame = report_ops.lookup(loans, "issued_id", spark.createDataFrame([(k,) for k in some], "k string"))
    assert sorted(map(tuple, by_list.collect())) == sorted(map(tuple, by_frame.collect()))
    assert by_list.count() == loans.where(F.col("issued_id").isin(some)).count()
    keys = spark.createDataFrame([("a",), ("b",)], "k string")
    rows = spark.createDataFrame([("a",), ("c",), (None,)], "v string")
    assert [r.v for r in report_ops.not_in(rows, "v", keys).collect()] == ["c"]
    with_null = keys.union(spark.createDataFrame([(None,)], "k string"))
    assert report_ops.not_in(rows, "v", with_null).count() == 0


def test_rekey_refuses_collisions_and_keys_with_children(spark, data_dir):
    lib = Library.read(spark, f"{data_dir}/sf0.001")
    tables = lib.by_table_name()
    ids = [r.issued_id for r in lib.loans.select("issued_id").distinct().orderBy("issued_id").collect()]
    returned = {r.issued_id for r in lib.returns.select("issued_id").distinct().collect()}
    free = next(i for i in ids if i not in returned)
    named = next(i for i in ids if i in returned)
    mapping = [(free, "IS99999901"), (named, "IS99999902"), (ids[2], ids[3])]
    blocked = integrity.blocked_changes(tables, "issued_status",
                                        spark.createDataFrame([(o,) for o, _ in mapping], "k string"))
    result = changes.rekey(lib.loans, "issued_id", mapping, blocked.select("key"))
    reasons = {(r.old_id, r.reason) for r in result.refused.collect()}
    assert (ids[2], "new_id_exists") in reasons
    assert (named, "has_children") in reasons
    assert (free, "has_children") not in reasons
    renamed = result.table.where(F.col("issued_id") == "IS99999901").count()
    assert renamed == lib.loans.where(F.col("issued_id") == free).count() > 0
    assert result.table.count() == lib.loans.count()


def test_tables_as_sql_views(spark, data_dir):
    lib = Library.read(spark, f"{data_dir}/sf0.001")
    lib.register_views(prefix="lib_")
    got = spark.sql("SELECT count(*) AS n FROM lib_issued_status i "
                    "LEFT ANTI JOIN lib_return_status r ON r.issued_id = i.issued_id").first().n
    want = lib.loans.join(lib.returns.select("issued_id"), "issued_id", "left_anti").count()
    assert got == want


def test_load_rules_move_whole_rows_once(spark, data_dir):
    lib = Library.read(spark, f"{data_dir}/sf0.001").by_table_name()
    flagged = integrity.flag_rejections(lib["issued_status"], "issued_status", lib)
    for threshold in ("-1", "10MB"):  # the plan counts at the default threshold, the rows at both
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
        reasons = {r.reason: r["count"] for r in flagged.select("*").groupBy("reason").count().collect()}
        assert threshold == "-1" or reasons == before
        before = reasons
    plan = flagged.select("*")._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 0  # once: from the stored table to the written one


def test_copies_are_dropped_also_without_a_key(spark):
    rows = [("L1", "a"), ("L1", "a"), ("L2", "a"), ("L2", "b"), ("L2", "b"), (None, "a"), (None, "a"), (None, "b"), ("L3", "a")]
    loans = spark.createDataFrame([(key, None, name, None, None, None) for key, name in rows], TABLES["issued_status"].schema)
    flagged = integrity.flag_rejections(loans, "issued_status", {})
    got = sorted(map(str, (tuple(r) for r in flagged.select("issued_id", "issued_book_name", "reason").collect())))
    assert got == sorted(map(str, [("L1", "a", None), ("L2", "a", "duplicate_key"), ("L2", "b", "duplicate_key"),
                                   (None, "a", "null_key"), (None, "b", "null_key"), ("L3", "a", None)]))
