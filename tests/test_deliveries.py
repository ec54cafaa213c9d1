"""CSV deliveries, widened columns, renamed members and published reports, on rows worked out by hand."""

from __future__ import annotations

import datetime as dt
import os

from shelfmark.operators import changes
from shelfmark.plans import maintenance, refresh
from shelfmark.sources import files
from shelfmark.sources.schemas import LOAD_ORDER, TABLES
from shelfmark.sources.tables import read_table, table_path

# A made-up delivery: texts with quotes, line breaks and edge spaces, a date in the wrong form, and a loan of its member.
DELIVERY = {
    "branch": 'branch_id,manager_id,branch_address,contact_no\n"B1",NULL,"1 ""Old"" Rd,\nTown"," +1555"\n',
    "employees": 'emp_id,emp_name,position,salary,branch_id\n"E1","Jo ","Clerk","60000.00","B1"\n"E2","Al","Clerk","many","B1"\n',
    "members": 'member_id,member_name,member_address,reg_date\n"C1","Ann","NULL","2024-02-29"\n"C2","Bo",NULL,"29/02/2024"\n'
               '"C3","Cy",NULL,"2023-02-29"\n"C4","Di",NULL,"2024-1-5"\n"C4","Di",NULL,"2024-1-5"\n',
    "books": 'isbn,book_title,category,rental_price,status,author,publisher\n"I1","T","C","7.50","yes","A","P"\n',
    "issued_status": 'issued_id,issued_member_id,issued_book_name,issued_date,issued_book_isbn,issued_emp_id\n'
                     '"L1","C1","T","2024-03-01","I1","E1"\n"L2","C2","T","2024-03-01","I1","E1"\n"L3",NULL,"T",NULL,"I1","E2"\n',
    "return_status": 'return_id,issued_id,return_book_name,return_date,return_book_isbn\n',
}


def test_a_delivery_is_loaded_by_declared_types(spark, tmp_path):
    for name, text in DELIVERY.items():
        (tmp_path / f"{name}.csv").write_text(text)
    got = maintenance.load_csv_delivery(spark, str(tmp_path), str(tmp_path / "out")).collect()
    assert [tuple(r) for r in got] == [("branch", 1, 1, 0), ("employees", 2, 1, 1), ("members", 5, 1, 3), ("books", 1, 1, 0),
                                       ("issued_status", 3, 1, 2), ("return_status", 0, 0, 0)]
    stored = {name: [tuple(r) for r in spark.read.parquet(str(tmp_path / "out/accepted" / name)).collect()] for name in LOAD_ORDER}
    assert stored["branch"] == [("B1", None, '1 "Old" Rd,\nTown', " +1555")]
    assert stored["employees"] == [("E1", "Jo ", "Clerk", 60000, "B1")]
    assert stored["members"] == [("C1", "Ann", None, dt.date(2024, 2, 29))]
    assert stored["books"][0][3] == 7.5
    kept = spark.read.parquet(str(tmp_path / "out/quarantine")).select("table_name", "row_key", "reason").collect()
    assert sorted(map(tuple, kept)) == [("employees", "E2", "bad_value"), ("issued_status", "L2", "orphan"), ("issued_status", "L3", "orphan"),
                                        ("members", "C2", "bad_value"), ("members", "C3", "bad_value"), ("members", "C4", "bad_value")]


def test_written_files_load_back_unchanged(spark, tmp_path):
    rows = [("I1", ' "a", b\r\n', "null", 0.5, "", "\\", "\\\""), ("I2", None, ",", None, "NULL ", "#", "\n"), ("I3", "é", "x", 1234567.25, "y", "'", "\t")]
    books = spark.createDataFrame(rows, TABLES["books"].schema)
    files.write_csv(files.as_delivered(books.repartition(2), "books"), str(tmp_path / "books.csv"))
    text = "".join(p.read_text() for p in (tmp_path / "books.csv").glob("*.txt"))
    assert 'rental_price' in text and '"I2",NULL,",",NULL,"NULL "' in text and '"1234567.25"' in text
    loaded = files.load_csv(spark, str(tmp_path / "books.csv"), "books", multi_line=True)
    assert sorted(map(tuple, loaded.rows.collect())) == rows and loaded.rejects.isEmpty()
    files.write_csv(files.as_delivered(books.limit(0), "books"), str(tmp_path / "none.csv"))
    assert files.load_csv(spark, str(tmp_path / "none.csv"), "books", multi_line=True).rows.isEmpty()


def test_widening_admits_what_only_the_old_width_kept_out(spark, data_dir, scratch):
    root = f"{data_dir}/odd"
    got = {r.table_name: r for r in maintenance.widen_columns(spark, root, f"{scratch}/wide").collect()}
    usual = {r.table_name: r for r in maintenance.load_library_tables(spark, root, f"{scratch}/usual").collect()}
    for name in LOAD_ORDER:
        assert got[name].accepted_before + got[name].admitted == usual[name].rows_accepted
        assert got[name].still_rejected == usual[name].rows_rejected
        wide, load = (spark.read.schema(TABLES[name].schema).parquet(f"{scratch}/{run}/accepted/{name}") for run in ("wide", "usual"))
        assert wide.exceptAll(load).isEmpty() and load.exceptAll(wide).isEmpty()
    assert got["branch"].admitted and got["employees"].admitted and got["return_status"].admitted  # children come in too
    again = maintenance.widen_columns(spark, root, f"{scratch}/again", first=maintenance.PRESENT_WIDTHS)
    assert again.where("admitted > 0").isEmpty()


def test_renames_change_every_table_or_none(spark, scratch):
    day = dt.datetime(2024, 1, 1)
    tables = {
        "members": [("C1", "a", None, None), ("C2", "b", None, None), ("C3", "c", None, None), ("C4", "d", None, None)],
        "issued_status": [("L1", "C1", None, None, None, None), ("L1", "C1", None, None, None, None), ("L2", "N9", None, None, None, None), ("L3", None, None, None, None, None)],
        "fine_payments": [(1, "C1", day, None), (2, "C2", day, None)],
        "member_changes": [(1, "C3", "upsert", None, None, None, day)],
        "issue_requests": [(1, day, day, "Q1", "C1", None, None)],
    }
    for name, rows in tables.items():
        spark.createDataFrame(rows, TABLES[name].schema).write.parquet(table_path(scratch, name))
    renames = spark.createDataFrame([("C1", "M1"), ("C2", "N9"), ("C3", "M3"), ("C4", "M3")], "old_id string, new_id string")
    got = maintenance.rekey_members(spark, scratch, renames, f"{scratch}/new")
    assert sorted(map(tuple, got.collect())) == [("C1", "M1", "renamed", 4), ("C2", "N9", "refused", 0), ("C3", "M3", "refused", 0), ("C4", "M3", "refused", 0)]
    for name, column in maintenance.MEMBER_COLUMNS.items():
        found = sorted(str(r[0]) for r in read_table(spark, f"{scratch}/new", name).select(column).collect())
        at = TABLES[name].columns.index(column)
        assert found == sorted("M1" if r[at] == "C1" else str(r[at]) for r in tables[name])


def test_renames_are_judged_by_one_join_however_many_tables(spark):
    renames = spark.createDataFrame([("C1", "M1"), ("C2", "N9"), ("C3", None)], "old_id string, new_id string")
    places = [(spark.createDataFrame([(i,)], "id string"), "id") for i in ("C1", "N9", "N9", None)]
    judged = changes.judge_renames(renames, places)
    assert sorted(map(tuple, judged.collect())) == [("C1", "M1", "renamed"), ("C2", "N9", "refused")]
    assert judged._jdf.queryExecution().optimizedPlan().toString().count("Join ") == 1


def test_reports_are_published_by_name_and_replaced(spark, data_dir, scratch):
    first = refresh.publish_reports(spark, f"{data_dir}/sf0.001", scratch).collect()
    assert {r.table_name for r in first} == {"book_counts", "cheap_books", "branch_reports", "active_members", "overdue_fines"}
    assert all(r.row_count for r in first)
    assert spark.sql("SELECT count(*) FROM book_counts").first()[0] == {r.table_name: r.row_count for r in first}["book_counts"]
    # No member was active in 2050: an empty report is saved, the others are as before.
    second = {r.table_name: r.row_count for r in refresh.publish_reports(spark, f"{data_dir}/sf0.001", scratch, as_of="2050-01-01").collect()}
    assert second["active_members"] == 0 == spark.table("active_members").count()
    assert second["book_counts"] == spark.table("book_counts").count() and len(os.listdir(scratch)) == 2
    for name in second:
        spark.sql(f"DROP TABLE {name}")
