"""Stock, waiting lists, transfers, accounts, member history and the archive, on rows worked out by hand."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter
from decimal import Decimal

from pyspark.sql import functions as F

from shelfmark.operators import accounts, changes, demand, erasure, history, running
from shelfmark.plans import maintenance, reports
from shelfmark.sources.schemas import TABLES
from shelfmark.sources.tables import read_table

DAY = dt.date
LOAN = "issued_id string, issued_member_id string, issued_date date, issued_book_isbn string"
RETURN = "return_id string, issued_id string, return_date date"


def test_shortfall_equals_counting_day_by_day(spark):
    rng = random.Random(8)
    start = DAY(2024, 1, 1)
    loans = [(f"L{i}", "M", start + dt.timedelta(rng.randrange(40)), rng.choice("AB")) for i in range(200)]
    loans += [loans[0], ("N1", "M", None, "A"), ("N2", "M", start, None), ("L1", "M", start, "B")]
    returns = [("R", f"L{i}", rng.choice([None, start + dt.timedelta(rng.randrange(60))])) for i in range(0, 200, 2) for _ in range(2)]
    copies = [(1, "A", None, "yes"), (2, "A", "B1", "LOST "), (3, "A", "B1", None), (4, "C", "B1", "no"), (5, None, "B1", "no")]
    got = demand.stock_shortfall(spark.createDataFrame(loans, LOAN), spark.createDataFrame(returns, RETURN),
                                 spark.createDataFrame(copies, "copy_id long, isbn string, branch_id string, status string")).collect()
    back = {}
    for _, loan, day in returns:
        if day:
            back[loan] = min(day, back.get(loan, day))
    for isbn, usable in (("A", 2), ("B", 0)):
        out = Counter(start + dt.timedelta(n) for loan, _, first, book in set(loans) if book == isbn and first
                      for n in range(100) if first <= start + dt.timedelta(n) < back.get(loan, DAY(9999, 1, 1)))
        peak = max(out.values())
        assert (isbn, peak, min(d for d, n in out.items() if n == peak), usable, peak - usable) in [tuple(r) for r in got]
    assert len(got) == 2


def checkouts(spark, rows):
    return spark.createDataFrame([(s, i, m, dt.datetime(2025, 1, 1) + dt.timedelta(minutes=s), o) for s, i, m, o in rows],
                                 "seq long, isbn string, member_id string, received_at timestamp_ntz, outcome string")


def test_waiting_list_starts_again_after_a_success(spark, monkeypatch):
    monkeypatch.setattr(running, "ROWS_PER_PART", 2)  # several parts, as for a bestseller
    rows = [(1, "A", "m1", "unavailable"), (2, "A", "m2", "unavailable"), (3, "A", "m1", "unavailable"), (4, "A", "m2", "issued"),
            (5, "A", "m3", "duplicate_id"), (6, "A", "m2", "unavailable"), (7, "B", "m2", "unavailable"), (8, "A", None, "unavailable"),
            (9, "A", "m4", "unavailable"), (10, "A", "m4", "unknown_employee"), (11, "B", "m2", "issued"), (12, None, "m1", "unknown_book")]
    got = [tuple(r) for r in demand.waiting_list(checkouts(spark, rows)).orderBy("isbn", "position").collect()]
    at = lambda s: dt.datetime(2025, 1, 1) + dt.timedelta(minutes=s)
    assert got == [("A", "m1", 1, at(1), 2), ("A", "m2", 2, at(6), 1), ("A", "m4", 3, at(9), 1)]


def test_transfers_join_every_short_branch_with_every_free_copy(spark):
    rows = checkouts(spark, [(1, "A", "m", "unavailable"), (2, "A", "m", "unavailable"), (3, "A", "m", "unavailable"),
                             (4, "A", "m", "issued"), (5, "A", "m", "unavailable"), (6, "B", "m", "unavailable")])
    requests = spark.createDataFrame([(1, "e1"), (2, "e1"), (3, "e2"), (4, "e1"), (5, "e9"), (6, "e1")], "seq long, emp_id string")
    staff = spark.createDataFrame([("e1", "B1"), ("e2", "B2"), ("e9", "gone")], "emp_id string, branch_id string")
    branch = spark.createDataFrame([("B1",), ("B2",), ("B3",)], "branch_id string")
    copies = spark.createDataFrame([(1, "A", "B2", "Yes "), (2, "A", "B3", "yes"), (3, "A", "B3", "yes"), (4, "A", "B1", "no"),
                                    (5, "A", "gone", "yes"), (6, "A", None, "yes")], "copy_id long, isbn string, branch_id string, status string")
    got = demand.branch_transfer_suggestions(rows, requests, staff, branch, copies).collect()
    assert sorted(tuple(r) for r in got) == [("A", "B1", "B2", 2, 1), ("A", "B1", "B3", 2, 2)]


def test_payments_settle_the_oldest_fines_first(spark):
    # As of 2024-03-01 with 30 days of grace and 0.50 a day: fines of 15.00, 15.00 (returned) and 5.00.
    loans = spark.createDataFrame([("L2", "m1", DAY(2024, 1, 1), "A"), ("L1", "m1", DAY(2024, 1, 1), "A"), ("L1", "m1", DAY(2024, 1, 1), "B"),
                                   ("L3", "m1", DAY(2024, 1, 21), "A"), ("L4", "m2", DAY(2024, 2, 20), "A"), ("L5", None, DAY(2020, 1, 1), "A")], LOAN)
    returns = spark.createDataFrame([("R1", "L1", DAY(2024, 3, 1)), ("R2", "L1", None), ("R3", "L2", DAY(2024, 4, 1))], RETURN)
    paid = [(1, "m1", "20.00"), (1, "m1", "20.00"), (2, "m1", "-2.50"), (3, "m3", "4.00")]
    payments = spark.createDataFrame([(i, m, dt.datetime(2024, 3, 1, 23), Decimal(a)) for i, m, a in paid]
                                     + [(9, "m1", dt.datetime(2024, 3, 2), Decimal("99.00"))],
                                     "payment_id long, member_id string, paid_at timestamp_ntz, amount decimal(10,2)")
    settled = accounts.settle_fines(loans, returns, payments, as_of=DAY(2024, 3, 1))
    assert [(r.issued_id, str(r.fine), str(r.settled), str(r.owed)) for r in settled.orderBy("issued_id").collect()] == [
        ("L1", "15.00", "15.00", "0.00"), ("L2", "15.00", "2.50", "12.50"), ("L3", "5.00", "0.00", "5.00")]
    balances = accounts.member_balances(loans, returns, payments, as_of=DAY(2024, 3, 1))
    assert {r.member_id: (str(r.fines), str(r.paid), str(r.balance)) for r in balances.collect()} == {
        "m1": ("35.00", "17.50", "17.50"), "m3": ("0.00", "4.00", "-4.00")}


def test_versions_follow_the_change_log(spark):
    at = lambda day, hour=0: dt.datetime(2024, 6, day, hour)
    members = spark.createDataFrame([("m1", "One", "a", None), ("m2", "Two", "b", None), ("m3", "Three", "c", None)], TABLES["members"].schema)
    log = [(1, "m1", "Upsert ", "Uno", "a", None, at(1, 9)), (2, "m1", "delete", None, None, None, at(1, 9)),
           (3, "m1", "upsert", "Eins", "a", None, at(3)), (2, "m1", "delete", None, None, None, at(1, 9)),
           (4, "m2", "delete", None, None, None, at(2)), (5, "m2", "upsert", "Zwei", None, None, at(2)),
           (6, "m4", "delete", None, None, None, at(1)), (7, "m4", "merge", "x", None, None, at(1))]
    changed = spark.createDataFrame(log, TABLES["member_changes"].schema)
    loans = spark.createDataFrame([("L1", "m2", None, "A")], LOAN)
    found = history.member_versions(members, changed, loans)
    got = [(r.member_id, r.version, r.member_name, r.valid_from, r.valid_to) for r in found.orderBy("member_id", "version").collect()]
    assert got == [("m1", 1, "One", None, at(1, 9)), ("m1", 2, "Uno", at(1, 9), at(1, 9)), ("m1", 3, "Eins", at(3), None),
                   ("m2", 1, "Two", None, at(2)), ("m2", 2, "Zwei", at(2), None), ("m3", 1, "Three", None, None)]


def test_open_versions_are_the_changed_members_table(spark, data_dir):
    tables = [read_table(spark, f"{data_dir}/odd", name) for name in ("members", "member_changes", "issued_status")]
    current = history.member_versions(*tables).where("valid_to IS NULL").select(*TABLES["members"].columns)
    want = changes.apply_member_changes(*tables).table
    assert sorted(map(str, current.collect())) == sorted(map(str, want.collect()))


def test_archive_keeps_every_row_and_moves_nothing_twice(spark, data_dir, scratch):
    root = f"{data_dir}/sf0.01"
    moved = maintenance.archive_closed_loans(spark, root, f"{scratch}/first").collect()
    assert {r.archive_year for r in moved} <= {2020, 2021, 2022} and moved
    for name in ("issued_status", "return_status"):
        stored, live = read_table(spark, root, name), read_table(spark, f"{scratch}/first/live", name)
        archived = spark.read.parquet(f"{scratch}/first/archive/{name}").select(*stored.columns)
        assert stored.exceptAll(live.unionAll(archived)).isEmpty() and stored.count() == live.count() + archived.count()
        assert live.join(archived.where(F.col("issued_id").isNotNull()), "issued_id", "left_semi").isEmpty()
    assert maintenance.archive_closed_loans(spark, f"{scratch}/first/live", f"{scratch}/second").isEmpty()


def test_only_members_without_recent_dates_open_loans_or_debts_are_inactive(spark):
    old, new = DAY(2020, 5, 1), DAY(2024, 5, 1)
    members = [(m, "Name", "Street", new if m == "registered" else None if m == "undated" else old)
               for m in ("never lent", "gone", "open loan", "late return", "half returned", "undated return", "debtor", "paid lately",
                         "registered", "undated")]
    loans = [("L1", "gone", old, "A"), ("L1", "gone", old, "A"), ("L2", "open loan", old, "A"), ("L3", "late return", old, "A"),
             ("L4", "half returned", old, "A"), ("L1", "half returned", old, "A"), ("L5", "undated return", old, "A"),
             ("L1", "debtor", old, "A"), ("L1", "no member", old, "A"), ("L1", None, old, "A")]
    returns = [("R1", "L1", DAY(2020, 6, 1)), ("R2", "L1", DAY(2020, 7, 1)), ("R3", "L3", old), ("R4", "L3", new), ("R5", "L5", None),
               ("R6", None, old)]
    balances = spark.createDataFrame([("debtor", Decimal("0.50")), ("gone", Decimal("-1.00"))], "member_id string, balance decimal(18,2)")
    payments = spark.createDataFrame([("paid lately", dt.datetime(2023, 1, 1)), ("gone", dt.datetime(2022, 12, 31, 23, 59))],
                                     "member_id string, paid_at timestamp_ntz")
    found = erasure.inactive_members(spark.createDataFrame(members, TABLES["members"].schema), spark.createDataFrame(loans, LOAN),
                                     spark.createDataFrame(returns, RETURN), balances, [(payments, "paid_at")], "2023-01-01")
    assert sorted(tuple(r) for r in found.collect()) == [("gone", DAY(2022, 12, 31), 2), ("never lent", old, 0)]


def test_erasing_keeps_reports_and_erases_nobody_twice(spark, data_dir, scratch):
    root, once = f"{data_dir}/sf0.01", f"{scratch}/once"
    before = DAY(2024, 1, 1)
    erased = maintenance.erase_inactive_members(spark, root, once, before)
    assert not erased.isEmpty()
    for name, column in maintenance.MEMBER_COLUMNS.items():
        new, old = read_table(spark, once, name), read_table(spark, root, name)
        assert new.join(erased, new[column] == erased.member_id, "left_semi").isEmpty()
        if name not in ("members", "member_changes"):
            assert new.drop(column).exceptAll(old.drop(column)).isEmpty() and new.count() == old.count()
    for name in ("branch", "employees", "books", "return_status"):
        read_table(spark, root, name).write.parquet(f"{once}/{name}.parquet")
    for report in (reports.book_counts, reports.branch_performance):
        a, b = report(spark, root, f"{scratch}/a-{report.__name__}"), report(spark, once, f"{scratch}/b-{report.__name__}")
        assert sorted(map(str, a.collect())) == sorted(map(str, b.collect()))
    assert maintenance.erase_inactive_members(spark, once, f"{scratch}/twice", before).isEmpty()
