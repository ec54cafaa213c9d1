"""Co-borrowed book pairs and the management chain, against SQL and brute force."""

from __future__ import annotations

from itertools import combinations

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from shelfmark.operators import cooccurrence, hierarchy
from shelfmark.plans import reference_sql, reports
from shelfmark.sources.tables import read_table
from tests.compare import assert_same_rows


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_book_pairs_match_sql(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    assert_same_rows(reports.book_pairs(spark, root), reference_sql("book_pairs"), root)


def test_book_pairs_small_blocks_match_sql(spark, data_dir):
    # Tiny blocks split the books over many block pairs and the members over
    # many member blocks, exercising the cross-block and diagonal groups.
    root = f"{data_dir}/sf0.01"
    loans = read_table(spark, root, "issued_status")
    for light_limit in (0, 3):
        df = cooccurrence.book_pairs(loans, 3, books_per_block=7, rows_per_group=500,
                                     light_limit=light_limit)
        assert_same_rows(df, reference_sql("book_pairs"), root)


def _brute_force(rows, min_members):
    books_of = {}
    for member, isbn in rows:
        if member is not None and isbn is not None:
            books_of.setdefault(member, set()).add(isbn)
    counts = {}
    for books in books_of.values():
        for a, b in combinations(sorted(books), 2):
            counts[(a, b)] = counts.get((a, b), 0) + 1
    return sorted((a, b, n) for (a, b), n in counts.items() if n >= min_members)


def test_book_pairs_hot_member_and_odd_rows(spark):
    # One member borrows every book (a hot key), repeats and NULLs included;
    # ISBN text is made up for the test.
    rows = [("M0", f"B{i:02d}") for i in range(30)] * 2
    rows += [(f"M{m}", f"B{(m * 7 + k) % 30:02d}") for m in range(1, 12) for k in range(4)]
    rows += [(None, "B01"), ("M3", None), ("M4", "b01"), ("M4", "B01 ")]
    df = spark.createDataFrame(rows, "issued_member_id string, issued_book_isbn string")
    for min_members, light_limit in ((1, 3), (2, 0), (3, 3), (2, 256)):
        got = cooccurrence.book_pairs(df, min_members, books_per_block=4, rows_per_group=9,
                                      light_limit=light_limit)
        assert sorted(map(tuple, got.collect())) == _brute_force(rows, min_members)


def test_pair_tasks_are_dealt_by_the_pairs_to_come(spark, monkeypatch):
    monkeypatch.setattr(cooccurrence, "PAIRS_PER_TASK", 100, raising=False)
    rows = spark.createDataFrame([("m", f"b{i}", 40) for i in range(40)], "member_id string, isbn string, _k long")
    for counts in (cooccurrence._light_pair_counts(rows), cooccurrence._heavy_pair_counts(rows, 10, 1000)):
        plan = counts._jdf.queryExecution().executedPlan().toString()
        assert ", 8), REPARTITION_BY_NUM" in plan  # 40 * 40 / 2 pairs, and a number that is not changed later
        assert counts.agg({"shared_members": "sum"}).first()[0] == 780


def test_busy_members_with_few_common_books_take_no_dense_product(spark):
    books = [(f"m{m}", f"b{m * 40 + i}", 50) for m in range(10) for i in range(50)]  # 10 in common with the next member
    rows = spark.createDataFrame(books, "member_id string, isbn string, _k long")
    counts = cooccurrence._heavy_pair_counts(rows, 7, 1000)
    assert "Pandas" not in counts._jdf.queryExecution().executedPlan().toString()
    assert sorted(map(tuple, counts.collect())) == _brute_force([row[:2] for row in books], 1)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_management_chain_matches_sql(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    assert_same_rows(reports.management_chain(spark, root), reference_sql("management_chain"), root)


def _walk(links, start):
    chain = [start]
    while links.get(chain[-1]) is not None and links[chain[-1]] not in chain:
        chain.append(links[chain[-1]])
    return chain[-1], len(chain) - 1, links.get(chain[-1]) is not None


def test_management_chain_loops_tails_and_self_managers(spark):
    # A made-up staff: a long tail into a three-manager loop, a manager of
    # their own branch, a dead end at an unknown manager and a NULL branch.
    branches = [("L1", "E2"), ("L2", "E3"), ("L3", "E1"), ("S", "E5"), ("T1", "E7"),
                ("T2", "E8"), ("T3", "E9"), ("T4", "E1"), ("X", "E404"), ("N", None)]
    staff = [("E1", "L1"), ("E2", "L2"), ("E3", "L3"), ("E4", "L1"), ("E5", "S"), ("E6", "S"),
             ("E7", "T2"), ("E8", "T3"), ("E9", "T4"), ("E10", "T1"), ("E11", "X"),
             ("E12", None), ("E13", "N"), ("E14", "nowhere")]
    got = hierarchy.management_chain(spark.createDataFrame(staff, "emp_id string, branch_id string"),
                                     spark.createDataFrame(branches, "branch_id string, manager_id string"))
    emp_ids = {e for e, _ in staff}
    manager_of = dict(branches)
    links = {e: (manager_of.get(b) if manager_of.get(b) in emp_ids else None) for e, b in staff}
    want = sorted((e, *_walk(links, e)) for e, _ in staff)
    assert sorted(map(tuple, got.collect())) == want


def test_book_pairs_match_brute_force_on_generated_loans(spark):
    member = st.sampled_from(["M1", "M2", "M3", "M4", "M5", None])
    book = st.sampled_from(["B1", "B2", "B3", "B4", "B5", "B6", "b1", None])

    @settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))
    @given(st.lists(st.tuples(member, book), min_size=1, max_size=40),
           st.integers(1, 3), st.sampled_from([0, 2, 256]))
    def check(rows, min_members, light_limit):
        df = spark.createDataFrame(rows, "issued_member_id string, issued_book_isbn string")
        got = cooccurrence.book_pairs(df, min_members, books_per_block=2, rows_per_group=5,
                                      light_limit=light_limit)
        assert sorted(map(tuple, got.collect())) == _brute_force(rows, min_members)

    check()


def test_management_chain_matches_walk_on_generated_staff(spark):
    emp = st.sampled_from([f"E{i}" for i in range(8)])

    @settings(max_examples=5, deadline=None, suppress_health_check=list(HealthCheck))
    @given(st.lists(st.tuples(emp, st.sampled_from(["L0", "L1", "L2", "L3", "L4", None])),
                    min_size=1, max_size=8, unique_by=lambda r: r[0]),
           st.lists(st.sampled_from([f"E{i}" for i in range(10)] + [None]), min_size=5, max_size=5))
    def check(staff, managers):
        branches = [(f"L{i}", m) for i, m in enumerate(managers)]
        got = hierarchy.management_chain(
            spark.createDataFrame(staff, "emp_id string, branch_id string"),
            spark.createDataFrame(branches, "branch_id string, manager_id string"))
        emp_ids = {e for e, _ in staff}
        manager_of = dict(branches)
        links = {e: (manager_of.get(b) if manager_of.get(b) in emp_ids else None) for e, b in staff}
        assert sorted(map(tuple, got.collect())) == sorted((e, *_walk(links, e)) for e, _ in staff)

    check()
