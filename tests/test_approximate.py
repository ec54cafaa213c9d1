"""Approximate answers within their stated error bounds of the exact ones."""

from __future__ import annotations

import math
from collections import defaultdict

import pytest

from shelfmark.plans import reports
from tests.compare import duckdb_rows


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_distinct_borrowers_within_bounds(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    _, exact = duckdb_rows("SELECT issued_book_isbn, count(DISTINCT issued_member_id) FROM issued_status "
                           "WHERE issued_book_isbn IS NOT NULL GROUP BY 1", root)
    est = {r.isbn: r.borrowers_est for r in reports.approx_distinct_borrowers(spark, root).collect()}
    errors = []
    for isbn, n in exact:
        if n == 0:
            assert est.get(isbn, 0) == 0
            continue
        errors.append(abs(est[isbn] - n) / n)
    assert all(e <= 0.30 for e in errors)
    assert sum(e <= 0.10 for e in errors) >= 0.95 * len(errors)


def test_monthly_active_within_bounds(spark, data_dir):
    root = f"{data_dir}/sf0.1"
    _, exact = duckdb_rows("SELECT date_trunc('month', issued_date)::DATE, count(DISTINCT issued_member_id) "
                           "FROM issued_status WHERE issued_date IS NOT NULL GROUP BY 1", root)
    est = {r.month: r.active_est for r in reports.approx_monthly_active_members(spark, root).collect()}
    assert set(est) == {m for m, _ in exact}
    errors = [abs(est[m] - n) / n for m, n in exact]
    assert all(e <= 0.15 for e in errors)
    assert sum(e <= 0.05 for e in errors) >= 0.95 * len(errors)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_duration_quantiles_within_rank_error(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    _, rows = duckdb_rows("""
        WITH l AS (SELECT DISTINCT * FROM issued_status WHERE issued_date IS NOT NULL),
        r AS (SELECT issued_id, min(return_date) AS d FROM return_status
              WHERE return_date IS NOT NULL GROUP BY 1)
        SELECT b.category, datediff('day', l.issued_date, r.d)
        FROM l JOIN r USING (issued_id) JOIN books b ON b.isbn = l.issued_book_isbn""", root)
    days = defaultdict(list)
    for cat, d in rows:
        days[cat].append(d)
    got = {r.category: r for r in reports.loan_duration_quantiles(spark, root).collect()}
    assert set(got) == set(days)
    for cat, values in days.items():
        values.sort()
        n = len(values)
        row = got[cat]
        assert row.returned_loans == n
        for q, v in ((0.5, row.p50_days), (0.9, row.p90_days), (0.99, row.p99_days)):
            slack = math.ceil(0.01 * n)
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks, (cat, q, v)
            assert any(abs(rank - q * n) <= slack + 1 for rank in ranks), (cat, q, v)
