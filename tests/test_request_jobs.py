"""The request jobs as users run them, against the one-at-a-time model."""

from __future__ import annotations

import os
from collections import Counter, defaultdict

from shelfmark.plans import requests
from shelfmark.sources.tables import Library, read_table
from tests.sequential_model import replay
from tests.test_circulation import _collect_inputs


def _model(spark, root, with_issues=True, with_returns=True):
    lib = Library.read(spark, root)
    issues = read_table(spark, root, "issue_requests")
    rets = read_table(spark, root, "return_requests")
    inputs = _collect_inputs(lib, issues, rets)
    issue_rows, ret_rows = inputs[5], inputs[6]
    outcomes, status, _, _ = replay(*inputs[:5], issue_rows if with_issues else [],
                                    ret_rows if with_returns else [])
    return outcomes, status, issue_rows, ret_rows


def test_process_checkouts_and_unmet_demand(spark, data_dir, scratch):
    root = f"{data_dir}/sf0.01"
    outcomes, status, issue_rows, _ = _model(spark, root, with_returns=False)
    got = requests.process_checkouts(spark, root, f"{scratch}/c")
    assert {r.seq: r.outcome for r in got.collect()} == outcomes
    assert set(os.listdir(f"{scratch}/c")) == {"checkout_outcomes", "issued_status", "books"}
    books = spark.read.parquet(f"{scratch}/c/books")
    assert {r.isbn: r.status for r in books.collect()} == status

    refused, members, issued = Counter(), defaultdict(set), Counter()
    for r in issue_rows:
        if r["isbn"] is None:
            continue
        outcome = outcomes[r["seq"]]
        if outcome == "unavailable":
            refused[r["isbn"]] += 1
            if r["member_id"] is not None:
                members[r["isbn"]].add(r["member_id"])
        elif outcome == "issued":
            issued[r["isbn"]] += 1
    want = sorted((isbn, n, len(members[isbn]), issued[isbn]) for isbn, n in refused.items())
    demand = requests.unmet_demand(spark, root, f"{scratch}/u")
    assert sorted(map(tuple, demand.select("isbn", "refused_requests", "refused_members",
                                           "issued_requests").collect())) == want
    assert want


def test_process_returns_matches_model(spark, data_dir, scratch):
    root = f"{data_dir}/sf0.01"
    outcomes, status, _, _ = _model(spark, root, with_issues=False)
    got = requests.process_returns(spark, root, f"{scratch}/r")
    assert {r.seq: r.outcome for r in got.collect()} == outcomes
    assert set(os.listdir(f"{scratch}/r")) == {"return_outcomes", "return_status", "books"}
    books = spark.read.parquet(f"{scratch}/r/books")
    assert {r.isbn: r.status for r in books.collect()} == status


def test_request_outcome_daily_matches_model(spark, data_dir, scratch):
    root = f"{data_dir}/odd"
    outcomes, _, issue_rows, ret_rows = _model(spark, root)
    want = Counter()
    for kind, rows in (("checkout", issue_rows), ("return", ret_rows)):
        for r in rows:
            want[(r["received_at"].date(), kind, outcomes[r["seq"]])] += 1
    got = requests.request_outcome_daily(spark, root, f"{scratch}/d")
    assert {(r.day, r.kind, r.outcome): r.requests for r in got.collect()} == dict(want)
