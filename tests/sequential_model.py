"""A one-request-at-a-time model of the checkout and return procedures.

It runs in plain Python over small collected tables; the set-based Spark
implementation must agree with it.
"""

from __future__ import annotations


def _avail(status):
    return status is not None and status.rstrip(" ").lower() == "yes"


def replay(books, members, employees, loans, returns, issues, rets):
    """books: {isbn: (title, status)}; members, employees: sets of ids;
    loans: list of (issued_id, isbn); returns: list of return_id;
    issues: list of dicts (seq, issued_id, member_id, isbn, emp_id, received_at);
    rets: list of dicts (seq, return_id, issued_id, received_at).
    Returns (outcomes {seq: outcome}, final statuses {isbn: status}, new loans, new returns)."""
    status = {isbn: s for isbn, (_, s) in books.items()}
    loan_isbns: dict[str, set] = {}
    for iid, isbn in loans:
        if iid is not None:
            loan_isbns.setdefault(iid, set()).add(isbn)
    stored_returns = {r for r in returns if r is not None}
    used_issue, used_return = set(), set()
    new_loans, new_returns, outcomes = [], [], {}
    events = [("c", r) for r in issues] + [("r", r) for r in rets]
    events.sort(key=lambda e: e[1]["seq"])
    for kind, r in events:
        if kind == "c":
            iid = r["issued_id"]
            if iid is None or len(iid) > 10 or iid in loan_isbns or iid in used_issue:
                out = "duplicate_id"
            elif r["member_id"] is not None and r["member_id"] not in members:
                out = "unknown_member"
            elif r["emp_id"] is not None and r["emp_id"] not in employees:
                out = "unknown_employee"
            elif r["isbn"] is None or r["isbn"] not in books:
                out = "unknown_book"
            elif not _avail(status[r["isbn"]]):
                out = "unavailable"
            else:
                out = "issued"
                status[r["isbn"]] = "no"
                loan_isbns[iid] = {r["isbn"]}
                new_loans.append((iid, r["member_id"], books[r["isbn"]][0], r["isbn"], r["emp_id"]))
            if iid is not None:
                used_issue.add(iid)
        else:
            rid, iid = r["return_id"], r["issued_id"]
            if rid is None or len(rid) > 10 or rid in stored_returns or rid in used_return:
                out = "duplicate_id"
            elif iid is None or iid not in loan_isbns:
                out = "unknown_loan"
            else:
                out = "returned"
                for isbn in loan_isbns[iid]:
                    if isbn in status:
                        status[isbn] = "yes"
                new_returns.append((rid, iid))
            if rid is not None:
                used_return.add(rid)
        outcomes[r["seq"]] = out
    return outcomes, status, new_loans, new_returns
