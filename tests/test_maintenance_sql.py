"""Loading, validation and table-change jobs against their reference SQL."""

from __future__ import annotations

import pytest

from shelfmark.plans import maintenance, reference_sql
from tests.compare import assert_same_rows

WRITING = ["load_library_tables", "screen_returns", "ingest_book_feed", "insert_books",
           "apply_member_changes", "delete_loans", "update_member_address", "rekey_returns",
           "sync_book_status", "member_versions", "archive_closed_loans", "erase_inactive_members"]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_integrity_report_matches_sql(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    assert_same_rows(maintenance.integrity_report(spark, root), reference_sql("integrity_report"),
                     root)
