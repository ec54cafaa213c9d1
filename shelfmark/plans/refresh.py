"""The nightly refresh: load, change, apply requests, rebuild the saved reports.

Every stage writes its tables to a new folder under ``out`` and the next
stage reads them back, so each stage starts from files (a lost executor
recomputes one stage, not the night) and nothing is overwritten while read.

Stages, in order:

1. load: the six base tables, with rows failing key, width or foreign-key
   rules quarantined (``load/``);
2. books: the catalogue feed upserted into the accepted books;
3. members: the member change log merged, deletes of borrowers blocked;
4. requests: checkout and return requests applied in seq order;
5. reports: the saved report tables rebuilt from the final tables.

The result lists every table written, with its row count.
"""

from __future__ import annotations

import datetime as dt
import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmark.functions.dates import DEFAULT_AS_OF
from shelfmark.operators import changes, circulation, reports
from shelfmark.plans import maintenance
from shelfmark.plans.requests import write_request_result
from shelfmark.session import work_dir
from shelfmark.sources.schemas import LOAD_ORDER, TABLES
from shelfmark.sources.sinks import write_table
from shelfmark.sources.tables import Library, read_table

SAVED_REPORTS = {
    "book_counts": reports.book_counts,
    "cheap_books": reports.cheap_books,
    "branch_reports": reports.branch_performance,
    "active_members": reports.active_members,
    "overdue_fines": reports.overdue_fines,
}

DATED_REPORTS = ("active_members", "overdue_fines")


def _library(spark: SparkSession, folders: dict[str, str]) -> Library:
    tables = {name: spark.read.schema(TABLES[name].schema).parquet(path)
              for name, path in folders.items()}
    return Library(branch=tables["branch"], employees=tables["employees"],
                   members=tables["members"], books=tables["books"],
                   loans=tables["issued_status"], returns=tables["return_status"])


def nightly_refresh(spark: SparkSession, root: str, out: str | None = None,
                    as_of: dt.date | str | None = DEFAULT_AS_OF) -> DataFrame:
    """Runs the whole refresh over the tables and logs under ``root``; returns
    (stage, table_name, path, rows) for every table written. The dated reports
    (active members, overdue fines) are made as of ``as_of``."""
    base = out.rstrip("/") if out else work_dir(spark, "nightly_refresh")
    written: list[tuple[str, str, str]] = []

    maintenance.load_library_tables(spark, root, f"{base}/load").collect()
    current = {name: f"{base}/load/accepted/{name}" for name in LOAD_ORDER}
    written += [("load", name, path) for name, path in current.items()]
    written.append(("load", "quarantine", f"{base}/load/quarantine"))

    lib = _library(spark, current)
    feed = changes.ingest_book_feed(lib.books, read_table(spark, root, "book_feed"))
    write_table(feed.books, f"{base}/books/books")
    write_table(feed.quarantine, f"{base}/books/quarantine")
    current["books"] = f"{base}/books/books"
    written += [("books", "books", current["books"]),
                ("books", "feed_quarantine", f"{base}/books/quarantine")]

    lib = _library(spark, current)
    merged = changes.apply_member_changes(lib.members, read_table(spark, root, "member_changes"),
                                          lib.loans)
    write_table(merged.table, f"{base}/members/members")
    write_table(merged.refused, f"{base}/members/blocked_deletes")
    current["members"] = f"{base}/members/members"
    written += [("members", "members", current["members"]),
                ("members", "blocked_deletes", f"{base}/members/blocked_deletes")]

    lib = _library(spark, current)
    applied = circulation.apply_requests(lib, read_table(spark, root, "issue_requests"),
                                         read_table(spark, root, "return_requests"))
    write_request_result(applied, f"{base}/requests")
    for name in ("issued_status", "return_status", "books"):
        current[name] = f"{base}/requests/{name}"
        written.append(("requests", name, current[name]))
    written.append(("requests", "outcomes", f"{base}/requests/outcomes"))

    lib = _library(spark, current)
    for name, report in SAVED_REPORTS.items():
        dated = {"as_of": as_of} if name in DATED_REPORTS else {}
        write_table(report(lib, **dated), f"{base}/reports/{name}")
        written.append(("reports", name, f"{base}/reports/{name}"))
    for name, path in current.items():
        written.append(("final", name, path))

    counts = [spark.read.parquet(path).agg(F.count(F.lit(1)).alias("rows"))
              .select(F.lit(stage).alias("stage"), F.lit(name).alias("table_name"),
                      F.lit(path).alias("path"), "rows")
              for stage, name, path in written]
    summary = counts[0]
    for part in counts[1:]:
        summary = summary.unionByName(part)
    return summary


def publish_reports(spark: SparkSession, root: str, out: str | None = None, as_of: dt.date | str | None = DEFAULT_AS_OF,
                    database: str = "default") -> DataFrame:
    """Saves the standing reports as catalogue tables; returns table_name and row_count, read by name.

    Every edition is written to a folder of its own under ``out``. Only when all
    reports are written do their names move to it, so readers never see a part
    of a report, and a failed run leaves the last edition in place. Files of
    earlier editions stay until whoever keeps ``out`` removes them.
    """
    edition = f"{out.rstrip('/')}/{uuid.uuid4().hex}" if out else work_dir(spark, "published_reports")
    lib = Library.read(spark, root)
    for name, report in SAVED_REPORTS.items():
        write_table(report(lib, **({"as_of": as_of} if name in DATED_REPORTS else {})), f"{edition}/{name}")
    counts = []
    for name in SAVED_REPORTS:
        table = f"{database}.{name}"
        spark.sql(f"DROP TABLE IF EXISTS {table}")
        spark.catalog.createTable(table, path=f"{edition}/{name}", source="parquet")
        counts.append(spark.table(table).agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count"))
    return reduce(DataFrame.unionAll, counts)
