"""Loading, validation and table-change jobs.

Each job reads the tables under ``root``, writes its outputs (new tables,
quarantine and refusal reports) under ``out`` (a fresh folder under the
session's shared checkpoint folder when not given) and returns its main
output read back from what was written. Reading back cuts the lineage, so a
lost executor recomputes from the written files rather than from the start.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmark.operators import accounts, changes, erasure, history, integrity
from shelfmark.session import work_dir
from shelfmark.sources import files
from shelfmark.sources.schemas import LOAD_ORDER, TABLES, widths
from shelfmark.sources.sinks import write_table
from shelfmark.sources.tables import Library, read_table, table_path


def _out(spark: SparkSession, name: str, out: str | None) -> str:
    return out.rstrip("/") if out else work_dir(spark, name)


def _read_back(spark: SparkSession, path: str, like: DataFrame) -> DataFrame:
    return spark.read.schema(like.schema).parquet(path)


def _load_table(spark: SparkSession, base: str, name: str, rows: DataFrame, accepted: dict[str, DataFrame],
                bad: DataFrame | None = None) -> DataFrame:
    """Judges one table's rows against the accepted parents and writes them under ``base``.

    Adds the accepted rows, as written, to ``accepted``. ``bad`` holds rows whose
    values did not convert, as texts. Returns one row: table_name, rows_read,
    rows_accepted, rows_rejected.
    """
    spec = TABLES[name]
    flagged = integrity.flag_rejections(rows, name, accepted)
    # Judged once for each of the two, which moves fewer bytes than storing all rows with their reasons in between.
    write_table(flagged.where(F.col("reason").isNotNull()), f"{base}/rejected/{name}")
    write_table(flagged.where(F.col("reason").isNull()).select(*spec.columns), f"{base}/accepted/{name}")
    accepted[name] = spark.read.schema(spec.schema).parquet(f"{base}/accepted/{name}")
    rejected = spark.read.schema(flagged.schema).parquet(f"{base}/rejected/{name}")
    _quarantine(rejected, name, f"{base}/quarantine")

    # Totals without a grouping key, so that an empty table has a row of zeros.
    one = lambda df, read, accept, reject: df.select(*[F.lit(n) if isinstance(n, int) else n.cast("int") for n in (read, accept, reject)])
    counted = one(rows, 1, 0, 0).unionAll(one(accepted[name], 0, 1, 0)).unionAll(one(rejected, 0, 0, 1))
    if bad is not None:
        distinct = bad.select(*spec.columns, F.lit("bad_value").alias("reason")).distinct()
        _quarantine(distinct, name, f"{base}/quarantine")
        counted = counted.unionAll(one(bad, 1, 0, 0)).unionAll(one(distinct, 0, 0, 1))
    return (counted.toDF("read", "accepted", "rejected")
            .agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(f"rows_{c}") for c in ("read", "accepted", "rejected")])
            .select(F.lit(name).alias("table_name"), "rows_read", "rows_accepted", "rows_rejected"))


def _quarantine(rejected: DataFrame, name: str, path: str) -> None:
    """Adds rejected rows of table ``name`` (with their reason) to a quarantine shared by all tables."""
    (rejected.select(F.lit(name).alias("table_name"), F.col(TABLES[name].key).alias("row_key"), "reason",
                     F.to_json(F.struct(*TABLES[name].columns)).alias("row"))
     .write.mode("append").parquet(path))


def load_library_tables(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Loads the six base tables, parents first, keeping rows that pass the key,
    width and foreign-key rules. Accepted rows go to ``out/accepted/<table>``;
    rejected distinct rows, with table name, key, reason and the row as JSON, to
    ``out/quarantine``. Children are judged against the accepted parents as
    written. Returns per table: rows_read, rows_accepted, rows_rejected."""
    base = _out(spark, "load_library_tables", out)
    accepted: dict[str, DataFrame] = {}
    return reduce(DataFrame.unionByName, [_load_table(spark, base, name, read_table(spark, root, name), accepted)
                                          for name in LOAD_ORDER])


def load_csv_delivery(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Loads the six base tables from delivered CSV files, ``folder/<table>.csv`` each (a file or a folder of files).

    Rows with a value that is not of its column's type are rejected as bad_value;
    the others are judged, written and counted as in load_library_tables.
    """
    base = _out(spark, "load_csv_delivery", out)
    accepted: dict[str, DataFrame] = {}
    summaries = []
    for name in LOAD_ORDER:
        delivered = files.load_csv(spark, f"{folder.rstrip('/')}/{name}.csv", name, multi_line=True)
        summaries.append(_load_table(spark, base, name, delivered.rows, accepted, delivered.rejects))
    return reduce(DataFrame.unionByName, summaries)


# The widths that these columns were first declared with, and the present ones.
FIRST_WIDTHS = {"branch": {"contact_no": 10}, "books": {"category": 10}}
PRESENT_WIDTHS = {"branch": {"contact_no": 20}, "books": {"category": 20}}


def widen_columns(spark: SparkSession, root: str, out: str | None = None, first: dict[str, dict[str, int]] = FIRST_WIDTHS,
                  widened: dict[str, dict[str, int]] = PRESENT_WIDTHS) -> DataFrame:
    """Loads the tables with narrow columns, widens these, and admits the rejected rows that now pass.

    Only rejected rows are judged again, parents first, against all rows accepted
    by then; so children of admitted rows come in too, and stored rows stay where
    they are. ``out/declared_widths`` keeps every width ever declared with its
    table; the largest is the present one. ``out/quarantine`` holds what the first
    load rejected, and ``out/still_rejected`` what is left of it. Returns per
    table: accepted_before, admitted, still_rejected.
    """
    base = _out(spark, "widen_columns", out)
    accepted: dict[str, DataFrame] = {}
    _declare(spark, base, {name: {**widths(TABLES[name].schema), **first.get(name, {})} for name in LOAD_ORDER})
    for name in LOAD_ORDER:
        _load_table(spark, base, name, files.with_widths(read_table(spark, root, name), _declared(spark, base)[name]), accepted)
    _declare(spark, base, widened)
    present, summaries = _declared(spark, base), []
    for name in LOAD_ORDER:
        rejected = files.with_widths(spark.read.parquet(f"{base}/rejected/{name}").drop("reason"), present[name])
        write_table(integrity.flag_rejections(rejected, name, accepted), f"{base}/judged_again/{name}")
        again = spark.read.parquet(f"{base}/judged_again/{name}")
        again.where(F.col("reason").isNull()).drop("reason").write.mode("append").parquet(f"{base}/accepted/{name}")
        accepted[name] = spark.read.schema(TABLES[name].schema).parquet(f"{base}/accepted/{name}")
        _quarantine(again.where(F.col("reason").isNotNull()), name, f"{base}/still_rejected")
        judged = again.agg(F.count_if(F.col("reason").isNull()).alias("admitted"),
                           F.count_if(F.col("reason").isNotNull()).alias("still_rejected"))
        summaries.append(accepted[name].agg(F.count(F.lit(1)).alias("now")).crossJoin(judged).select(
            F.lit(name).alias("table_name"), (F.col("now") - F.col("admitted")).alias("accepted_before"), "admitted", "still_rejected"))
    return reduce(DataFrame.unionByName, summaries)


def _declare(spark: SparkSession, base: str, declared: dict[str, dict[str, int]]) -> None:
    rows = [(name, column, width) for name, columns in declared.items() for column, width in columns.items()]
    spark.createDataFrame(rows, "table_name string, column_name string, max_length int").coalesce(1).write.mode(
        "append").parquet(f"{base}/declared_widths")


def _declared(spark: SparkSession, base: str) -> dict[str, dict[str, int]]:
    """The present width of every text column: one row for each column of the schema."""
    found: dict[str, dict[str, int]] = {}
    rows = spark.read.parquet(f"{base}/declared_widths").groupBy("table_name", "column_name").agg(F.max("max_length"))
    for name, column, width in rows.collect():
        found.setdefault(name, {})[column] = width
    return found


def integrity_report(spark: SparkSession, root: str) -> DataFrame:
    """Every key, width and foreign-key violation of the stored tables."""
    return integrity.integrity_report(Library.read(spark, root).by_table_name())


def screen_returns(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Screens return rows against the loans; accepted and orphan rows are written apart."""
    base = _out(spark, "screen_returns", out)
    lib = Library.read(spark, root)
    result = integrity.screen_rows(lib.returns, "issued_id", lib.loans, "issued_id")
    write_table(result.flagged, f"{base}/screened")
    screened = spark.read.parquet(f"{base}/screened")
    write_table(screened.where(F.col("accepted")).drop("accepted", "reason"), f"{base}/accepted")
    write_table(screened.where(~F.col("accepted")), f"{base}/rejected")
    return screened.select("return_id", "issued_id", "accepted", "reason")


def ingest_book_feed(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Upserts the raw catalogue feed into books; bad lines go to quarantine."""
    base = _out(spark, "ingest_book_feed", out)
    books = read_table(spark, root, "books")
    result = changes.ingest_book_feed(books, read_table(spark, root, "book_feed"))
    write_table(result.quarantine, f"{base}/quarantine")
    write_table(result.books, f"{base}/books")
    return _read_back(spark, f"{base}/books", books)


def insert_books(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Inserts new catalogue lines; lines naming stored or repeated ISBNs are refused."""
    base = _out(spark, "insert_books", out)
    books = read_table(spark, root, "books")
    result = changes.insert_books(books, read_table(spark, root, "book_feed"))
    write_table(result.quarantine, f"{base}/quarantine")
    write_table(result.books, f"{base}/books")
    return _read_back(spark, f"{base}/books", books)


def apply_member_changes(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Merges the member change log; blocked deletes are reported."""
    base = _out(spark, "apply_member_changes", out)
    members = read_table(spark, root, "members")
    result = changes.apply_member_changes(members, read_table(spark, root, "member_changes"),
                                          read_table(spark, root, "issued_status"))
    write_table(result.refused, f"{base}/blocked_deletes")
    write_table(result.table, f"{base}/members")
    return _read_back(spark, f"{base}/members", members)


def delete_loans(spark: SparkSession, root: str, out: str | None = None,
                 ids: tuple[str, ...] = ("IS00000121", "IS00000122")) -> DataFrame:
    """Deletes the given loans unless returns still name them; blocked ids are reported."""
    base = _out(spark, "delete_loans", out)
    lib = Library.read(spark, root)
    result = changes.delete_loans(lib, ids)
    write_table(result.refused, f"{base}/blocked")
    write_table(result.table, f"{base}/issued_status")
    return _read_back(spark, f"{base}/issued_status", lib.loans)


def update_member_address(spark: SparkSession, root: str, out: str | None = None,
                          member_id: str = "C000000103",
                          new_address: str = "125 Oak St") -> DataFrame:
    """Changes one member's address and writes the members table back."""
    base = _out(spark, "update_member_address", out)
    members = read_table(spark, root, "members")
    write_table(changes.update_member_address(members, member_id, new_address), f"{base}/members")
    return _read_back(spark, f"{base}/members", members)


def rekey_returns(spark: SparkSession, root: str, out: str | None = None,
                  mapping: tuple[tuple[str, str], ...] = (("RS00000001", "RX00000001"),
                                                          ("RS00000002", "RS00000003"))
                  ) -> DataFrame:
    """Renames return ids; colliding renames are refused and reported."""
    base = _out(spark, "rekey_returns", out)
    returns = read_table(spark, root, "return_status")
    result = changes.rekey_returns(returns, mapping)
    write_table(result.refused, f"{base}/refused")
    write_table(result.table, f"{base}/return_status")
    return _read_back(spark, f"{base}/return_status", returns)


def sync_book_status(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Marks books available when returns show their loans came back."""
    base = _out(spark, "sync_book_status", out)
    lib = Library.read(spark, root)
    write_table(changes.sync_book_status(lib), f"{base}/books")
    return _read_back(spark, f"{base}/books", lib.books)


def member_versions(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Writes every past and present version of each member's record."""
    base = _out(spark, "member_versions", out)
    versions = history.member_versions(*[read_table(spark, root, name) for name in ("members", "member_changes", "issued_status")])
    write_table(versions, f"{base}/member_versions")
    return _read_back(spark, f"{base}/member_versions", versions)


def archive_closed_loans(spark: SparkSession, root: str, out: str | None = None,
                         before: dt.date | str = history.ARCHIVE_BEFORE) -> DataFrame:
    """Moves loans that were over before a date, with their returns, to an archive by year.

    Writes ``out/archive/<table>`` partitioned by archive_year and ``out/live/<table>``,
    which keep the layout of the tables under ``root``. Returns per year: loan_rows, return_rows.
    """
    base = _out(spark, "archive_closed_loans", out)
    tables = {name: read_table(spark, root, name) for name in ("issued_status", "return_status")}
    closed = history.closed_loans(tables["issued_status"], tables["return_status"], before)
    write_table(closed.ids, f"{base}/closed_ids")
    closed = history.ClosedLoans(_read_back(spark, f"{base}/closed_ids", closed.ids))
    moved = []
    for name, column in (("issued_status", "loan_rows"), ("return_status", "return_rows")):
        closed.archived(tables[name]).write.mode("errorifexists").partitionBy("archive_year").parquet(f"{base}/archive/{name}")
        write_table(closed.live(tables[name]), table_path(f"{base}/live", name))
        years = (spark.read.schema("issued_id string, archive_year int").parquet(f"{base}/archive/{name}")
                 .groupBy("archive_year").agg(F.count(F.lit(1)).alias(column)))
        moved.append(years)
    return moved[0].join(moved[1], "archive_year").select("archive_year", "loan_rows", "return_rows")


def erase_inactive_members(spark: SparkSession, root: str, out: str | None = None,
                           before: dt.date | str = erasure.ERASE_BEFORE) -> DataFrame:
    """Erases members who have been inactive since before a date, own no open loan and owe nothing.

    Writes all five tables that name members: the erased ones leave members and
    member_changes, and their loans, requests and payments stay without the id, so
    that reports still count them. Returns member_id, last_active, loan_rows.
    """
    base = _out(spark, "erase_inactive_members", out)
    tables = {name: read_table(spark, root, name) for name in MEMBER_COLUMNS}
    loans, returns, payments = tables["issued_status"], read_table(spark, root, "return_status"), tables["fine_payments"]
    found = erasure.inactive_members(
        tables["members"], loans, returns, accounts.member_balances(loans, returns, payments),
        [(tables["issue_requests"], "received_at"), (payments, "paid_at"), (tables["member_changes"], "changed_at")], before)
    write_table(found, f"{base}/erased")
    erased = _read_back(spark, f"{base}/erased", found)
    for name, column in MEMBER_COLUMNS.items():
        kept = (erasure.without_members(tables[name], erased) if name in ("members", "member_changes")
                else erasure.anonymized(tables[name], column, erased))
        write_table(kept, table_path(base, name))
    return erased


# Where member ids stand in each table.
MEMBER_COLUMNS = {"members": "member_id", "issued_status": "issued_member_id", "fine_payments": "member_id",
                  "member_changes": "member_id", "issue_requests": "member_id"}


def rekey_members(spark: SparkSession, root: str, renames: DataFrame, out: str | None = None) -> DataFrame:
    """Gives members new ids, (old_id, new_id) in ``renames``, in every table that names them.

    Writes all five tables and returns old_id, new_id, outcome ('renamed' or
    'refused') and child_rows, the rows changed outside members.
    """
    base = _out(spark, "rekey_members", out)
    tables = {name: read_table(spark, root, name) for name in MEMBER_COLUMNS}
    judged = changes.judge_renames(renames, [(tables[name], column) for name, column in MEMBER_COLUMNS.items()])
    write_table(judged, f"{base}/judged")
    judged = _read_back(spark, f"{base}/judged", judged)
    accepted = judged.where(F.col("outcome") == "renamed").select("old_id", "new_id")
    for name, column in MEMBER_COLUMNS.items():
        write_table(changes.rename_values(tables[name], column, accepted), table_path(base, name))
    children = [tables[name].select(F.col(column).alias("old_id")) for name, column in MEMBER_COLUMNS.items() if name != "members"]
    changed = (reduce(DataFrame.unionAll, children).where(F.col("old_id").isNotNull()).groupBy("old_id")
               .agg(F.count(F.lit(1)).alias("child_rows")).join(accepted.select("old_id"), "old_id", "left_semi"))
    return judged.join(changed, "old_id", "left").select(
        "old_id", "new_id", "outcome", F.coalesce("child_rows", F.lit(0)).cast("long").alias("child_rows"))
