"""The six base tables of the lending library, plus the request and change logs.

Each base table's first column is its primary key. Text columns carry their
declared maximum length in field metadata (``max_length``): Spark string
columns have no length limit, so the widths are checked by validation jobs
rather than by the storage layer.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql.types import (BooleanType, DataType, DateType, DecimalType, DoubleType, IntegerType,
                               LongType, StringType, StructField, StructType, TimestampNTZType)


def _text(name: str, width: int | None = None) -> StructField:
    meta = {"max_length": width} if width else {}
    return StructField(name, StringType(), True, meta)


def _col(name: str, dtype: DataType) -> StructField:
    return StructField(name, dtype, True)


@dataclass(frozen=True)
class TableSpec:
    name: str
    schema: StructType

    @property
    def key(self) -> str:
        return self.schema.fields[0].name

    @property
    def columns(self) -> list[str]:
        return self.schema.fieldNames()


@dataclass(frozen=True)
class ForeignKey:
    child: str
    child_col: str
    parent: str
    parent_col: str
    enforced: bool = True


# Declared widths of the base tables, after the source system widened
# branch.contact_no to 20 and books.category to 20.
BRANCH = TableSpec("branch", StructType([
    _text("branch_id", 25), _text("manager_id", 10), _text("branch_address", 55),
    _text("contact_no", 20)]))
EMPLOYEES = TableSpec("employees", StructType([
    _text("emp_id", 10), _text("emp_name", 25), _text("position", 15),
    _col("salary", IntegerType()), _text("branch_id", 25)]))
MEMBERS = TableSpec("members", StructType([
    _text("member_id", 10), _text("member_name", 25), _text("member_address", 75),
    _col("reg_date", DateType())]))
BOOKS = TableSpec("books", StructType([
    _text("isbn", 20), _text("book_title", 75), _text("category", 20),
    _col("rental", DoubleType()), _text("status", 15), _text("author", 35),
    _text("publisher", 55)]))
ISSUED_STATUS = TableSpec("issued_status", StructType([
    _text("issued_id", 10), _text("issued_member_id", 10), _text("issued_book_name", 75),
    _col("issued_date", DateType()), _text("issued_book_isbn", 20), _text("issued_emp_id", 10)]))
RETURN_STATUS = TableSpec("return_status", StructType([
    _text("return_id", 10), _text("issued_id", 10), _text("return_book_name", 75),
    _col("return_date", DateType()), _text("return_book_isbn", 20)]))

# Logs that feed changes and request processing.
ISSUE_REQUESTS = TableSpec("issue_requests", StructType([
    _col("seq", LongType()), _col("received_at", TimestampNTZType()),
    _col("requested_at", TimestampNTZType()), _text("issued_id"), _text("member_id"),
    _text("isbn"), _text("emp_id")]))
RETURN_REQUESTS = TableSpec("return_requests", StructType([
    _col("seq", LongType()), _col("received_at", TimestampNTZType()),
    _col("requested_at", TimestampNTZType()), _text("return_id"), _text("issued_id")]))
MEMBER_CHANGES = TableSpec("member_changes", StructType([
    _col("change_id", LongType()), _text("member_id"), _text("op"), _text("member_name"),
    _text("member_address"), _col("reg_date", DateType()),
    _col("changed_at", TimestampNTZType())]))
BOOK_FEED = TableSpec("book_feed", StructType([
    _col("line_no", LongType()), _text("isbn"), _text("book_title"), _text("category"),
    _text("rental_price"), _text("status"), _text("author"), _text("publisher")]))

# Physical copies of the books, and payments towards fines.
COPIES = TableSpec("copies", StructType([
    _col("copy_id", LongType()), _text("isbn"), _text("branch_id"), _text("status")]))
FINE_PAYMENTS = TableSpec("fine_payments", StructType([
    _col("payment_id", LongType()), _text("member_id"), _col("paid_at", TimestampNTZType()),
    _col("amount", DecimalType(10, 2))]))

BASE_TABLES = (BRANCH, EMPLOYEES, MEMBERS, BOOKS, ISSUED_STATUS, RETURN_STATUS)
TABLES = {spec.name: spec for spec in BASE_TABLES + (ISSUE_REQUESTS, RETURN_REQUESTS,
                                                     MEMBER_CHANGES, BOOK_FEED, COPIES,
                                                     FINE_PAYMENTS)}

# Parents are listed before children, the order in which tables load.
LOAD_ORDER = ("branch", "employees", "members", "books", "issued_status", "return_status")

# Foreign keys of the source system; branch.manager_id is joined on but not enforced.
FOREIGN_KEYS = (
    ForeignKey("employees", "branch_id", "branch", "branch_id"),
    ForeignKey("issued_status", "issued_member_id", "members", "member_id"),
    ForeignKey("issued_status", "issued_book_isbn", "books", "isbn"),
    ForeignKey("issued_status", "issued_emp_id", "employees", "emp_id"),
    ForeignKey("return_status", "issued_id", "issued_status", "issued_id"),
    ForeignKey("branch", "manager_id", "employees", "emp_id", enforced=False),
)

# Outcome rows of request processing.
OUTCOME_SCHEMA = StructType([
    _col("seq", LongType()), _text("kind"), _text("request_id"), _text("issued_id"),
    _text("outcome")])

QUARANTINE_SCHEMA = StructType([
    _text("table_name"), _text("row_key"), _text("reason"), _col("accepted", BooleanType())])


def widths(schema: StructType) -> dict[str, int]:
    """Declared maximum lengths of the text columns of a schema."""
    return {f.name: f.metadata["max_length"] for f in schema.fields
            if "max_length" in (f.metadata or {})}
