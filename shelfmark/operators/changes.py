"""Bulk changes to the library's tables.

Spark's Parquet tables have no UPDATE, DELETE or MERGE, so each change is a
transformation from the old table to the new one, plus a report of the
changes that were refused. Keys that steer a change (ids to delete, renames,
the change log) are DataFrames joined to the table, so a change of any size
runs as one distributed job; small Python lists are turned into DataFrames.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from shelfmark.functions.text import AVAILABLE, clean_field, too_long, valid_price
from shelfmark.operators.loans import returned_ids
from shelfmark.operators.integrity import flag_rejections
from shelfmark.sources.schemas import BOOKS, MEMBERS, TABLES, widths
from shelfmark.sources.tables import Library


@dataclass
class ChangeResult:
    """A changed table and the rows describing refused changes."""

    table: DataFrame
    refused: DataFrame


def _ids_frame(spark: SparkSession, ids: Iterable[str] | DataFrame, column: str) -> DataFrame:
    if isinstance(ids, DataFrame):
        return ids.select(F.col(ids.columns[0]).alias(column))
    schema = StructType([StructField(column, StringType(), True)])
    return spark.createDataFrame([(i,) for i in ids], schema)


def insert_rows(target: DataFrame, rows: DataFrame, table: str,
                parents: dict[str, DataFrame] | None = None) -> ChangeResult:
    """Appends rows to a base table after the key, width and foreign-key rules.

    ``rows`` may carry a subset of the columns; the others are NULL. A row is
    refused when a rule fails within the batch (see flag_rejections) or when
    its key is already stored ('existing_key'). ``parents`` maps parent
    table names to their rows; foreign keys to parents not given are not
    checked.
    """
    spec = TABLES[table]
    aligned = rows.select(*[(F.col(f.name) if f.name in rows.columns else F.lit(None))
                            .cast(f.dataType).alias(f.name) for f in spec.schema.fields])
    flagged = flag_rejections(aligned, table, parents or {})
    stored = (target.where(F.col(spec.key).isNotNull()).select(spec.key).distinct()
              .withColumn("_stored", F.lit(True)))
    judged = (flagged.join(stored, spec.key, "left")
              .withColumn("reason", F.coalesce("reason", F.when(F.col("_stored"), F.lit("existing_key"))))
              .drop("_stored"))
    accepted = judged.where(F.col("reason").isNull()).select(*spec.columns)
    return ChangeResult(table=target.select(*spec.columns).unionByName(accepted),
                        refused=judged.where(F.col("reason").isNotNull()))


def update_where(df: DataFrame, cond, assignments: dict[str, object]) -> DataFrame:
    """Sets columns on the rows where ``cond`` is true; every assignment sees the old values."""
    hit = F.coalesce(cond, F.lit(False))
    new_cols = {name: F.when(hit, value if hasattr(value, "alias") else F.lit(value))
                .otherwise(F.col(name)) for name, value in assignments.items()}
    return df.withColumns(new_cols)


def delete_where(df: DataFrame, cond) -> DataFrame:
    """Removes rows where ``cond`` is true; a NULL outcome keeps the row."""
    return df.where(~F.coalesce(cond, F.lit(False)))


def update_member_address(members: DataFrame, member_id: str = "C000000103",
                          new_address: str = "125 Oak St") -> DataFrame:
    """Changes one member's address by exact key; an unknown id changes nothing."""
    return update_where(members, F.col("member_id") == F.lit(member_id),
                        {"member_address": F.lit(new_address)})


def delete_loans(lib: Library, ids: Iterable[str] | DataFrame = ("IS00000121", "IS00000122"),
                 ) -> ChangeResult:
    """Deletes loans by issued_id unless a return row still names them.

    refused: the blocked ids (issued_id). Unknown ids change nothing.
    """
    spark = lib.loans.sparkSession
    targets = _ids_frame(spark, ids, "issued_id").where(F.col("issued_id").isNotNull()).distinct()
    named = (lib.returns.select("issued_id").join(targets, "issued_id", "left_semi").distinct())
    blocked = targets.join(named, "issued_id", "left_semi")
    deletable = targets.join(blocked, "issued_id", "left_anti")
    return ChangeResult(table=lib.loans.join(deletable, "issued_id", "left_anti"),
                        refused=blocked.join(lib.loans.select("issued_id"), "issued_id",
                                             "left_semi"))


def rekey(df: DataFrame, key: str, mapping: Iterable[tuple[str, str]] | DataFrame,
          blocked: DataFrame | None = None) -> ChangeResult:
    """Renames key values through (old_id, new_id) pairs.

    A pair is refused when its new_id is NULL or already a key, when another
    pair has the same new_id, when its old_id appears in another pair too (the
    rename would be ambiguous), or when its old_id is in ``blocked`` (first
    column; for example keys that child rows still name). Only keys named by
    the pairs are looked up in the table, so the check does not shuffle it.
    refused: (old_id, new_id, reason).
    """
    spark = df.sparkSession
    if isinstance(mapping, DataFrame):
        pairs = mapping.toDF("old_id", "new_id")
    else:
        schema = StructType([StructField("old_id", StringType(), True),
                             StructField("new_id", StringType(), True)])
        pairs = spark.createDataFrame(list(mapping), schema)
    pairs = pairs.distinct()
    wanted = pairs.select("new_id").where(F.col("new_id").isNotNull()).distinct()
    existing = (df.select(F.col(key).alias("new_id")).join(wanted, "new_id", "left_semi")
                .distinct().withColumn("_exists", F.lit(True)))
    new_use = pairs.groupBy("new_id").agg(F.count(F.lit(1)).alias("_new_uses"))
    old_use = pairs.groupBy("old_id").agg(F.count(F.lit(1)).alias("_old_uses"))
    judged = (pairs.join(existing, "new_id", "left").join(new_use, "new_id", "left")
              .join(old_use, "old_id", "left"))
    held = F.lit(False)
    if blocked is not None:
        stops = (blocked.select(F.col(blocked.columns[0]).alias("old_id")).distinct()
                 .withColumn("_blocked", F.lit(True)))
        judged = judged.join(stops, "old_id", "left")
        held = F.col("_blocked").isNotNull()
    judged = judged.withColumn("reason",
                               F.when(F.col("new_id").isNull(), "null_new_id")
                               .when(F.col("_exists").isNotNull(), "new_id_exists")
                               .when(F.col("_new_uses") > 1, "new_id_reused")
                               .when(F.col("_old_uses") > 1, "old_id_ambiguous")
                               .when(held, "has_children"))
    accepted = judged.where(F.col("reason").isNull()).select(
        F.col("old_id").alias(key), F.col("new_id").alias("_new_key"))
    table = (df.join(accepted, key, "left")
             .withColumn(key, F.coalesce("_new_key", key))
             .select(*df.columns))
    refused = judged.where(F.col("reason").isNotNull()).select("old_id", "new_id", "reason")
    return ChangeResult(table=table, refused=refused)


def judge_renames(renames: DataFrame, places: list[tuple[DataFrame, str]]) -> DataFrame:
    """(old_id, new_id, outcome) for each rename of ids that stand in several tables.

    A rename is 'refused' if its new id stands in any of ``places`` (table and
    column) already, or if another rename has the same new id; else it is 'renamed'.
    """
    # One count over all places: a join for each would keep the sorted ids of all of them in every task.
    found = [table.select(F.col(column).alias("new_id"), F.lit(1).alias("_taken"), F.lit(0).alias("_uses")) for table, column in places]
    found.append(renames.select("new_id", F.lit(0).alias("_taken"), F.lit(1).alias("_uses")))
    uses = (reduce(DataFrame.unionAll, found).where(F.col("new_id").isNotNull())
            .groupBy("new_id").agg(F.max("_taken").alias("_taken"), F.sum("_uses").alias("_uses")).where("_uses > 0"))
    refused = (F.col("_taken") == 1) | (F.col("_uses") > 1)
    return renames.join(uses, "new_id").select("old_id", "new_id", F.when(refused, "refused").otherwise("renamed").alias("outcome"))


def rename_values(table: DataFrame, column: str, renames: DataFrame) -> DataFrame:
    """``table`` with the old ids in ``column`` replaced by the new ones; each old id is in one rename at most."""
    pairs = renames.select(F.col("old_id").alias(column), F.col("new_id").alias("_new_id"))
    return table.join(pairs, column, "left").withColumn(column, F.coalesce("_new_id", column)).select(*table.columns)


def rekey_returns(returns: DataFrame,
                  mapping: Iterable[tuple[str, str]] | DataFrame = (
                      ("RS00000001", "RX00000001"), ("RS00000002", "RS00000003")),
                  ) -> ChangeResult:
    """Renames return ids through (old_id, new_id) pairs (no table refers to
    return ids, so only collisions refuse a pair)."""
    return rekey(returns, "return_id", mapping)


def sync_book_status(lib: Library) -> DataFrame:
    """Sets status 'yes' on books named by a loan that has any return row."""
    came_back = (lib.loans.select("issued_id", F.col("issued_book_isbn").alias("isbn"))
                 .where(F.col("isbn").isNotNull())
                 .join(returned_ids(lib.returns), "issued_id", "left_semi")
                 .select("isbn").distinct().withColumn("_back", F.lit(True)))
    return (lib.books.join(came_back, "isbn", "left")
            .withColumn("status", F.when(F.col("_back"), F.lit(AVAILABLE)).otherwise(F.col("status")))
            .select(*lib.books.columns))


# ---- member change log ---------------------------------------------------

CHANGE_ORDER = ("changed_at", "change_id")


def normalized_changes(changes: DataFrame) -> DataFrame:
    """Distinct change rows with op trimmed and lower-cased; other ops are dropped."""
    return (changes.dropDuplicates()
            .withColumn("op", F.lower(F.trim(F.col("op"))))
            .where(F.col("op").isin("upsert", "delete")))


def blocked_deletes(changes: DataFrame, loans: DataFrame) -> DataFrame:
    """Deletes of members that some loan names: (member_id, change_id).

    Only the members named by deletes are looked up among the loans, so the
    loans are scanned and filtered rather than reduced to all their borrowers.
    """
    deletes = changes.where(F.col("op") == "delete")
    targets = deletes.select("member_id").where(F.col("member_id").isNotNull()).distinct()
    borrowers = (loans.where(F.col("issued_member_id").isNotNull())
                 .select(F.col("issued_member_id").alias("member_id"))
                 .join(targets, "member_id", "left_semi").distinct())
    return deletes.join(borrowers, "member_id", "left_semi").select("member_id", "change_id")


def latest_effective_changes(changes: DataFrame, loans: DataFrame) -> DataFrame:
    """Per member, the last change by (changed_at, change_id) that is not a blocked delete.

    A blocked delete leaves the member as it was just before, so it can be
    dropped; the last remaining change then decides the member's row. The
    per-member maximum is a partial aggregation, so a member changed many
    times is folded locally before the shuffle.
    """
    effective = changes.join(blocked_deletes(changes, loans), ["member_id", "change_id"],
                             "left_anti")
    last = F.max_by(F.struct("op", "member_name", "member_address", "reg_date"),
                    F.struct(*CHANGE_ORDER))
    return (effective.groupBy("member_id")
            .agg(last.alias("_last"), F.max(F.struct(*CHANGE_ORDER)).alias("_at"))
            .select("member_id", F.col("_last.op").alias("op"),
                    F.col("_last.member_name").alias("member_name"),
                    F.col("_last.member_address").alias("member_address"),
                    F.col("_last.reg_date").alias("reg_date"),
                    F.col("_at.changed_at").alias("changed_at"),
                    F.col("_at.change_id").alias("change_id")))


def merge_member_changes(members: DataFrame, latest: DataFrame) -> DataFrame:
    """Applies per-member final changes: upserts replace or insert, deletes remove."""
    cols = MEMBERS.columns
    untouched = members.join(latest.select("member_id"), "member_id", "left_anti")
    upserts = latest.where(F.col("op") == "upsert").select(*cols)
    return untouched.select(*cols).unionByName(upserts)


def apply_member_changes(members: DataFrame, changes: DataFrame,
                         loans: DataFrame) -> ChangeResult:
    """Merges the change log into members; refused lists blocked deletes."""
    norm = normalized_changes(changes)
    latest = latest_effective_changes(norm, loans)
    return ChangeResult(table=merge_member_changes(members, latest),
                        refused=blocked_deletes(norm, loans))


# ---- catalogue feed ------------------------------------------------------

FEED_TEXT = ["isbn", "book_title", "category", "status", "author", "publisher"]


def clean_feed(feed: DataFrame) -> DataFrame:
    """Distinct feed lines with fields trimmed, NULL words nulled and rental_price renamed."""
    cleaned = feed.dropDuplicates().select(
        "line_no", *[clean_field(c).alias(c) for c in FEED_TEXT],
        clean_field("rental_price").alias("rental_text"))
    book_widths = widths(BOOKS.schema)
    long_text = F.lit(False)
    for c in FEED_TEXT:
        long_text = long_text | too_long(c, book_widths[c])
    reason = (F.when(F.col("isbn").isNull(), "no_isbn")
              .when(~valid_price(F.col("rental_text")), "bad_price")
              .when(long_text, "too_long"))
    return cleaned.withColumn("reason", reason).withColumn(
        "rental", F.when(F.col("reason").isNull(), F.col("rental_text").cast("double")))


def _as_books(df: DataFrame) -> DataFrame:
    return df.select(*BOOKS.columns)


@dataclass
class FeedResult:
    books: DataFrame
    quarantine: DataFrame   # line_no, reason


def ingest_book_feed(books: DataFrame, feed: DataFrame) -> FeedResult:
    """Upserts the catalogue feed: the largest accepted line_no per isbn replaces
    or adds that book; rejected lines go to quarantine and never win."""
    lines = clean_feed(feed)
    good = lines.where(F.col("reason").isNull())
    winners = (good.groupBy("isbn")
               .agg(F.max_by(F.struct(*[c for c in BOOKS.columns if c != "isbn"]),
                             F.col("line_no")).alias("_w"))
               .select("isbn", *[F.col(f"_w.{c}").alias(c) for c in BOOKS.columns if c != "isbn"]))
    kept = books.join(winners.select("isbn"), "isbn", "left_anti")
    return FeedResult(books=_as_books(kept).unionByName(_as_books(winners)),
                      quarantine=lines.where(F.col("reason").isNotNull()).select("line_no", "reason"))


def insert_books(books: DataFrame, feed: DataFrame) -> FeedResult:
    """Appends new catalogue lines as plain inserts.

    Refusals, first rule first: no_isbn, bad_price, too_long, exists (isbn
    already stored), duplicate_key (an earlier passing line has the same isbn).
    """
    lines = clean_feed(feed)
    stored = books.select("isbn").distinct().withColumn("_stored", F.lit(True))
    judged = (lines.join(stored, "isbn", "left")
              .withColumn("reason", F.coalesce(F.col("reason"),
                                               F.when(F.col("_stored"), F.lit("exists")))))
    first = (judged.where(F.col("reason").isNull()).groupBy("isbn")
             .agg(F.min("line_no").alias("_first")))
    judged = (judged.join(first, "isbn", "left")
              .withColumn("reason", F.coalesce(
                  F.col("reason"),
                  F.when(F.col("line_no") != F.col("_first"), F.lit("duplicate_key")))))
    accepted = judged.where(F.col("reason").isNull())
    return FeedResult(books=_as_books(books).unionByName(_as_books(accepted)),
                      quarantine=judged.where(F.col("reason").isNotNull()).select("line_no", "reason"))
