"""Past states: versions of member records, and old loans moved to an archive."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfmark.functions.dates import as_date
from shelfmark.operators.changes import CHANGE_ORDER, blocked_deletes, normalized_changes
from shelfmark.operators.running import running_total

ARCHIVE_BEFORE = dt.date(2023, 1, 1)


def _next_change(events: DataFrame) -> DataFrame:
    """Adds valid_to: when the member's next event happened, or NULL after the last.

    Looked up among the member's events of the same day, then on the member's
    next day with events, so that a member changed very often is many tasks.
    """
    day = Window.partitionBy("member_id", "day").orderBy(*CHANGE_ORDER)
    days = (events.groupBy("member_id", "day").agg(F.min("changed_at").alias("_first"))
            .withColumn("_next_day", F.lead("_first").over(Window.partitionBy("member_id").orderBy("day")))
            .drop("_first"))
    last = F.row_number().over(Window.partitionBy("member_id", "day").orderBy(*[F.desc(c) for c in CHANGE_ORDER])) == 1
    return (events.withColumn("_last", last).withColumn("_same_day", F.lead("changed_at").over(day))
            .join(days, ["member_id", "day"])
            .withColumn("valid_to", F.when(F.col("_last"), F.col("_next_day")).otherwise(F.col("_same_day")))
            .drop("_last", "_same_day", "_next_day"))


def member_versions(members: DataFrame, changes: DataFrame, loans: DataFrame) -> DataFrame:
    """Every state of every member's record: member_id, version, member_name, member_address, reg_date, valid_from, valid_to.

    The stored row comes first, with no valid_from. Each upsert ends the version
    before it and starts one; a delete that is not blocked only ends it. Versions
    without valid_to are the members table after all changes.
    """
    log = normalized_changes(changes)
    effective = log.join(blocked_deletes(log, loans), ["member_id", "change_id"], "left_anti")
    long_ago = F.to_date(F.lit("0001-01-01"))
    record = ["member_name", "member_address", "reg_date"]
    stored = members.select("member_id", F.lit("upsert").alias("op"), *record, F.lit(None).cast("timestamp_ntz").alias("changed_at"),
                            F.lit(None).cast("long").alias("change_id"), long_ago.alias("day"))
    events = stored.unionByName(effective.select("member_id", "op", *record, *CHANGE_ORDER, F.to_date("changed_at").alias("day")))
    versions = _next_change(events).where(F.col("op") == "upsert").withColumn("_one", F.lit(1))
    return running_total(versions, ["member_id"], "day", list(CHANGE_ORDER), "_one", "version").select(
        "member_id", F.col("version").cast("int").alias("version"), *record, F.col("changed_at").alias("valid_from"), "valid_to")


@dataclass
class ClosedLoans:
    """Ids of loans that are over, and how to split a table by them."""

    ids: DataFrame   # issued_id, archive_year

    def archived(self, table: DataFrame) -> DataFrame:
        """The rows of ``table`` with a closed issued_id, and their archive_year."""
        return table.join(self.ids, "issued_id").select(*table.columns, "archive_year")

    def live(self, table: DataFrame) -> DataFrame:
        return table.join(self.ids, "issued_id", "left_anti").select(*table.columns)


def closed_loans(loans: DataFrame, returns: DataFrame, before: dt.date | str = ARCHIVE_BEFORE) -> ClosedLoans:
    """Loans that came back, with every row of the id in either table dated before ``before``.

    Their archive_year is that of the latest return. A missing date keeps the id live.
    """
    limit = F.lit(as_date(before))
    def finished(rows: DataFrame, date: str) -> DataFrame:
        return (rows.where(F.col("issued_id").isNotNull()).groupBy("issued_id")
                .agg(F.bool_and(F.coalesce(F.col(date) < limit, F.lit(False))).alias("over"), F.max(date).alias("latest"))
                .where("over"))

    back = finished(returns, "return_date").select("issued_id", F.year("latest").alias("archive_year"))
    return ClosedLoans(back.join(finished(loans, "issued_date").select("issued_id"), "issued_id"))
