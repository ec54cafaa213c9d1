"""Column expressions (month boundaries, fines, labels, status and width rules) and reminder timing."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from shelfmark.functions.dates import iso_weekday, month_boundaries
from shelfmark.functions.money import currency_label, fine
from shelfmark.functions.text import clean_field, is_available, too_long, valid_price
from shelfmark.operators import reports
from shelfmark.sources.tables import Library


def test_month_boundaries_count_calendar_edges(spark):
    rows = [(dt.date(2024, 1, 31), dt.date(2024, 3, 1), 2), (dt.date(2024, 3, 1), dt.date(2024, 3, 31), 0),
            (dt.date(2023, 12, 31), dt.date(2024, 1, 1), 1), (dt.date(2024, 5, 1), dt.date(2024, 4, 30), -1)]
    df = spark.createDataFrame(rows, "a date, b date, want int")
    got = df.select(month_boundaries(F.col("a"), F.col("b")).alias("n"), "want").collect()
    assert all(r.n == r.want for r in got)


def test_weekday_monday_is_one(spark):
    df = spark.createDataFrame([(dt.date(2024, 1, 1),), (dt.date(2024, 1, 7),)], "d date")
    assert [r.w for r in df.select(iso_weekday(F.col("d")).alias("w")).collect()] == [1, 7]


def test_fines_are_exact_and_labelled(spark):
    df = spark.createDataFrame([(31,), (-5,), (None,)], "days int")
    got = df.select(fine(F.col("days")).alias("f")).select(
        "f", currency_label(F.col("f")).alias("label")).collect()
    assert [r.f for r in got] == [Decimal("15.50"), Decimal("-2.50"), None]
    assert [r.label for r in got] == ["$15.50", "$-2.50", None]


def test_status_width_and_feed_rules(spark):
    df = spark.createDataFrame([("yes",), ("Yes  ",), ("YES",), ("no",), ("damaged",), (None,)], "s string")
    assert [r.a for r in df.select(is_available("s").alias("a")).collect()] == [
        True, True, True, False, False, False]
    widths = spark.createDataFrame([("abcde",), ("abcde   ",), ("abcdef",), (None,)], "t string")
    assert [r.x for r in widths.select(too_long("t", 5).alias("x")).collect()] == [
        False, False, True, False]
    feed = spark.createDataFrame([(" 6.00 ",), ("NULL",), ("",), ("4,50",), ("7",), ("-2.50",)], "p string")
    got = feed.select(clean_field("p").alias("c")).select("c", valid_price(F.col("c")).alias("ok")).collect()
    assert [(r.c, r.ok) for r in got] == [("6.00", True), (None, True), (None, True), ("4,50", False),
                                          ("7", True), ("-2.50", False)]


def test_reminders_send_each_stage_once_across_runs(spark, data_dir):
    lib = Library.read(spark, f"{data_dir}/sf0.01")
    start = dt.date(2024, 11, 1)
    days = [start + dt.timedelta(days=7 * i) for i in range(9)]
    sent = []
    for prev, day in zip(days, days[1:]):
        rows = reports.overdue_reminders(lib, as_of=day, since=prev).collect()
        sent += [(r.issued_id, r.issued_date, r.reminder) for r in rows]
        assert all(prev < r.due_date <= day for r in rows)
    # Weekly runs never repeat a (loan, stage) and one long run covering the
    # same weeks finds the same loans at their highest stage.
    assert len(sent) == len(set(sent)) > 0
    whole = reports.overdue_reminders(lib, as_of=days[-1], since=days[0]).collect()
    assert {(r.issued_id, r.issued_date) for r in whole} == {(i, d) for i, d, _ in sent}
