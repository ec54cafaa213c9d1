"""Book suggestions against a brute-force model; demand forecasts on held-out weeks."""

from __future__ import annotations

import datetime as dt
import math
from itertools import combinations

import pandas as pd
from pyspark.sql import functions as F

from shelfmark.operators import forecast, recommend
from shelfmark.sources.tables import Library


def _brute_force(rows, k, neighbors, min_members):
    books_of = {}
    for member, isbn in rows:
        if member is not None and isbn is not None:
            books_of.setdefault(member, set()).add(isbn)
    readers = {}
    for member, books in books_of.items():
        for b in books:
            readers[b] = readers.get(b, 0) + 1
    shared = {}
    for books in books_of.values():
        for a, b in combinations(sorted(books), 2):
            shared[(a, b)] = shared.get((a, b), 0) + 1
    near = {}
    for (a, b), n in shared.items():
        if n >= min_members:
            s = n / math.sqrt(readers[a] * readers[b])
            near.setdefault(a, []).append((s, b))
            near.setdefault(b, []).append((s, a))
    top = {a: sorted(v, key=lambda x: (-x[0], x[1]))[:neighbors] for a, v in near.items()}
    out = []
    for member, books in books_of.items():
        scores = {}
        for a in books:
            for s, b in top.get(a, []):
                if b not in books:
                    scores[b] = scores.get(b, 0.0) + s
        rounded = {b: round(s, 9) for b, s in scores.items()}
        ranked = sorted(rounded.items(), key=lambda x: (-x[1], x[0]))[:k]
        out += [(member, b, s, r + 1) for r, (b, s) in enumerate(ranked)]
    return sorted(out)


def test_recommendations_match_brute_force(spark):
    # Made-up borrowing: a member who borrows almost everything, overlapping
    # small groups, repeats and NULLs.
    rows = [("M0", f"B{i:02d}") for i in range(25)]
    rows += [(f"M{m}", f"B{(m * 3 + j) % 25:02d}") for m in range(1, 30) for j in range(5)]
    rows += rows[:10] + [(None, "B01"), ("M5", None)]
    loans = spark.createDataFrame(rows, "issued_member_id string, issued_book_isbn string")
    for k, neighbors, min_members in ((3, 4, 2), (10, 20, 1)):
        got = recommend.book_recommendations(loans, k=k, neighbors=neighbors,
                                             min_members=min_members, books_per_block=6,
                                             rows_per_group=40, light_limit=10)
        got_rows = sorted((r.member_id, r.isbn, round(r.score, 9), r.rank) for r in got.collect())
        assert got_rows == _brute_force(rows, k, neighbors, min_members)


def test_forecast_recovers_a_known_pattern(spark):
    # A made-up weekly series: level, trend and a yearly wave, per category.
    start = dt.date(2021, 1, 4)
    weeks = [start + dt.timedelta(weeks=i) for i in range(160)]

    def expected(cat_level, i, day):
        woy = day.isocalendar()[1]
        return cat_level + 0.05 * i + 5 * math.sin(2 * math.pi * woy / 52.18)

    rows = [(c, w, round(expected(lvl, i, w))) for c, lvl in (("A", 40), ("B", 20))
            for i, w in enumerate(weeks)]
    weekly = spark.createDataFrame(pd.DataFrame(rows, columns=["category", "week_start", "loans"]))
    out = forecast.forecast(weekly, horizon=6).toPandas()
    assert len(out) == 12
    for c, lvl in (("A", 40), ("B", 20)):
        part = out[out["category"] == c].sort_values("week_start")
        assert part["week_start"].iloc[0] == weeks[-1] + dt.timedelta(days=7)
        for i, row in enumerate(part.itertuples()):
            truth = expected(lvl, 160 + i, row.week_start)
            assert abs(row.forecast_loans - truth) < 1.5
            assert row.lower_80 <= row.forecast_loans <= row.upper_80


def test_forecast_beats_recent_mean_on_held_out_weeks(spark, data_dir):
    lib = Library.read(spark, f"{data_dir}/sf0.1")
    weekly = forecast.weekly_loans(lib)
    # Weeks are complete and no (category, week) is missing.
    per_cat = weekly.groupBy("category").agg(F.count(F.lit(1)).alias("n")).collect()
    assert len({r["n"] for r in per_cat}) == 1
    errors = forecast.holdout_error(weekly, 8).agg(F.sum("model_mae").alias("m"),
                                                  F.sum("naive_mae").alias("n")).collect()[0]
    assert errors["m"] <= errors["n"], (errors["m"], errors["n"])
