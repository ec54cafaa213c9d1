"""Weekly loan forecasts per book category.

Loans are counted per category and ISO week (Monday start) with one grouped
aggregation. Each category's weekly series, whose length is the number of
weeks covered and not the number of loans, is then fitted on its own in
``applyInPandas``: a least-squares model of level, linear trend and yearly
seasonality (three sine/cosine pairs over the week of the year). The last
week is dropped while it is incomplete, and the forecast starts after the
last complete week.
"""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfmark.sources.tables import Library

FORECAST_SCHEMA = ("category string, week_start date, forecast_loans double, "
                   "lower_80 double, upper_80 double")
HARMONICS = 3
Z_80 = 1.2816  # two-sided 80% normal quantile


def weekly_loans(lib: Library) -> DataFrame:
    """(category, week_start, loans) over distinct dated loans; unknown books and
    NULL categories count under 'unknown'; weeks without loans count 0."""
    loans = lib.loans.dropDuplicates().where(F.col("issued_date").isNotNull())
    cats = lib.books.select(F.col("isbn").alias("issued_book_isbn"), "category")
    counted = (loans.join(cats, "issued_book_isbn", "left")
               .groupBy(F.coalesce("category", F.lit("unknown")).alias("category"),
                        F.date_trunc("week", "issued_date").cast("date").alias("week_start"))
               .agg(F.count(F.lit(1)).alias("loans")))
    # The covered span is two dates; every category gets every complete week in it.
    span = loans.agg(F.min("issued_date").alias("first"), F.max("issued_date").alias("last")).collect()[0]
    if span["first"] is None:
        return counted
    first_week = span["first"] - dt.timedelta(days=span["first"].weekday())
    last_week = span["last"] - dt.timedelta(days=6)
    if last_week < first_week:
        return counted.where(F.lit(False))
    grid = counted.select("category").distinct().select(
        "category", F.explode(F.sequence(F.lit(first_week), F.lit(last_week),
                                         F.expr("INTERVAL 7 DAYS"))).alias("week_start"))
    return (grid.join(counted, ["category", "week_start"], "left")
            .select("category", "week_start", F.coalesce("loans", F.lit(0)).alias("loans")))


def _design(t: np.ndarray, week_of_year: np.ndarray) -> np.ndarray:
    cols = [np.ones_like(t, dtype=float), t.astype(float)]
    for h in range(1, HARMONICS + 1):
        angle = 2 * np.pi * h * week_of_year / 52.18
        cols += [np.sin(angle), np.cos(angle)]
    return np.column_stack(cols)


def fit_and_forecast(series: pd.DataFrame, horizon: int) -> pd.DataFrame:
    """Forecasts one category's next ``horizon`` weeks from its weekly series."""
    series = series.sort_values("week_start")
    starts = pd.to_datetime(series["week_start"])
    t = ((starts - starts.iloc[0]).dt.days // 7).to_numpy()
    x = _design(t, starts.dt.isocalendar().week.to_numpy(dtype=float))
    y = series["loans"].to_numpy(dtype=float)
    coef, *_ = np.linalg.lstsq(x, y, rcond=None)
    resid = y - x @ coef
    spread = float(np.sqrt(np.sum(resid ** 2) / max(len(y) - x.shape[1], 1)))
    future = pd.date_range(starts.iloc[-1] + pd.Timedelta(days=7), periods=horizon, freq="7D")
    ft = t[-1] + np.arange(1, horizon + 1)
    pred = np.clip(_design(ft, future.isocalendar().week.to_numpy(dtype=float)) @ coef, 0, None)
    return pd.DataFrame({"category": series["category"].iloc[0],
                         "week_start": [d.date() for d in future],
                         "forecast_loans": pred,
                         "lower_80": np.clip(pred - Z_80 * spread, 0, None),
                         "upper_80": pred + Z_80 * spread})


def forecast(weekly: DataFrame, horizon: int = 8) -> DataFrame:
    """(category, week_start, forecast_loans, lower_80, upper_80) for the weeks
    after the series' last week."""
    return (weekly.groupBy("category")
            .applyInPandas(lambda s: fit_and_forecast(s, horizon), FORECAST_SCHEMA))


def holdout_error(weekly: DataFrame, holdout_weeks: int) -> DataFrame:
    """Per category: mean absolute error of the model and of repeating the mean of
    the last four training weeks, over the last ``holdout_weeks`` weeks."""
    last = weekly.agg(F.max("week_start").alias("m")).collect()[0]["m"]
    cut = last - dt.timedelta(days=7 * holdout_weeks)
    train = weekly.where(F.col("week_start") <= F.lit(cut))
    actual = weekly.where(F.col("week_start") > F.lit(cut))
    pred = forecast(train, holdout_weeks)
    recent = (train.where(F.col("week_start") > F.lit(cut - dt.timedelta(days=28)))
              .groupBy("category").agg(F.avg("loans").alias("naive")))
    return (actual.join(pred, ["category", "week_start"]).join(recent, "category")
            .groupBy("category")
            .agg(F.avg(F.abs(F.col("forecast_loans") - F.col("loans"))).alias("model_mae"),
                 F.avg(F.abs(F.col("naive") - F.col("loans"))).alias("naive_mae")))
