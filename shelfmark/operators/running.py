"""Running totals within groups of any size.

A window over a whole group puts all its rows in one task. Here a group is cut
into parts along its order: totals run within a part, and the totals of the
parts before, one row per part, are added.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

ROWS_PER_PART = 100_000


def running_total(df: DataFrame, group: list[str], part: str, order: list[str], value: str, name: str) -> DataFrame:
    """Adds ``name``: the sum of ``value`` up to and with each row of its group, in order of part and order.

    ``group`` and ``part`` columns must not be NULL. A part should hold a bounded
    number of a group's rows.
    """
    keys = [*group, part]
    within = Window.partitionBy(*keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    earlier = Window.partitionBy(*group).orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    before = (df.groupBy(*keys).agg(F.sum(value).alias("_part_total"))
              .withColumn("_before", F.sum("_part_total").over(earlier)).drop("_part_total"))
    return (df.withColumn("_within", F.sum(value).over(within)).join(before, keys)
            .withColumn(name, F.col("_within") + F.coalesce(F.col("_before"), F.lit(0)))
            .drop("_within", "_before"))


def number_by_seq(df: DataFrame, group: str, seq: str, name: str) -> DataFrame:
    """Adds ``name``: 1, 2, ... within each group, in order of the unique whole number ``seq``."""
    parts = df.withColumn("_part", F.floor(F.col(seq) / ROWS_PER_PART)).withColumn("_one", F.lit(1).cast("long"))
    return running_total(parts, [group], "_part", [seq], "_one", name).drop("_part", "_one")
