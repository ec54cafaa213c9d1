"""Split a table into a fixed number of shards of near-equal size.

Rows with equal texts stay together. Groups are ordered by the hash of their
text and cut into contiguous ranges: the smallest shard capacity for which a
greedy pass needs no more than the given number of shards is found by binary
search, and the cuts of that pass are the shard borders.

The search works on the sizes of at most 2 ** BUCKET_BITS ranges of the hash, a
summary that does not grow with the table, with map-side sums behind it.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfmark.llm.storage import materialize

BUCKET_BITS = 16
ROW_OVERHEAD = 16


def row_size(text: Column) -> Column:
    """UTF-8 bytes of a text (none for NULL) plus a fixed overhead per row."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + ROW_OVERHEAD


def _filled(ends: list[int], start: int, capacity: int) -> int:
    """The group after the last one that fits a shard beginning with group ``start``."""
    return bisect_right(ends, (ends[start - 1] if start else 0) + capacity)


def _fits(ends: list[int], start: int, capacity: int, shards: int) -> bool:
    """Whether the groups from ``start`` on fit, filling each shard as far as it goes."""
    while start < len(ends) and shards:
        start, shards = _filled(ends, start, capacity), shards - 1
    return start == len(ends)


def minimax_cuts(sizes: list[int], shards: int) -> list[int]:
    """Where to cut an ordered list of positive sizes so that the largest part is as small as possible.

    Under the smallest capacity that fits, each cut is the one nearest to an
    equal share of what is left, as long as the groups after it still fit.
    """
    ends = list(accumulate(sizes))
    if not ends:
        return []
    low, high = max(sizes), ends[-1]
    while low < high:
        middle = (low + high) // 2
        low, high = (low, middle) if _fits(ends, 0, middle, shards) else (middle + 1, high)
    cuts, start = [], 0
    for left in range(shards, 1, -1):
        before = ends[start - 1] if start else 0
        even = bisect_left(ends, before + (ends[-1] - before) / left)
        full = _filled(ends, start, low)
        options = [cut for cut in (even, even + 1) if start < cut < full and _fits(ends, cut, low, left - 1)]
        start = min(options, key=lambda cut: abs(ends[cut - 1] - before - (ends[-1] - before) / left), default=full)
        if start >= len(ends):
            break
        cuts.append(start)
    return cuts


def plan_shards(sizes: dict[int, int], shards: int) -> tuple[dict[int, int], list[int]]:
    """Shards for groups given as {position in the order: size}.

    Returns the shards of single groups above an equal share, which each get a
    shard to themselves so that they do not raise the capacity of the others,
    and the first positions of the shards that follow, for the rest.
    """
    rest, alone = sorted(sizes), []
    while len(alone) < shards - 1:
        share = sum(sizes[i] for i in rest) / (shards - len(alone))
        large = [i for i in rest if sizes[i] > share][:shards - 1 - len(alone)]
        if not large:
            break
        alone += large
        rest = [i for i in rest if i not in set(large)]
    cuts = minimax_cuts([sizes[i] for i in rest], shards - len(alone))
    return {group: shard for shard, group in enumerate(alone)}, [rest[c] for c in cuts]


def _numbered(rows: DataFrame, rows_per_slice: int) -> DataFrame:
    """Adds ``slot``, a gapless number from 0 within each shard.

    Rows are numbered within hash slices of a shard, then shifted by the rows of
    the slices before, so that a shard with most of the rows is still many tasks.
    """
    slices = max(1, -(-rows.count() // rows_per_slice))
    rows = rows.withColumn("slice", F.pmod(F.xxhash64("doc_id", "text_crc32"), F.lit(slices)))
    before = Window.partitionBy("shard").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (rows.groupBy("shard", "slice").agg(F.count("*").alias("n"))
               .select("shard", "slice", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("offset")))
    within = Window.partitionBy("shard", "slice").orderBy("doc_id", "text_crc32", "size")
    return (rows.withColumn("at", F.row_number().over(within) - 1).join(offsets, ["shard", "slice"])
            .withColumn("slot", F.col("at") + F.col("offset")).drop("slice", "at", "offset"))


def assign_shards(docs: DataFrame, shards: int = 40, id_col: str = "doc_id", text_col: str = "text",
                  rows_per_slice: int = 2_000) -> DataFrame:
    """(doc_id, size, text_crc32, shard, slot) for every row of ``docs``.

    ``slot`` numbers a shard's rows from 0 without gaps. NULL texts count as
    empty ones and stay together with them; repeated rows each get a slot, and
    so do rows with a NULL id. An empty table gives no rows. Other columns are
    ignored. With fewer groups than shards some shards stay empty.
    """
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    rows = materialize(docs.select(
        F.col(id_col).alias("doc_id"), row_size(text).alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"),
        F.shiftrightunsigned(F.xxhash64(text), 64 - BUCKET_BITS).cast("int").alias("bucket")), "sizes")
    sums = rows.groupBy("bucket").agg(F.sum("size").alias("size")).collect()  # at most 2 ** BUCKET_BITS rows
    alone, starts = plan_shards({r.bucket: r.size for r in sums}, shards)
    shard = F.lit(len(alone))
    for start in starts:
        shard = shard + (F.col("bucket") >= start).cast("int")
    for group, own in alone.items():
        shard = F.when(F.col("bucket") == group, own).otherwise(shard)
    numbered = _numbered(rows.withColumn("shard", shard), rows_per_slice)
    return numbered.select("doc_id", "size", "text_crc32", "shard", "slot")
