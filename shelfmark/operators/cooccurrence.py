"""Books borrowed by the same members: pair counts as a sparse matrix product.

With B the 0/1 matrix of members by books, the number of members who borrowed
both a and b is entry (a, b) of B^T B. A member with k books adds to k^2 / 2
entries, so the work per member is split by that member's size:

* a member with at most ``light_limit`` books contributes its pairs directly
  (a self-join within the member, at most light_limit^2 / 2 rows, summed per
  pair before the shuffle);
* so do the members above that limit, in parts of at most about
  ``books_per_block`` books that are joined two at a time, as long as their
  pairs are few among all pairs of their books;
* when busy members share most of their books, they go through a blocked
  product: books are hashed into ``nb`` book blocks and members into ``nm``
  member blocks, each row is copied to the block pairs (i, j) its book block
  takes part in, and each group (member block, i, j) computes its part of
  B_i^T B_j as a dense numpy product, chunked over members. Its work follows
  the square of the number of books, so it is not used when most of these
  pairs have no member.

So no group holds more than two parts of one member or about
``rows_per_group`` rows of a block pair, however many loans one member or
one book accounts for. All ways make far more pairs than they read rows, so
their tasks are dealt by the pairs to come (``PAIRS_PER_TASK``): adaptive
execution, which looks at the rows read, would join many groups in one task,
whose table of pairs then grows with the library. Spark sums the partial counts per pair and keeps pairs
with enough members. Books borrowed by fewer than ``min_members`` members
cannot be in a qualifying pair and are dropped first, which is exact; the others
are numbered, so that pairs are counted as numbers and not as text.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from shelfmark.session import ensure_checkpoint_dir

# Members handled per dense product; bounds one task's matrices to about
# MEMBER_CHUNK x BOOKS_PER_BLOCK float32 values per side.
MEMBER_CHUNK = 4096
PAIRS_PER_TASK = 1_000_000
# The dense product is used when at least one in so many pairs of books has a member.
CELLS_PER_PAIR = 4


def borrowed(loans: DataFrame) -> DataFrame:
    """Distinct (member_id, isbn) pairs of loans naming both."""
    return (loans.where(F.col("issued_member_id").isNotNull() & F.col("issued_book_isbn").isNotNull())
            .select(F.col("issued_member_id").alias("member_id"),
                    F.col("issued_book_isbn").alias("isbn"))
            .distinct())


def _block_pair_counts(rows: pd.DataFrame) -> pd.DataFrame:
    """Partial pair counts of one (member block, lo, hi) group.

    rows: member_id, isbn, bb (book block), lo, hi. Returns isbn_a < isbn_b.
    """
    lo, hi = int(rows["lo"].iat[0]), int(rows["hi"].iat[0])
    left = rows[rows["bb"] == lo]
    right = left if lo == hi else rows[rows["bb"] == hi]
    members = np.intersect1d(left["member_id"].unique(), right["member_id"].unique())
    if len(members) == 0:
        return pd.DataFrame({"isbn_a": pd.Series([], dtype=rows["isbn"].dtype),
                             "isbn_b": pd.Series([], dtype=rows["isbn"].dtype),
                             "shared_members": pd.Series([], dtype="int64")})
    left = left[left["member_id"].isin(members)]
    right = right[right["member_id"].isin(members)]
    m_codes = pd.Index(members)
    l_books, l_idx = np.unique(left["isbn"].to_numpy(), return_inverse=True)
    r_books, r_idx = np.unique(right["isbn"].to_numpy(), return_inverse=True)
    l_mem = m_codes.get_indexer(left["member_id"])
    r_mem = m_codes.get_indexer(right["member_id"])
    counts = np.zeros((len(l_books), len(r_books)), dtype=np.float64)
    for start in range(0, len(members), MEMBER_CHUNK):
        stop = min(start + MEMBER_CHUNK, len(members))
        a = np.zeros((stop - start, len(l_books)), dtype=np.float32)
        b = np.zeros((stop - start, len(r_books)), dtype=np.float32)
        sel = (l_mem >= start) & (l_mem < stop)
        a[l_mem[sel] - start, l_idx[sel]] = 1.0
        sel = (r_mem >= start) & (r_mem < stop)
        b[r_mem[sel] - start, r_idx[sel]] = 1.0
        counts += a.T @ b
    i, j = np.nonzero(counts)
    isbn_i, isbn_j = l_books[i], r_books[j]
    shared = counts[i, j].round().astype(np.int64)
    keep = isbn_i != isbn_j
    if lo == hi:
        keep &= isbn_i < isbn_j
    isbn_i, isbn_j, shared = isbn_i[keep], isbn_j[keep], shared[keep]
    first = np.where(isbn_i < isbn_j, isbn_i, isbn_j)
    second = np.where(isbn_i < isbn_j, isbn_j, isbn_i)
    return pd.DataFrame({"isbn_a": first, "isbn_b": second, "shared_members": shared})


def _tasks(rows: DataFrame) -> int:
    """Tasks for the pairs of ``rows``, at least one per core: each of a member's _k rows adds to about _k / 2."""
    pairs = (rows.agg(F.sum("_k")).first()[0] or 0) / 2
    return max(rows.sparkSession.sparkContext.defaultParallelism, math.ceil(pairs / PAIRS_PER_TASK))


def _light_pair_counts(rows: DataFrame, books_per_part: int = 2048) -> DataFrame:
    """Pair counts by a self-join within each member, between parts of the member's books."""
    parts = F.ceil(F.col("_k") / books_per_part)
    copies = (rows.withColumn("part", F.pmod(F.xxhash64("isbn"), parts))
              .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), parts - 1)))
              .withColumn("lo", F.least("part", "other")).withColumn("hi", F.greatest("part", "other")))
    cell, tasks = ["member_id", "lo", "hi"], _tasks(rows)
    left = copies.where("part = lo").select(*cell, F.col("isbn").alias("a")).repartition(tasks, *cell)
    right = copies.where("part = hi").select(*cell, F.col("isbn").alias("b")).repartition(tasks, *cell)
    return (left.join(right, cell).where("lo < hi or a < b")
            .groupBy(F.least("a", "b").alias("isbn_a"), F.greatest("a", "b").alias("isbn_b"))
            .agg(F.count(F.lit(1)).alias("shared_members")))


def _heavy_pair_counts(rows: DataFrame, books_per_block: int, rows_per_group: int) -> DataFrame:
    """Pair counts from members with many books: by the blocked dense product if they share most of them."""
    found = rows.agg(F.count_distinct("isbn").alias("books"), F.sum("_k").alias("pairs")).first()
    books = found["books"]
    if books ** 2 > CELLS_PER_PAIR * (found["pairs"] or 0):
        return _light_pair_counts(rows, books_per_block)
    book = rows.schema["isbn"].dataType
    schema = StructType([StructField("isbn_a", book), StructField("isbn_b", book), StructField("shared_members", LongType())])
    if not books:
        return rows.sparkSession.createDataFrame([], schema)
    nb = max(1, math.ceil(books / books_per_block))
    hashed = rows.withColumn("bb", F.pmod(F.xxhash64("isbn"), F.lit(nb)).cast("int"))
    # A group holds the rows of two book blocks divided among nm member
    # blocks; sizing nm from the two largest blocks keeps every group under
    # rows_per_group even when one book holds a large share of the rows.
    block_rows = sorted((r["n"] for r in hashed.groupBy("bb").agg(F.count(F.lit(1)).alias("n"))
                         .collect()), reverse=True)
    nm = max(1, math.ceil(sum(block_rows[:2]) / rows_per_group))
    blocks = F.sequence(F.lit(0), F.lit(nb - 1))
    spread = (hashed.withColumn("mb", F.pmod(F.xxhash64("member_id"), F.lit(nm)).cast("int"))
              .withColumn("other", F.explode(blocks))
              .withColumn("lo", F.least("bb", "other"))
              .withColumn("hi", F.greatest("bb", "other"))
              .drop("other", "_k"))
    return spread.repartition(_tasks(rows), "mb", "lo", "hi").groupBy("mb", "lo", "hi").applyInPandas(_block_pair_counts, schema)


def pair_counts(pairs: DataFrame, min_members: int = 1, books_per_block: int = 2048,
                rows_per_group: int = 2_000_000, light_limit: int = 256) -> DataFrame:
    """Members shared by each pair of different books, kept when >= min_members.

    pairs: distinct (member_id, isbn). Output (isbn_a, isbn_b, shared_members)
    with isbn_a < isbn_b in plain character order.
    """
    ensure_checkpoint_dir(pairs.sparkSession)
    popular = (pairs.groupBy("isbn").agg(F.count(F.lit(1)).alias("_n"))
               .where(F.col("_n") >= F.lit(max(min_members, 1)))
               .select("isbn", F.monotonically_increasing_id().alias("book")).checkpoint())
    kept = pairs.join(popular, "isbn").select("member_id", F.col("book").alias("isbn"))
    sizes = kept.groupBy("member_id").agg(F.count(F.lit(1)).alias("_k"))
    sized = kept.join(sizes, "member_id").checkpoint()
    light = _light_pair_counts(sized.where(F.col("_k") <= light_limit))
    heavy = _heavy_pair_counts(sized.where(F.col("_k") > light_limit),
                               books_per_block, rows_per_group)
    counts = (light.unionByName(heavy)
              .groupBy("isbn_a", "isbn_b")
              .agg(F.sum("shared_members").alias("shared_members"))
              .where(F.col("shared_members") >= F.lit(min_members)))
    first, second = (popular.select(F.col("book").alias(f"isbn_{x}"), F.col("isbn").alias(x)) for x in "ab")
    return (counts.join(first, "isbn_a").join(second, "isbn_b")
            .select(F.least("a", "b").alias("isbn_a"), F.greatest("a", "b").alias("isbn_b"), "shared_members"))


def book_pairs(loans: DataFrame, min_members: int = 3, **block_sizes: int) -> DataFrame:
    """Pairs of different books borrowed by at least ``min_members`` common members."""
    return pair_counts(borrowed(loans), min_members, **block_sizes)
