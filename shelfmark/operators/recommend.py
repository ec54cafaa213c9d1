"""Book suggestions from the borrowing of similar members (item-based).

Two books are similar when the same members borrow both: the cosine of their
borrower sets, shared / sqrt(borrowers_a * borrowers_b), from the blocked pair
counts in ``cooccurrence``. Each book keeps its ``neighbors`` most similar
books (the model). A member's candidates are the neighbors of the books they
borrowed, scored by summed similarity; books they already borrowed are left
out, and the best ``k`` are kept.

Every step is a join or aggregation keyed by book, pair or (member, book);
the per-member ranking is done first within hashed slices of a member's
candidates and then over the slices' survivors, so a member who borrowed a
large part of the catalogue is ranked by many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfmark.operators.cooccurrence import borrowed, pair_counts

RANK_SLICES = 16
# Scores are rounded before ranking: a float sum depends on the order Spark
# adds its parts in, and equal scores must tie the same way on every run.
SCORE_DIGITS = 9


def book_similarity(pairs: DataFrame, min_members: int = 2, neighbors: int = 20,
                    **block_sizes: int) -> DataFrame:
    """(isbn, neighbor, similarity): each book's most similar books, both directions."""
    borrowers = pairs.groupBy("isbn").agg(F.count(F.lit(1)).alias("n"))
    counts = pair_counts(pairs, min_members, **block_sizes)
    n_a = borrowers.select(F.col("isbn").alias("isbn_a"), F.col("n").alias("n_a"))
    n_b = borrowers.select(F.col("isbn").alias("isbn_b"), F.col("n").alias("n_b"))
    sims = (counts.join(n_a, "isbn_a").join(n_b, "isbn_b")
            .select("isbn_a", "isbn_b",
                    (F.col("shared_members") / F.sqrt(F.col("n_a") * F.col("n_b"))).alias("similarity")))
    ways = [F.struct(F.col(f"isbn_{a}").alias("isbn"), F.col(f"isbn_{b}").alias("neighbor"), "similarity")
            for a, b in ("ab", "ba")]
    both = sims.select(F.explode(F.array(*ways)).alias("way")).select("way.*")
    order = Window.partitionBy("isbn").orderBy(F.desc("similarity"), "neighbor")
    return (both.withColumn("_r", F.row_number().over(order))
            .where(F.col("_r") <= neighbors).drop("_r"))


def top_k_per_member(scores: DataFrame, k: int) -> DataFrame:
    """Best k (member_id, isbn, score) per member, ties by isbn, with rank 1..k."""
    order = [F.desc("score"), F.asc("isbn")]
    sliced = Window.partitionBy("member_id", "_slice").orderBy(*order)
    survivors = (scores.withColumn("_slice", F.pmod(F.xxhash64("isbn"), F.lit(RANK_SLICES)))
                 .withColumn("_r", F.row_number().over(sliced))
                 .where(F.col("_r") <= k).drop("_r", "_slice"))
    final = Window.partitionBy("member_id").orderBy(*order)
    return (survivors.withColumn("rank", F.row_number().over(final))
            .where(F.col("rank") <= k))


def recommend(pairs: DataFrame, similar: DataFrame, k: int = 10) -> DataFrame:
    """(member_id, isbn, score, rank): unborrowed books scored by similarity to
    the member's borrowed ones."""
    candidates = (pairs.join(similar, "isbn")
                  .groupBy("member_id", F.col("neighbor").alias("isbn"))
                  .agg(F.round(F.sum("similarity"), SCORE_DIGITS).alias("score")))
    fresh = candidates.join(pairs, ["member_id", "isbn"], "left_anti")
    return top_k_per_member(fresh, k).select("member_id", "isbn", "score", "rank")


def book_recommendations(loans: DataFrame, k: int = 10, neighbors: int = 20,
                         min_members: int = 2, **block_sizes: int) -> DataFrame:
    pairs = borrowed(loans)
    similar = book_similarity(pairs, min_members, neighbors, **block_sizes)
    return recommend(pairs, similar, k)
