"""Near-duplicate vectors: all pairs above a cosine threshold.

Distinct vectors are dealt into tiles, and every pair of tiles is one task's
work. Within it the vectors are quantised to 8-bit integers and multiplied as
matrices. For x = x' + e with x' the quantised vector, the cosine of unit
vectors x and y differs from the product x' * y' by at most

    |e_x| * |y'| + |e_y|,

so pairs whose product plus that bound stays below the threshold are certainly
not links, and only the others are computed again in double precision. A task
returns link counts and a spanning forest of its links, at most one row per
vector, so a dense group never sends out its pairs.

Every pair is compared, so the work grows with the square of the number of
distinct vectors; a task holds two tiles, whatever the table's size.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfmark.llm.graph import components
from shelfmark.llm.storage import materialize

BLOCK = 1024


def unit_vectors(rows: np.ndarray) -> np.ndarray:
    """Rows scaled to length 1 in double precision, without overflow on the way."""
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def quantised(unit: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(codes, scale, error): ``codes * scale`` is within ``error`` (Euclidean) of each row."""
    scale = np.abs(unit).max(axis=1) / 127
    codes = np.rint(unit / scale[:, None]).astype(np.int8)
    return codes, scale, np.linalg.norm(unit - codes * scale[:, None], axis=1) + 1e-12


def links_between(left: np.ndarray, right: np.ndarray, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Index pairs (i, j) of unit vectors with a cosine of at least ``threshold``."""
    found = [(np.empty(0, int), np.empty(0, int))]
    # Sums of 8-bit products are exact in single precision up to 2 ** 24, in double beyond that.
    exact = np.float32 if left.shape[1] * 127 * 127 < 2 ** 24 else np.float64
    codes_l, scale_l, error_l = quantised(left)
    codes_r, scale_r, error_r = quantised(right)
    codes_r = codes_r.astype(exact).T
    for at in range(0, len(left), BLOCK):
        part = slice(at, at + BLOCK)
        dots = codes_l[part].astype(exact) @ codes_r
        # dots * scale_l * scale_r + error_l * (1 + error_r) + error_r >= threshold, solved for dots
        # with the largest errors; the 1e-3 covers rounding of the bound itself.
        slack = error_l[part].max() * (1 + error_r.max()) + error_r.max()
        i, j = np.nonzero(dots >= ((threshold - slack) / np.outer(scale_l[part], scale_r) - 1e-3).astype(exact))
        product = dots[i, j] * scale_l[part][i] * scale_r[j]
        possible = product + error_l[part][i] * (1 + error_r[j]) + error_r[j] >= threshold
        i, j = i[possible] + at, j[possible]
        for k in range(0, len(i), 1 << 18):
            a, b = i[k:k + (1 << 18)], j[k:k + (1 << 18)]
            keep = np.einsum("ij,ij->i", left[a], right[b]) >= threshold
            found.append((a[keep], b[keep]))
    return np.concatenate([a for a, _ in found]), np.concatenate([b for _, b in found])


def smallest_reachable(a: np.ndarray, b: np.ndarray, n: int) -> np.ndarray:
    """For nodes 0 .. n - 1 with links a - b: the smallest node each can reach."""
    root = np.arange(n)
    while True:
        low = np.minimum(root[a], root[b])
        before = root.copy()
        np.minimum.at(root, before[a], low)
        np.minimum.at(root, before[b], low)
        root = root[root]
        if np.array_equal(root, before):
            return root


def _compare_tiles(threshold: float):
    def compare(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        _, low, high = (k.as_py() for k in key)
        ids, copies = table["id"].to_numpy(), table["copies"].to_numpy()
        tile = table["tile"].to_numpy()
        first, second = np.flatnonzero(tile == low), np.flatnonzero(tile == high)
        if not len(first) or not len(second):  # links inside a tile count where it meets itself
            return pa.table({name: pa.array([], pa.int64()) for name in ("id", "links", "root")})
        values = table["vector"].combine_chunks()
        unit = unit_vectors(values.flatten().to_numpy().reshape(len(ids), -1).astype(np.float64))
        i, j = links_between(unit[first], unit[second], threshold)
        i, j = first[i], second[j]
        if low == high:
            i, j = i[i < j], j[i < j]
        links = np.bincount(i, copies[j], len(ids)) + np.bincount(j, copies[i], len(ids))
        order = np.argsort(ids, kind="stable")
        rank = np.empty(len(ids), int)
        rank[order] = np.arange(len(ids))
        root = ids[order][smallest_reachable(rank[i], rank[j], len(ids))][rank]
        linked = links > 0
        return pa.table({"id": ids[linked], "links": links[linked].astype(np.int64), "root": root[linked]})
    return compare


def near_duplicate_vectors(vectors: DataFrame, threshold: float = 0.95, id_col: str = "vec_id",
                           vector_col: str = "embedding", tile_rows: int = 4096) -> DataFrame:
    """(vec_id, n_links, component_id, kept) for every row of ``vectors``.

    Two rows are linked if the cosine of their vectors, in double precision, is
    at least ``threshold`` (above 0). ``component_id`` is the smallest id
    reachable by links, itself included, and ``kept`` marks that row. NULL,
    empty and all-zero vectors and those with NULL or non-finite components link
    with nothing, and vectors of different lengths do not link. Equal vectors
    are compared once; repeated rows count as further vectors. An empty table
    gives no rows. Other columns are ignored.
    """
    vector = F.col(vector_col).cast("array<double>")
    usable = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) \
        & F.exists(vector, lambda x: x != 0)
    rows = vectors.select(F.col(id_col).cast("long").alias("vec_id"), F.when(usable, F.col(vector_col)).alias("vector"))
    distinct = materialize(rows.where("vector IS NOT NULL").groupBy("vector")
                           .agg(F.min("vec_id").alias("id"), F.count("*").alias("copies")), "vectors")
    tiles = max(1, -(-distinct.count() // tile_rows))
    own = F.pmod(F.xxhash64("id"), F.lit(tiles)).cast("int")
    dealt = (distinct.withColumn("tile", own).withColumn("other", F.explode(F.sequence(F.lit(0), F.lit(tiles - 1))))
             .select("id", "copies", "vector", "tile", F.size("vector").alias("dims"),
                     F.least("tile", "other").alias("low"), F.greatest("tile", "other").alias("high")))
    found = materialize(dealt.groupBy("dims", "low", "high").applyInArrow(
        _compare_tiles(threshold), "id long, links long, root long"), "links")
    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    classes = (distinct.join(links, "id", "left")
               .join(components(found.select("id", "root")), F.col("id") == F.col("node"), "left")
               .select("vector", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                       F.coalesce("component", "id").alias("component_id")))
    joined = rows.join(classes, "vector", "left")
    component = F.coalesce("component_id", "vec_id")
    return joined.select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                         component.alias("component_id"), (F.col("vec_id") == component).alias("kept"))
