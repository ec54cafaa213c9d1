"""Whitening of embeddings with principal components from an exact characteristic polynomial.

Vectors are read as integers, so the matrix of their products (the scatter) is
summed exactly in one pass over the distinct vectors. Everything after that
depends on the number of dimensions only:

1. Modulo each of many primes, one small task turns the scatter into Hessenberg
   form and reads its characteristic polynomial off; the Chinese remainder
   theorem gives the integer coefficients.
2. A symmetric matrix has real eigenvalues only, so the sign changes of the
   polynomial moved to x count those above x exactly, and bisection finds each
   to about thirty digits after the point, equal ones included.
3. For each eigenvalue, inverse iteration in long decimals finds the null space of
   the scatter less that eigenvalue: the component, exact to double precision.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from decimal import Context, Decimal, localcontext
from fractions import Fraction
from math import comb, prod

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmark.llm.storage import materialize

FRACTION_BITS = 100
DIGITS = 90


def is_prime(n: int) -> bool:
    """Exact below 3 * 10 ** 9 (Miller-Rabin with the bases that suffice there)."""
    odd, twos = n - 1, 0
    while odd % 2 == 0:
        odd, twos = odd // 2, twos + 1
    return all(pow(a, odd, n) == 1 or any(pow(a, odd << r, n) == n - 1 for r in range(twos)) for a in (2, 3, 5, 7))


def primes_beyond(bound: int) -> list[int]:
    """Primes of 31 bits, the largest first, whose product is above ``bound``."""
    found, product, n = [], 1, 2 ** 31 - 1
    while product <= bound:
        if is_prime(n):
            found.append(n)
            product *= n
        n -= 2
    return found


def polynomial_modulo(matrix: list[list[int]], p: int) -> list[int]:
    """Coefficients of det(x - matrix) modulo a 31-bit prime, lowest power first."""
    h = np.array([[v % p for v in row] for row in matrix], np.int64)
    size = len(h)
    for k in range(1, size - 1):
        below = np.flatnonzero(h[k:, k - 1])
        if not len(below):
            continue
        pivot = k + below[0]
        h[[k, pivot]] = h[[pivot, k]]
        h[:, [k, pivot]] = h[:, [pivot, k]]
        factors = h[k + 1:, k - 1] * pow(int(h[k, k - 1]), -1, p) % p
        h[k + 1:] = (h[k + 1:] - factors[:, None] * h[k] % p) % p
        h[:, k] = (h[:, k] + (h[:, k + 1:] * factors % p).sum(axis=1)) % p
    minors = np.zeros((size + 1, size + 1), np.int64)  # row k: the polynomial of the leading k x k part
    minors[0, 0] = 1
    for k in range(size):
        minors[k + 1, 1:] = minors[k, :-1]
        path = 1
        for i in range(k, -1, -1):
            minors[k + 1] = (minors[k + 1] - int(h[i, k]) * path % p * minors[i] % p) % p
            path = path * int(h[i, i - 1]) % p
    return minors[size].tolist()


def from_residues(residues: dict[int, list[int]]) -> list[int]:
    """The integers of least absolute value with these remainders modulo each prime."""
    modulus = prod(residues)
    weights = {p: modulus // p * pow(modulus // p, -1, p) for p in residues}
    sums = (sum(w * residues[p][i] for p, w in weights.items()) % modulus for i in range(len(next(iter(residues.values())))))
    return [s - modulus if 2 * s > modulus else s for s in sums]


def roots_above(polynomial: list[int], x: int) -> int:
    """How many roots exceed ``x``, repeated ones included, if all roots are real."""
    moved = list(polynomial)
    for i in range(len(moved) - 1):
        for j in range(len(moved) - 2, i - 1, -1):
            moved[j] += x * moved[j + 1]
    signs = [c > 0 for c in moved if c]
    return sum(a != b for a, b in zip(signs, signs[1:]))


def largest_roots(polynomial: list[int], most: int) -> list[Fraction]:
    """The largest positive roots, highest first; exactly equal ones are given as equal."""
    degree = len(polynomial) - 1
    scaled = [c << FRACTION_BITS * (degree - k) for k, c in enumerate(polynomial)]
    above, found = 1 << FRACTION_BITS, []
    while roots_above(scaled, above):
        above *= 2
    for k in range(1, min(most, roots_above(scaled, 0)) + 1):
        low, high = 0, above
        while high - low > 1:  # at least k roots exceed low, and fewer exceed high
            middle = (low + high) // 2
            low, high = (middle, high) if roots_above(scaled, middle) >= k else (low, middle)
        above = high
        found.append(Fraction(2 * high - 1, 2 << FRACTION_BITS))
    return found


def null_vectors(matrix: list[list[int]], root: Fraction, count: int) -> list[list[float]]:
    """``count`` orthogonal unit vectors that the matrix multiplies by ``root``, by inverse iteration."""
    with localcontext(Context(prec=DIGITS)):
        shift, size = Decimal(root.numerator) / root.denominator, len(matrix)
        rows = [[Decimal(v) - (shift if i == j else 0) for j, v in enumerate(row)] for i, row in enumerate(matrix)]
        least = max(abs(v) for row in rows for v in row) * Decimal(10) ** -DIGITS or Decimal(1)
        order = list(range(size))
        for k in range(size):  # rows become the triangular factors
            pivot = max(range(k, size), key=lambda i: abs(rows[i][k]))
            rows[k], rows[pivot], order[k], order[pivot] = rows[pivot], rows[k], order[pivot], order[k]
            top = rows[k]
            top[k] = top[k] or least
            for row in rows[k + 1:]:
                if row[k]:
                    factor = row[k] = row[k] / top[k]
                    row[k + 1:] = [a - factor * b for a, b in zip(row[k + 1:], top[k + 1:])]
        found: list[list[Decimal]] = []
        for start in range(count):
            vector = [Decimal((i + 1) * (start + 3) ** 2 % 17 - 8) or Decimal(1) for i in range(size)]
            for _ in range(3):
                vector = [vector[i] for i in order]
                for i, row in enumerate(rows):
                    vector[i] -= sum(a * b for a, b in zip(row[:i], vector))
                for i in range(size - 1, -1, -1):
                    vector[i] = (vector[i] - sum(a * b for a, b in zip(rows[i][i + 1:], vector[i + 1:]))) / rows[i][i]
                for _ in range(2):
                    for other in found:
                        along = sum(a * b for a, b in zip(other, vector))
                        vector = [a - along * b for a, b in zip(vector, other)]
                    length = sum(a * a for a in vector).sqrt()
                    vector = [a / length for a in vector]
            found.append(vector)
        return [[float(a) for a in vector] for vector in found]


def _in_tasks(spark: SparkSession, inputs: list[tuple], schema: str, work: Callable, out: str) -> list:
    """``work`` on each input row in a task of its own; both are few and do not grow with the data."""
    def each(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            yield pd.DataFrame({"key": frame.iloc[:, 0], "value": [work(*row) for row in frame.itertuples(index=False)]})

    tasks = min(len(inputs), spark.sparkContext.defaultParallelism)
    return spark.createDataFrame(inputs, schema).repartition(tasks).mapInPandas(each, out).collect()


def characteristic_polynomial(spark: SparkSession, matrix: list[list[int]]) -> list[int]:
    """Integer coefficients, lowest power first, for a symmetric matrix without negative eigenvalues."""
    size, trace = len(matrix), sum(matrix[i][i] for i in range(len(matrix)))
    bound = max(comb(size, k) * (trace // size + 1) ** k for k in range(size + 1))  # by the inequality of the means
    found = _in_tasks(spark, [(p,) for p in primes_beyond(2 * bound)], "p long",
                      lambda p: polynomial_modulo(matrix, int(p)), "key long, value array<long>")
    return from_residues({r.key: r.value for r in found})


@dataclass
class Whitening:
    """What is learned from the distinct integer vectors of a table."""

    n: int                   # distinct vectors
    sums: np.ndarray         # of each dimension, over them
    components: np.ndarray   # unit vectors as columns, by falling eigenvalue
    eigenvalues: np.ndarray
    explained: np.ndarray    # share of each component in the variance of all dimensions

    def project(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """n * x - sums for rows of integers, exactly, and their whitened coordinates."""
        centred = self.n * x - self.sums
        return centred, centred.astype(float) / self.n @ (self.components / np.sqrt(self.eigenvalues))


def integers(vector: Column, scale: int) -> Column:
    """Each entry times ``scale``, rounded down."""
    return F.transform(vector, lambda c: F.floor(c.cast("double") * scale).cast("long"))


def _usable(vector: Column) -> Column:
    return F.coalesce(F.forall(vector, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf"))), F.lit(False))


def _matrix(batch: pa.RecordBatch) -> np.ndarray:
    return batch.column("x").flatten().to_numpy().reshape(batch.num_rows, -1)


def _summed(fit: DataFrame, per_batch: Callable[[np.ndarray], np.ndarray], kind: pa.DataType, sql_kind: str) -> dict:
    """{(i, j): sum} of square matrices, one from each batch of ``fit``. A task sends out one matrix."""
    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            if batch.num_rows:
                total = total + per_batch(_matrix(batch))
        if not isinstance(total, int):
            i, j = np.triu_indices(len(total))
            values = [Decimal(v) if isinstance(v, int) else v for v in total[i, j].tolist()]
            yield pa.RecordBatch.from_arrays([pa.array(i, pa.int32()), pa.array(j, pa.int32()), pa.array(values, kind)], ["i", "j", "v"])

    found = fit.mapInArrow(partial, f"i int, j int, v {sql_kind}").groupBy("i", "j").agg(F.sum("v").alias("v")).collect()
    return {(a, b): r.v for r in found for a, b in ((r.i, r.j), (r.j, r.i))}


def products(x: np.ndarray) -> np.ndarray:
    """Exact products of all pairs of columns, with a column of ones before the first, summed over the rows."""
    x = np.hstack([np.ones((len(x), 1), np.int64), x])
    largest = int(np.abs(x).max())
    exact = x.astype(float) if largest ** 2 * len(x) < 2 ** 53 else x.astype(object)
    sums = exact.T @ exact
    return np.array([[int(v) for v in row] for row in sums.tolist()], object)


def learn_whitening(fit: DataFrame, most: int = 16) -> Whitening | None:
    """From ``fit``, one distinct integer vector ``x`` per row, all of one length; None if they do not vary.

    Entries are at most 2 ** 50. There are at most ``most`` components, fewer if
    the vectors vary in fewer directions.
    """
    sums = {k: int(v) for k, v in _summed(fit, products, pa.decimal128(38, 0), "decimal(38,0)").items()}
    size = max((i for i, _ in sums), default=0)
    n = sums.get((0, 0), 0)
    scatter = [[n * sums[i, j] - sums[0, i] * sums[0, j] for j in range(1, size + 1)] for i in range(1, size + 1)]
    trace = sum(scatter[i][i] for i in range(size))
    if not trace:
        return None
    spark = fit.sparkSession
    roots = largest_roots(characteristic_polynomial(spark, scatter), most)
    distinct = [(k, roots.count(root)) for k, root in enumerate(roots) if root not in roots[:k]]
    vectors = _in_tasks(spark, distinct, "k int, times int", lambda k, times: null_vectors(scatter, roots[k], times),
                        "key int, value array<array<double>>")
    columns = [vector for r in sorted(vectors) for vector in r.value]
    return Whitening(n, np.array([sums[0, j] for j in range(1, size + 1)]), np.array(columns).T,
                     np.array([float(r / n ** 2) for r in roots]), np.array([float(r / trace) for r in roots]))


def identity_error(fit: DataFrame, whitening: Whitening) -> float:
    """The largest entry of the whitened covariance over ``fit`` less the identity, without its sign."""
    def moments(x: np.ndarray) -> np.ndarray:
        whitened = np.hstack([np.ones((len(x), 1)), whitening.project(x)[1]])
        return whitened.T @ whitened

    sums = _summed(fit, moments, pa.float64(), "double")
    size, n = len(whitening.eigenvalues), whitening.n
    return max(abs(sums[i, j] / n - sums[0, i] * sums[0, j] / n ** 2 - (i == j))
               for i in range(1, size + 1) for j in range(1, size + 1))


def whiten(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", most: int = 16,
           scale: int = 64) -> DataFrame:
    """(vec_id, n, deviation, whitened, explained, identity_error) for each usable row.

    Entries are read as integers in steps of 1 / ``scale``, and the fit counts
    each distinct vector once. ``whitened`` has up to ``most`` coordinates, by
    falling variance; ``explained`` has the share of each in the whole variance.
    ``deviation`` is the exact sum over dimensions of (n * x - sum of x) squared,
    NULL if it needs more than 64 bits. Rows whose vector is NULL, empty, of
    another length than most, or has NULL or non-finite entries are left out.
    Without any variation no row has coordinates, and the table is empty, as it is
    for an empty table. Repeated rows are kept. Other columns are ignored.
    """
    spark = vectors.sparkSession
    vector = F.col(vector_col)
    rows = vectors.where(_usable(vector) & (F.size(vector) > 0)).select(
        F.col(id_col).alias("vec_id"), integers(vector, scale).alias("x"))
    kind = rows.schema["vec_id"].dataType.simpleString()
    lengths = rows.groupBy(F.size("x").alias("dims")).count().orderBy(F.desc("count"), "dims").first()
    rows = rows.where(F.size("x") == (lengths.dims if lengths else 0))
    fit = materialize(rows.select("x").distinct(), "fit")
    learned = learn_whitening(fit, most) if lengths else None
    schema = f"vec_id {kind}, n long, deviation long, whitened array<double>, explained array<double>, identity_error double"
    if learned is None:
        return spark.createDataFrame([], schema)
    error = identity_error(fit, learned)

    def projected(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                centred, whitened = learned.project(_matrix(batch))
                fits = (centred.astype(float) ** 2).sum(axis=1) < 2 ** 63
                repeated = lambda value, t: pa.array([value] * batch.num_rows, t)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("vec_id"), repeated(learned.n, pa.int64()),
                     pa.array((centred ** 2).sum(axis=1), mask=~fits), pa.array(list(whitened), pa.list_(pa.float64())),
                     repeated(learned.explained, pa.list_(pa.float64())), repeated(error, pa.float64())],
                    ["vec_id", "n", "deviation", "whitened", "explained", "identity_error"])

    return rows.mapInArrow(projected, schema)
