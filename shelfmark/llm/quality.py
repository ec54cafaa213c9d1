"""Text quality as an ordered grade: cumulative-link regression on hashed text features.

For grades 0 to K the chance that a text is graded above k is

    P(grade > k) = 1 / (1 + exp(threshold[k] - w * x)),   threshold[0] <= threshold[1] <= ...

with one weight vector w for all grades. That gives each text an expected grade
and, for selection, the probability of reaching a grade. The features x are
hashed: the words' shapes (letters, capitals, digits and signs, runs shortened),
the words themselves, and how often words repeat.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BUCKETS = 1 << 14
RUN = re.compile(r"(.)\1+")


class _Kinds(dict):
    """For str.translate: capitals become "A", other letters "a", digits "0", white space a space."""

    def __missing__(self, code: int) -> str:
        c = chr(code)
        self[code] = "A" if c.isupper() else "a" if c.isalpha() else "0" if c.isdigit() else " " if c.isspace() else c
        return self[code]


KINDS = _Kinds()


def shapes(text: str) -> Counter:
    """How often each word shape occurs; a shape is the kinds of characters that follow each other: "Hello," is "Aa,"."""
    return Counter(RUN.sub(r"\1", text.translate(KINDS)).split())


def hashed_features(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """(bucket, value) pairs; each kind of feature has length 1 as a vector."""
    text = text or ""
    words = Counter(text.lower().split())
    total = words.total()
    repeated = int(10 * (1 - len(words) / total)) if total else 0
    kinds = [("shape ", shapes(text)), ("word ", words),
             ("repeated ", Counter([f"{repeated}", f"{repeated} of 2**{min(8, total.bit_length())}"]))]
    buckets, values = [], []
    for kind, counts in kinds:
        seed = zlib.crc32(kind.encode())
        buckets += [zlib.crc32(k, seed) for k in "\n".join(counts).encode("utf-8", "replace").split(b"\n")]
        found = np.fromiter(counts.values(), np.float32, len(counts)) if counts else np.zeros(1, np.float32)
        values.append(found / max(1.0, float(np.sqrt(found @ found))))
    return (np.array(buckets, np.int64) % BUCKETS).astype(np.int32), np.concatenate(values)


@dataclass
class GradeModel:
    weights: np.ndarray
    thresholds: np.ndarray
    grades: list[int]

    def tails(self, text: str | None) -> np.ndarray:
        """P(grade > k) for every grade k but the highest."""
        buckets, values = hashed_features(text)
        return _sigmoid(float(self.weights[buckets] @ values) - self.thresholds)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def fit(rows: list[tuple[np.ndarray, np.ndarray]], grades: np.ndarray, rounds: int = 200, rate: float = 0.05,
        decay: float = 1e-4) -> GradeModel:
    """Maximum likelihood by Adam over all rows.

    The likelihood of a grade is the difference of two neighbouring tails.
    Thresholds are a first one and positive steps, which keeps them in order.
    With a single grade every text gets that grade.
    """
    levels = sorted({int(g) for g in grades})
    weights = np.zeros(BUCKETS)
    if len(levels) < 2:
        return GradeModel(weights, np.zeros(0), levels or [0])
    level = np.searchsorted(levels, grades)
    buckets, values = np.concatenate([b for b, _ in rows]), np.concatenate([v for _, v in rows]).astype(float)
    row = np.repeat(np.arange(len(rows)), [len(b) for b, _ in rows])
    above = np.array([(level > k).mean() for k in range(len(levels) - 1)])
    start = np.log((1 - above) / above)
    free = np.concatenate([weights, [start[0]], np.log(np.maximum(np.diff(start), 1e-3))])
    m, v = np.zeros_like(free), np.zeros_like(free)
    for step in range(1, rounds + 1):
        weights, first, steps = free[:BUCKETS], free[BUCKETS], np.exp(free[BUCKETS + 1:])
        thresholds = first + np.concatenate([[0.0], np.cumsum(steps)])
        latent = np.bincount(row, weights[buckets] * values, len(rows))
        tails = np.column_stack([np.ones(len(rows)), _sigmoid(latent[:, None] - thresholds), np.zeros(len(rows))])
        upper, lower = tails[np.arange(len(rows)), level], tails[np.arange(len(rows)), level + 1]
        likelihood = np.maximum(upper - lower, 1e-12)
        d_upper, d_lower = upper * (1 - upper) / likelihood, lower * (1 - lower) / likelihood
        pull = (d_upper - d_lower) / len(rows)  # of the log-likelihood on each row's latent value
        on_threshold = np.array([(d_lower[level == k].sum() - d_upper[level == k + 1].sum()) / len(rows)
                                 for k in range(len(thresholds))])
        gradient = np.concatenate([
            np.bincount(buckets, values * pull[row], BUCKETS) - decay * weights, [on_threshold.sum()],
            [on_threshold[k + 1:].sum() * s for k, s in enumerate(steps)]])
        m, v = 0.9 * m + 0.1 * gradient, 0.999 * v + 0.001 * gradient ** 2
        free = free + rate * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.999 ** step)) + 1e-8)
    steps = np.exp(free[BUCKETS + 1:])
    return GradeModel(free[:BUCKETS], free[BUCKETS] + np.concatenate([[0.0], np.cumsum(steps)]), levels)


def learn_grades(graded: DataFrame, rounds: int = 200) -> GradeModel:
    """A model from (text, grade) rows with integer grades.

    ``graded`` is a bounded sample: tasks hash its texts, and the driver fits
    the weights to the hashed features. Rows without a grade are left out.
    """
    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [hashed_features(t.as_py()) for t in batch.column(0)]
            yield pa.RecordBatch.from_pydict({"b": pa.array([b.tobytes() for b, _ in found], pa.binary()),
                                              "v": pa.array([v.tobytes() for _, v in found], pa.binary()),
                                              "grade": batch.column(1)})

    rows = (graded.select("text", F.col("grade").cast("long").alias("grade")).where("grade IS NOT NULL")
            .mapInArrow(hashed, "b binary, v binary, grade long").collect())
    return fit([(np.frombuffer(r.b, np.int32), np.frombuffer(r.v, np.float32)) for r in rows],
               np.array([r.grade for r in rows]), rounds)


def grade(text: Column, model: GradeModel) -> Column:
    """(expected_grade, tails) of a text; ``tails`` has P(grade > k) for every grade but the highest.

    NULL and empty texts are graded as texts without words.
    """
    steps = np.diff(model.grades)

    @F.pandas_udf("expected_grade double, tails array<double>")
    def graded(texts: pd.Series) -> pd.DataFrame:
        tails = [model.tails(t) for t in texts]
        return pd.DataFrame({"expected_grade": [model.grades[0] + float(t @ steps) for t in tails], "tails": tails})

    return graded(text.cast("string"))


def reaches(tails: Column, above: int) -> Column:
    """The probability of a grade above the ``above``-th lowest; 1 if the model knows no higher one."""
    return F.coalesce(F.get(tails, F.lit(above)), F.lit(1.0))
