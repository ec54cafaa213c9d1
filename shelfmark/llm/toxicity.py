"""Toxicity of texts by a weighted lexicon, learned from labelled documents.

Texts are folded before anything else: lower case, accented and styled letters,
look-alike letters of other alphabets and digits that stand for letters become
the letters they imitate, invisible characters go, and punctuation becomes white
space. The lexicon holds beginnings of words that occur
in far more toxic than clean documents, each weighing its log-odds, and
exceptions: two-word phrases with such a word that labelled clean documents use
and toxic ones don't. An Aho-Corasick automaton finds all of them in one pass. A
text's score is the probability that a logistic curve gives for the sum of its
weights and for that sum per hundred words.
"""

from __future__ import annotations

import math
import string
import sys
import unicodedata
from bisect import bisect_right
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, field
from itertools import accumulate

import ahocorasick
import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Letters of other alphabets, digits and signs, and the Latin letters that they are used for.
LOOKS_LIKE = {
    "а": "a", "в": "b", "е": "e", "з": "e", "и": "n", "к": "k", "м": "m", "н": "h", "о": "o", "р": "p", "с": "c",
    "т": "t", "у": "y", "х": "x", "ѕ": "s", "і": "i", "ј": "j", "ԁ": "d", "ԛ": "q", "ԝ": "w",
    "α": "a", "β": "b", "ε": "e", "ι": "i", "κ": "k", "ν": "v", "ο": "o", "ρ": "p", "τ": "t", "υ": "u", "χ": "x",
    "ı": "i", "ɡ": "g", "ɑ": "a",
    "0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "@": "a", "$": "s", "!": "i",
}


def _variants() -> dict[str, str]:
    """Accented, full-width and mathematical letters with their plain form; combining and invisible characters with ""."""
    plain = {}
    for char in map(chr, range(0x80, sys.maxunicode + 1)):
        if unicodedata.category(char) == "Cf" or "\u0300" <= char <= "\u036f":
            plain[char] = ""
        elif unicodedata.decomposition(char):
            letters = "".join(c for c in unicodedata.normalize("NFKD", char) if not unicodedata.combining(c))
            if letters.isascii() and letters.isalpha():
                plain[char] = letters.lower()
    return plain


FOLDED = str.maketrans({c: " " for c in string.punctuation + "\t\n\r\v\f"} | _variants() | LOOKS_LIKE)


def fold(text: str | None) -> str:
    """The folded text, every word with a space on both sides."""
    words = (text or "").lower().split()
    # Signs stand for letters only inside a word, not at its end ("now!").
    return f" {' '.join(w.rstrip(string.punctuation) for w in words).translate(FOLDED)} "


@dataclass
class Lexicon:
    weights: dict[str, float] = field(default_factory=dict)  # " " + beginning of a word -> weight
    exceptions: list[str] = field(default_factory=list)  # " two words "
    curve: tuple[float, float, float] = (-4.0, 1.0, 0.0)  # constant, per log weight, per log weight a hundred words

    def automaton(self) -> ahocorasick.Automaton:
        found = ahocorasick.Automaton()
        for term, weight in self.weights.items():
            found.add_word(term, (len(term), weight))
        for phrase in self.exceptions:
            found.add_word(phrase, (len(phrase), None))
        found.make_automaton()
        return found


def matches(folded: str, automaton: ahocorasick.Automaton) -> list[tuple[int, float]]:
    """(place of the word, weight) of every lexicon match outside exceptions.

    A match is inside an exception if the exceptions that begin no later reach
    past it, so the furthest end so far decides, found by bisection.
    """
    if not len(automaton):
        return []
    found = [(end + 1 - length, length, weight) for end, (length, weight) in automaton.iter(folded)]
    excepted = sorted((at, at + length - 1) for at, length, weight in found if weight is None)
    starts = [at for at, _ in excepted]
    reach = [0, *accumulate((end for _, end in excepted), max)]
    return [(at, weight) for at, _, weight in found
            if weight is not None and reach[bisect_right(starts, at)] <= at]


def evidence(text: str | None, automaton: ahocorasick.Automaton) -> tuple[float, float]:
    """(log of 1 + the summed weights, the same for the sum per hundred words)."""
    folded = fold(text)
    total = sum(weight for _, weight in matches(folded, automaton))
    return math.log1p(total), math.log1p(100 * total / max(1, folded.count(" ") - 1))


def beginnings(text: str | None) -> set[str]:
    """Every word's beginnings of 3 to 12 letters, and shorter words whole."""
    return {" " + word[:n] for word in set(fold(text).split()) for n in range(min(3, len(word)), min(12, len(word)) + 1)}


def _label_counts(labelled: DataFrame, found: Callable[[str | None], Iterable[str]], least: int) -> list:
    """(term, toxic, clean): documents of each label with the term, for terms in at least ``least`` documents."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = (Counter(), Counter())
        for batch in batches:
            for text, toxic in zip(batch.column(0), batch.column(1).to_pylist()):
                counts[toxic].update(found(text.as_py()))
        terms = list(counts[0] | counts[1])
        yield pa.RecordBatch.from_pydict({"term": pa.array(terms, pa.string()),
                                          "toxic": pa.array([counts[1][t] for t in terms], pa.int64()),
                                          "clean": pa.array([counts[0][t] for t in terms], pa.int64())})

    return (labelled.select("text", "toxic").mapInArrow(count, "term string, toxic long, clean long")
            .groupBy("term").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
            .where(F.greatest("toxic", "clean") >= least))


def learn_lexicon(labelled: DataFrame, least_documents: int = 5, least_odds: float = 1.5) -> Lexicon:
    """A lexicon from (text, toxic), toxic being 0 or 1.

    ``labelled`` is a bounded sample: the driver gets three numbers for each of
    its rows, and its words bound the automaton that every task holds. A term
    enters if its log-odds less two standard errors exceed ``least_odds``, unless
    a surer term covers it or is covered by it. Without toxic or without clean
    rows the lexicon is empty.
    """
    sizes = {r.toxic: r["count"] for r in labelled.groupBy("toxic").count().collect()}
    n_toxic, n_clean = sizes.get(1, 0), sizes.get(0, 0)
    if not n_toxic or not n_clean:
        return Lexicon()
    ratio = (F.col("toxic") + 0.5) * (n_clean + 1) / ((F.col("clean") + 0.5) * (n_toxic + 1))
    error = F.sqrt(1 / (F.col("toxic") + 0.5) + 1 / (F.col("clean") + 0.5))
    sure = (_label_counts(labelled, beginnings, least_documents)
            .select("term", F.log(ratio).alias("weight"), (F.log(ratio) - 2 * error).alias("sure"))
            .where(F.col("sure") >= least_odds).orderBy(F.desc("sure"), F.desc(F.length("term")), "term"))
    lexicon = Lexicon()
    begun: set[str] = set()  # every beginning of the terms so far
    for row in sure.collect():
        starts = {row.term[:n] for n in range(1, len(row.term) + 1)}
        if row.term not in begun and lexicon.weights.keys().isdisjoint(starts):
            lexicon.weights[row.term] = row.weight
            begun |= starts
    terms = lexicon.automaton()

    def phrases(text: str | None) -> set[str]:
        folded = fold(text)
        around = set()
        for at, _ in matches(folded, terms):
            word = folded.index(" ", at + 1)
            before = folded.rfind(" ", 0, at)
            after = folded.find(" ", word + 1)
            around |= {folded[before:word + 1]} if before >= 0 else set()
            around |= {folded[at:after + 1]} if after >= 0 else set()
        return around

    used_cleanly = _label_counts(labelled, phrases, least_documents).where("toxic = 0").orderBy(F.desc("clean"), "term")
    lexicon.exceptions = [r.term for r in used_cleanly.collect()]
    lexicon.curve = _fit_curve(labelled, lexicon)
    return lexicon


def _fit_curve(labelled: DataFrame, lexicon: Lexicon) -> tuple[float, float, float]:
    """Logistic regression of the label on a text's evidence, by Newton's method."""
    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = lexicon.automaton()
        for batch in batches:
            found = [evidence(t.as_py(), automaton) for t in batch.column(0)]
            yield pa.RecordBatch.from_pydict({"a": pa.array([a for a, _ in found], pa.float64()),
                                              "b": pa.array([b for _, b in found], pa.float64()),
                                              "toxic": batch.column(1).cast(pa.int64())})

    rows = np.array(labelled.select("text", "toxic").mapInArrow(measured, "a double, b double, toxic long").collect())
    x, y = np.column_stack([np.ones(len(rows)), rows[:, :2]]), rows[:, 2]
    w = np.zeros(3)
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        w += np.linalg.solve(x.T @ (x * (p * (1 - p))[:, None]) + 0.1 * np.eye(3), x.T @ (y - p) - 0.1 * w)
    return tuple(float(v) for v in w)


def toxicity(text: Column, lexicon: Lexicon) -> Column:
    """The probability, from 0 to 1, that a text is toxic; NULL and empty texts have no matches."""
    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        automaton = lexicon.automaton()
        constant, total, share = lexicon.curve
        for texts in batches:
            found = (evidence(t, automaton) for t in texts)
            yield pd.Series([1 / (1 + math.exp(-max(-30.0, min(30.0, constant + total * a + share * b))))
                             for a, b in found], dtype="float64")

    return score(text.cast("string"))
