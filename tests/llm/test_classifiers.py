"""Toxicity and quality models on held-out texts, and their odd inputs."""

from __future__ import annotations

import math
import random
import time

import numpy as np
import pytest
from pyspark.sql import functions as F

from shelfmark.llm import quality, toxicity
from shelfmark.llm.toxicity import Lexicon, evidence, fold, learn_lexicon

WORDS = "the river runs past a quiet town where people mend their boats in winter and sing".split()


def civil(rng):
    return " ".join(rng.choice(WORDS) for _ in range(rng.randint(20, 60)))


def labelled(rng, rows):
    """Invented texts; toxic ones hold an insult, and clean ones may use the word in a harmless phrase."""
    made = []
    for i in range(rows):
        words = civil(rng).split()
        if i % 4 == 0:
            words.insert(rng.randrange(len(words)), rng.choice(["numbskull", "numbskulls", "Dimwit!", "d1mwit"]))
        elif i % 40 == 1:
            words.insert(rng.randrange(len(words)), "dimwit lamp")
        made.append((" ".join(words), int(i % 4 == 0)))
    return made


def test_folding_undoes_look_alikes():
    assert fold("Ѕсum 1D10T, s7up!d now!") == " scum idiot stupid now "
    assert fold(None).strip() == fold(" \n").strip() == ""


def test_lexicon_finds_held_out_insults_and_spares_exceptions(spark):
    rng = random.Random(7)
    lexicon = learn_lexicon(spark.createDataFrame(labelled(rng, 800), "text string, toxic int"))
    held = labelled(rng, 400) + [(None, 0), ("", 0), ("boats " * 50_000, 0)]
    got = (spark.createDataFrame([(i, t, y, "x") for i, (t, y) in enumerate(held)], "id long, text string, toxic int, score string")
           .withColumn("p", toxicity.toxicity(F.col("text"), lexicon)).collect())
    assert len(got) == len(held) and all(0 <= r.p <= 1 for r in got)
    assert sum((r.p >= 0.7) == bool(r.toxic) for r in got) >= 0.97 * len(held)
    assert " dimwit lamp " in lexicon.exceptions


def test_a_varied_vocabulary_loses_no_words(spark):
    # Invented words: 600 in every toxic text, each with ten beginnings, and a less sure one in half of them.
    varied = " ".join(f"{a}{b}{c}qqqqqqqqq" for a in "bcdfghjkmn" for b in "aeiouy" for c in "bcdfghjkmn")
    rows = [(f"{varied} zzzqqqqqqqqq" if i % 2 else varied, 1) for i in range(24)] + [("quiet boats", 0)] * 400
    lexicon = learn_lexicon(spark.createDataFrame(rows, "text string, toxic int"))
    assert len(lexicon.weights) == 601 and " zzzqqqqqqqqq" in lexicon.weights


def test_no_labels_give_an_empty_lexicon(spark):
    none = learn_lexicon(spark.createDataFrame([("a text", 0)], "text string, toxic int"))
    assert none.weights == {} and evidence("any text", none.automaton()) == (0.0, 0.0)
    scored = spark.createDataFrame([("a",)], "text string").select(toxicity.toxicity(F.col("text"), Lexicon()).alias("p"))
    assert scored.first().p < 0.5 and scored.limit(0).count() == 0


def graded(rng, rows):
    """Grade 2: plain sentences; 1: some shouting; 0: signs after every word."""
    made = []
    for i in range(rows):
        words = civil(rng).split()
        if i % 3 == 0:
            words = [w + "###" for w in words]
        elif i % 3 == 1:
            words = [w.upper() + "!" if rng.random() < 0.4 else w for w in words]
        made.append((" ".join(words), i % 3))
    return made


def test_grades_of_held_out_texts_are_in_order(spark):
    rng = random.Random(8)
    model = quality.learn_grades(spark.createDataFrame([*graded(rng, 600), ("no grade", None)], "text string, grade int"))
    assert model.grades == [0, 1, 2] and np.all(np.diff(model.thresholds) > 0)
    held = graded(rng, 300) + [(None, None), ("", None), ("word " * 100_000, None)]
    got = (spark.createDataFrame([(*r, 1.0) for r in held], "text string, grade int, expected_grade double")
           .select("grade", quality.grade(F.col("text"), model).alias("g")).collect())
    assert all(0 <= r.g.expected_grade <= 2 and r.g.tails[0] >= r.g.tails[1] for r in got)
    known = [r for r in got if r.grade is not None]
    assert sum(round(r.g.expected_grade) == r.grade for r in known) >= 0.9 * len(known)


def test_gradient_reaches_the_likelihood_maximum_of_a_known_model():
    """With one constant feature the thresholds must reproduce the share of each grade."""
    rows = [(np.array([3], np.int32), np.array([0.0], np.float32))] * 100
    model = quality.fit(rows, np.array([0] * 20 + [1] * 50 + [2] * 30), rounds=600)
    tails = 1 / (1 + np.exp(model.thresholds))
    assert np.allclose(tails, [0.8, 0.3], atol=0.02)


def test_a_single_grade_is_given_to_every_text(spark):
    model = quality.learn_grades(spark.createDataFrame([("a", 4)], "text string, grade int"))
    row = spark.createDataFrame([("b",)], "text string").select(
        quality.grade(F.col("text"), model).alias("g")).select("g.*", quality.reaches(F.col("g.tails"), 0).alias("p")).first()
    assert row.expected_grade == 4 and row.p == 1.0


def test_matches_outside_exceptions_equal_a_naive_search():
    rng = random.Random(5)
    lexicon = Lexicon({" ab": 1.0, " ba": 2.0, " c": 4.0}, [" ab c ", " c ba ", " ab ab ", " aba c "])
    automaton = lexicon.automaton()
    for _ in range(300):
        text = fold(" ".join(rng.choice(["ab", "aba", "ba", "c", "x"]) for _ in range(rng.randrange(12))))
        inside = {i for p in lexicon.exceptions for a in range(len(text)) if text.startswith(p, a)
                  for i in range(a, a + len(p) - 1)}
        naive = [(a, w) for a in range(len(text)) for t, w in lexicon.weights.items()
                 if text.startswith(t, a) and a not in inside]
        assert sorted(toxicity.matches(text, automaton)) == naive


def test_a_long_text_full_of_matches_takes_seconds():
    automaton = Lexicon({" ab": 1.0}, [" ab c "]).automaton()
    began = time.monotonic()
    total, _ = evidence("ab c ab x " * 500_000, automaton)
    assert total == pytest.approx(math.log1p(500_000)) and time.monotonic() - began < 30


def test_disguised_letters_fold_to_plain_ones():
    assert fold("𝐁𝐚𝐝 b\u00adá\u200bd ｂａｄ ba\u0301d b4d") == " bad bad bad bad bad "
