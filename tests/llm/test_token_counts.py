"""Token counts of all beginnings against encoding each beginning with the library."""

from __future__ import annotations

import os
import random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from shelfmark.llm import token_counts

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def counter():
    return token_counts.PrefixCounter(MODEL)


def encoded(counter, text: str) -> int:
    return len(counter.library.encode(text, add_special_tokens=False).ids)


def test_every_beginning_counts_as_the_library_encodes_it(counter):
    rng = random.Random(3)
    letters = ["a", "b", "the", "ing", " ", " ", "  ", "\n", "\n\n", "\t", " ", "'", "'re", "'ll", "'s", "1", "22",
               "!", "--", "é", "ß", "漢字", "🙂", "\x00", "\x1c", "͸", "࢏", "<|", "endoftext", "<|endoftext|>"]
    texts = ["".join(rng.choice(letters) for _ in range(rng.randint(1, 40))) for _ in range(400)]
    texts += ["we're  they'll\n\n\n  I've", "a<|endoftext|><|endoftext|>  b", "   ", "!!<|endoftext|>"]
    for text in texts:
        assert counter.counts(text).tolist() == [encoded(counter, text[:i + 1]) for i in range(len(text))], text


def test_long_words_count_in_one_pass(counter):
    for text in ("a" * 3000, " " * 5000 + "x", "abcab" * 2000, "ing" * 3000 + "<|endoftext|>", "漢字の" * 2000, "\n" * 999):
        assert counter.counts(text)[-1] == encoded(counter, text)


def test_few_tokens_are_looked_up_for_a_beginning(counter, monkeypatch):
    looked_up = []

    class Tokens(set):
        def __contains__(self, token):
            looked_up.append(token)
            return super().__contains__(token)

    monkeypatch.setattr(counter, "tokens", Tokens(counter.tokens))
    word = "qzjxkvwpfhgb" * 8  # made up for the test
    assert counter.counts(word)[-1] == encoded(counter, word)
    assert len(word) <= len(looked_up) <= 4 * len(word)


def test_different_words_are_counted_together(counter, monkeypatch):
    one_by_one = []

    class Tokens(set):
        def __contains__(self, token):
            one_by_one.append(token)
            return super().__contains__(token)

    monkeypatch.setattr(counter, "tokens", Tokens(counter.tokens))
    rng = random.Random(5)
    texts = [" ".join("".join(rng.choices("abcdeinrst", k=rng.randint(1, 12))) for _ in range(50)) for _ in range(40)]
    texts[3:6] = [None, "", "it's<|endoftext|>\n\n <|endoftext|>we'll  über"]  # made up for the test
    counted = [counts for part in counter.count_all(pa.array(texts), 7) for counts in part.to_pylist()]
    assert counted == [[encoded(counter, text[:i + 1]) for i in range(len(text))] for text in (t or "" for t in texts)]
    assert not one_by_one


def test_budgets_are_answered_from_the_counts(spark, counter):
    texts = [None, "", " ", "The river runs past the town.  It's old." * 5, "repeat", "repeat"]
    docs = spark.createDataFrame([(i, t, [0]) for i, t in enumerate(texts)], "doc_id long, text string, prefix_tokens array<int>")
    stored = token_counts.count_tokens(docs, MODEL, rows=2)
    assert stored.columns == ["doc_id", "text", "prefix_tokens"]
    counts = F.col("prefix_tokens")
    got = stored.select("doc_id", token_counts.total_tokens(counts).alias("total"), token_counts.tokens_within(counts, 9).alias("first"),
                        token_counts.characters_within(counts, 6).alias("fits")).collect()
    assert len(got) == len(texts)
    for row in got:
        text = texts[row.doc_id] or ""
        assert (row.total, row["first"]) == (encoded(counter, text), encoded(counter, text[:9]))
        assert row.fits == max((i for i in range(len(text) + 1) if encoded(counter, text[:i]) <= 6))
    assert token_counts.count_tokens(docs.limit(0), MODEL).count() == 0


def test_other_kinds_of_vocabulary_are_refused():
    with pytest.raises(ValueError):
        token_counts.PrefixCounter(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
