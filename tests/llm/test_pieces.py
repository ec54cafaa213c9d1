"""SentencePiece encoding against the library, with chunks from tiny to larger than the text."""

from __future__ import annotations

import os
import random

import pytest

from shelfmark.llm import pieces

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


@pytest.fixture(scope="module")
def vocabulary():
    return pieces.Vocabulary(MODEL)


def test_chunked_search_equals_the_library(vocabulary):
    rng = random.Random(6)
    texts = ["".join(rng.choice("aab  cdtheing漢é▁\n1") for _ in range(rng.randint(40, 250))) for _ in range(80)]
    texts += ["a" * 200, "the" * 70, " " * 150, "x" + " " * 99]
    for text in texts:
        whole, size = vocabulary.library.normalize(text), rng.randint(35, 70)
        before = 2 * vocabulary.longest
        chunks = [(whole[max(0, at - before):at + size], min(at, before)) for at in range(0, len(whole), size)]
        states = pieces.states_at_borders([vocabulary.transfer(*c) for c in chunks])
        ids = [i for c, (entry, leave) in zip(chunks, states) for i in vocabulary.trace(*c, entry, leave)]
        assert ids == vocabulary.library.encode(text)


@pytest.mark.parametrize("chunk_chars", [60, 100_000])
def test_documents_encode_as_in_the_library_and_decode_to_themselves(spark, vocabulary, chunk_chars):
    texts = [None, "", " ", "one two\n", "one two\n", "ünïcode 漢字 \x00 \t" * 40, "The river runs past the town. " * 30, "a" * 500]
    docs = spark.createDataFrame([(i, t, "r", [1]) for i, t in enumerate(texts)],
                                 "doc_id long, text string, row string, token_ids array<int>")
    encoded = pieces.encode(docs, MODEL, chunk_chars=chunk_chars)
    assert encoded.columns == ["doc_id", "text", "row", "token_ids"]
    got = {r.doc_id: r for r in pieces.decode(encoded, MODEL).collect()}
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        assert got[i].decoded == text
        assert got[i].token_ids == (None if text is None else vocabulary.library.encode(text))
    assert pieces.encode(docs.limit(0), MODEL).count() == 0
