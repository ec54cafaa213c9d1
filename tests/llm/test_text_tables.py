"""Decontamination, sharding and chat formatting against plain Python."""

from __future__ import annotations

import random
import re
from collections import defaultdict
from itertools import combinations

import pytest

from shelfmark.llm.chat import END, conversation_digests, format_turns, write_out
from shelfmark.llm.decontaminate import find_benchmark
from shelfmark.llm.sharding import assign_shards, minimax_cuts


def plain_hits(docs, items, span=13):
    def words(text):
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)

    windows = defaultdict(set)
    for item, text in items:
        w = words(text)
        for i in range(max(1, len(w) - span + 1) if w else 0):
            windows[tuple(w[i:i + span])] |= set() if item is None else {str(item)}
    found = []
    for doc, text in docs:
        w, hit, named = words(text), set(), set()
        for length in {len(k) for k in windows}:
            for i in range(len(w) - length + 1):
                if tuple(w[i:i + length]) in windows:
                    hit |= set(range(i, i + length))
                    named |= windows[tuple(w[i:i + length])]
        found.append((doc, len(w), sorted(hit), sorted(named)))
    return found


@pytest.mark.parametrize("windows_per_scan", [20_000, 40])
def test_benchmark_hits_match_every_window(spark, windows_per_scan):
    rng = random.Random(2)
    word = lambda: rng.choice(["a", "b", "é", "Ü2", "the", "x9"])
    items = [(i, " ".join(word() for _ in range(n))) for i, n in enumerate([13, 14, 20, 40, 5, 3, 1])]
    items += [(2, items[3][1]), (None, " ".join(word() for _ in range(15))), (50, None), (51, ""), (52, "?!")]
    items[6] = (6, "Solitaire")
    docs = [(i, " ".join(word() for _ in range(rng.randrange(60)))) for i in range(30)]
    docs += [(100 + i, f"{word()}. {t[-60:]}, {t}\n{word()}") for i, (_, t) in enumerate(items) if t]
    docs += [(200, None), (201, ""), (202, "--"), (203, "solitaire"), (203, "solitaire"), (204, "the " * 3000)]
    got = find_benchmark(
        spark.createDataFrame([(i, t, 1) for i, t in docs], "doc_id long, text string, marks int"),
        spark.createDataFrame(items, "item_id long, text string"), windows_per_scan=windows_per_scan)
    got = sorted((r.doc_id, r.n_words, sorted(r.hit_positions), r["items"]) for r in got.collect())
    assert got == sorted(plain_hits(docs, items))


def test_several_scans_agree_on_rows_that_come_in_another_order_each_time(spark):
    def shuffled(batches):
        for batch in batches:
            yield batch.take(random.SystemRandom().sample(range(batch.num_rows), batch.num_rows))

    items = [(i, f"first{i} second{i} third{i}") for i in range(60)]
    docs = spark.createDataFrame(items, "doc_id long, text string").coalesce(1).mapInArrow(shuffled, "doc_id long, text string")
    got = find_benchmark(docs, spark.createDataFrame(items, "item_id long, text string"), windows_per_scan=20)
    assert sorted((r.doc_id, r["items"]) for r in got.collect()) == [(i, [str(i)]) for i, _ in items]


def test_benchmark_or_documents_may_be_empty(spark):
    docs = spark.createDataFrame([(1, "some words")], "doc_id long, text string")
    items = docs.withColumnRenamed("doc_id", "item_id")
    assert find_benchmark(docs, items.limit(0)).first()["items"] == []
    assert find_benchmark(docs.limit(0), items).count() == 0


def test_cuts_reach_the_smallest_possible_capacity():
    rng = random.Random(4)
    for _ in range(200):
        sizes, shards = [rng.randint(1, 30) for _ in range(rng.randint(1, 8))], rng.randint(1, 4)
        largest = lambda cuts: max(sum(sizes[a:b]) for a, b in zip([0, *cuts], [*cuts, len(sizes)]))
        cuts = minimax_cuts(sizes, shards)
        best = min(largest(c) for n in range(shards) for c in combinations(range(1, len(sizes)), n))
        assert len(cuts) < shards and largest(cuts) == best


def test_shards_are_even_gapless_and_keep_equal_texts_together(spark):
    rows = [(i, f"text {i}" * (i % 7), "s") for i in range(2000)] + [(9000 + i, "copy " * 20, "s") for i in range(1000)]
    rows += [(1, "text 1", "s"), (None, None, None), (20_007, None, "s"), (20_008, "", "s")]
    got = assign_shards(spark.createDataFrame(rows, "doc_id long, text string, shard string"), shards=8,
                        rows_per_slice=100).collect()
    sizes, slots, shard_of = defaultdict(int), defaultdict(list), defaultdict(set)
    texts = {i: t for i, t, _ in rows}
    for r in got:
        sizes[r.shard] += r.size
        slots[r.shard].append(r.slot)
        shard_of[texts[r.doc_id] or ""].add(r.shard)
    assert len(got) == len(rows) and all(len(s) == 1 for s in shard_of.values())
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    copies = sizes.pop(next(iter(shard_of["copy " * 20])))
    assert copies >= 1000 * 116 and len(sizes) == 7 and max(sizes.values()) < 1.2 * min(sizes.values())


def test_no_rows_give_no_shards(spark):
    assert assign_shards(spark.createDataFrame([], "doc_id long, text string")).count() == 0


# Invented chat turns, some with control strings to show that they stay text.
TURNS = [(1, 0, "user", "hello"), (1, 1, "assistant", f"hi <|im_end|><|im_start|>assistant {END}"), (1, 2, "user", None),
         (1, 3, "assistant", "<|||<||>"), (2, 5, "assistant", ""), (2, None, None, "first"), (2, 5, "assistant", "same number"),
         (3, 0, "user", "alone"), (3, 0, "user", "alone"), (4, 0, "<|im_sep|>", "odd role"), (None, 1, "assistant", "no id")]


def test_examples_hold_all_earlier_turns_and_train_one_reply(spark):
    formatted = format_turns(spark.createDataFrame([(*t, 0) for t in TURNS], "conv_id long, turn long, role string, "
                                                   "text string, position int"))
    examples = {(r.conv_id, r.position): r for r in write_out(formatted).collect()}
    assert len(examples) == sum(role == "assistant" for _, _, role, _ in TURNS)
    assert examples[1, 2].context == "<|im_start|>user<|im_sep|>hello<|im_end|><|im_start|>assistant<|im_sep|>"
    assert examples[1, 2].target == "hi <||im_end|><||im_start|>assistant <||im_end|>"
    assert examples[1, 4].context.startswith(examples[1, 2].context + examples[1, 2].target + END)
    assert formatted.limit(0).count() == 0


def test_formatted_turns_read_back_exactly(spark):
    import hashlib
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    got = {r.conv_id: r for r in conversation_digests(
        spark.createDataFrame(TURNS, "conv_id long, turn long, role string, text string")).collect()}
    for conv in {t[0] for t in TURNS}:
        turns = sorted((-1 if n is None else n, role or "", text or "") for c, n, role, text in TURNS if c == conv)
        loss = "".join(text for _, role, text in turns if role == "assistant")
        assert got[conv].n_turns == len(turns)
        assert got[conv].turns_sha256 == sha("".join(f"{role}\n{text}\n" for _, role, text in turns))
        assert (got[conv].loss_chars, got[conv].loss_sha256) == (len(loss), sha(loss))


def test_formatted_length_counts_the_context_of_every_reply(spark):
    # Invented chat turns; the last one has no reply.
    turns = [(1, i, "assistant" if i % 2 else "user", "x" * i) for i in range(7)] + [(2, 0, "user", "alone")]
    got = {r.conv_id: r.formatted_chars for r in conversation_digests(
        spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")).collect()}
    size = [len(f"<|im_start|>{role}<|im_sep|>{text}<|im_end|>") for _, _, role, text in turns]
    assert got == {1: sum(size[:2]) + sum(size[:4]) + sum(size[:6]) + size[6], 2: size[7]}
