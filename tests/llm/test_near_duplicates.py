"""Near-duplicate search against comparing every pair."""

from __future__ import annotations

import random

import numpy as np
import pytest
import xxhash

from shelfmark.llm.graph import components
from shelfmark.llm.near_vectors import near_duplicate_vectors
from shelfmark.llm.simhash import covering_masks, linked_fingerprints, near_duplicates


def classes(ids, linked):
    """Smallest id reachable from each id, by repeated merging."""
    low = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a, b in linked:
            if low[a] != low[b]:
                low[a] = low[b] = min(low[a], low[b])
                changed = True
    return low


def test_components_of_long_paths_hubs_and_loops(spark):
    chain = [(i, i + 1) for i in range(100, 160)]
    hub = [(500, i) for i in range(501, 700)]
    edges = [*chain, *hub, (7, 7), (3, 4), (4, 3), (3, 4), (None, 9)]
    got = {r.node: r.component for r in components(spark.createDataFrame(edges, "a long, b long")).collect()}
    want = classes({x for e in chain + hub + [(3, 4)] for x in e}, chain + hub + [(3, 4)])
    assert got == want


def test_components_of_no_edges(spark):
    assert components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_masks_cover_every_difference_within_the_radius():
    masks = covering_masks(4)
    assert len(masks) == 31
    rng = random.Random(5)
    for _ in range(3000):
        difference = sum(1 << b for b in rng.sample(range(64), 4))
        assert any(difference & mask == 0 for mask in masks)


def test_fingerprint_tables_are_never_broadcast(spark, scratch):
    spark.range(100).selectExpr("id", "id * 7919 AS fp").write.parquet(f"{scratch}/distinct")
    links = linked_fingerprints(spark.read.parquet(f"{scratch}/distinct"), 4)
    plan = links._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def plain_fingerprint(text):
    """Bit by bit, without arrays."""
    words = [w for w in "".join(c.lower() if c.isascii() else c for c in text or "").encode().split() if w]
    if not words:
        return 0
    shingles = [b" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))]
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_simhash_classes_match_all_pairs(spark):
    rng = random.Random(1)
    words = [f"w{i}É" for i in range(50)] + ["The", "the"]
    texts = [None, "", " \n", "one two", "ONE two", "long " * 5000]
    for _ in range(25):
        base = [rng.choice(words) for _ in range(400)]
        texts.append(" ".join(base))
        for _ in range(3):
            changed = base[:]
            changed[rng.randrange(400)] = "other"
            texts.append("\t".join(changed))
    rows = [(i, t, "x") for i, t in enumerate(texts)]
    # The extra columns have names that the search also uses.
    docs = spark.createDataFrame(rows, "doc_id long, text string, fp string").withColumnRenamed("fp", "component")
    got = {r.doc_id: (r.fingerprint, r.component_id) for r in near_duplicates(docs).collect()}
    prints = {i: plain_fingerprint(t) for i, t, _ in rows}
    low = classes(prints, [(a, b) for a in prints for b in prints if a < b and (prints[a] ^ prints[b]).bit_count() <= 4])
    assert got == {i: (f"{prints[i]:016x}", low[i]) for i in prints}
    assert len(set(low.values())) < len(low)


def test_simhash_keeps_repeated_rows_and_null_ids(spark):
    docs = spark.createDataFrame([(1, "a b c d e"), (1, "a b c d e"), (None, "a b c d e")], "doc_id long, text string")
    assert [r.component_id for r in near_duplicates(docs).collect()] == [1, 1, 1]
    assert near_duplicates(docs.limit(0)).count() == 0


@pytest.mark.parametrize("tile_rows", [7, 4096])
def test_vector_links_match_all_pairs(spark, tile_rows):
    rng = np.random.default_rng(3)
    rows = []
    for _ in range(12):
        centre = rng.normal(size=16)
        rows += [(centre + rng.normal(size=16) * s).astype(np.float32).tolist() for s in (0, 0.1, 0.2, 0.3, 0.35)]
    rows += [rows[0], rows[0], [x * 1000 for x in rows[5]], None, [], [0.0] * 16, [None] * 16, [float("nan")] * 16,
             [float("inf")] + [1.0] * 15, [1.0, 2.0], [2.0, 4.0]]
    table = spark.createDataFrame([(i, r, i) for i, r in enumerate(rows)], "vec_id long, embedding array<float>, links long")
    got = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in near_duplicate_vectors(table, tile_rows=tile_rows).collect()}

    def cosine(a, b):
        a, b = np.array(a, np.float32).astype(float), np.array(b, np.float32).astype(float)
        return a @ b / np.linalg.norm(a) / np.linalg.norm(b)

    good = [i for i, r in enumerate(rows) if r and all(x is not None and np.isfinite(x) for x in r) and any(r)]
    linked = [(a, b) for a in good for b in good if a < b and len(rows[a]) == len(rows[b])
              and cosine(rows[a], rows[b]) >= 0.95]
    low = classes(range(len(rows)), linked)
    links = [sum(i in pair for pair in linked) for i in range(len(rows))]
    assert got == {i: (links[i], low[i], low[i] == i) for i in range(len(rows))}
    assert 20 < len(linked)


def test_links_of_rare_lengths_count_once_among_many_tiles(spark):
    rows = [(100 * n + i, [1.0 + i / 100] + [1.0] * n) for n in range(1, 13) for i in range(2)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    assert [r.n_links for r in near_duplicate_vectors(table, tile_rows=6).collect()] == [1] * len(rows)


def test_no_vectors(spark):
    assert near_duplicate_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0
