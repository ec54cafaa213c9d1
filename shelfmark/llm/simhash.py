"""Near-duplicate documents by SimHash fingerprints and covering hash tables.

A document's 64-bit fingerprint has a bit set where more than half of its word
shingles' hashes have it set, so texts that share most shingles differ in few
bits. All pairs of fingerprints within ``max_bits`` differing bits are found
with masks that cover every such difference:

    every bit position gets a non-zero code of max_bits + 1 binary digits, and
    there is one mask per non-zero code v, holding the positions whose code has
    an odd number of ones in common with v.

At most ``max_bits`` codes of differing positions never span all of the code
space, so some v is orthogonal to all of them: under that mask the two
fingerprints are equal. With 4 bits that makes 31 tables whose keys hold about
half of the fingerprint, and no pair within the radius is missed.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfmark.llm.graph import components
from shelfmark.llm.storage import materialize

HASH_SEED = 42
BITS = 64


def fingerprint(text: str | None, shingle_words: int) -> int:
    """The SimHash of a text; zero if it has no words.

    Only A-Z are lower-cased and only ASCII white space separates words. A text
    of fewer words than a shingle has one shingle, all its words.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    runs = zip(*(words[i:] for i in range(min(shingle_words, len(words)))))
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, map(b" ".join, runs), repeat(HASH_SEED)), np.uint64)
    bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    # Sums of up to 255 rows fit a byte, which keeps the first pass over the bits narrow.
    ones = np.add.reduceat(bits, np.arange(0, len(bits), 255), axis=0, dtype=np.uint8).sum(0, dtype=np.int64)
    return int(np.packbits(ones * 2 > len(hashes), bitorder="little").view(np.uint64)[0])


def covering_masks(max_bits: int) -> list[int]:
    """Masks under one of which any two values within ``max_bits`` differing bits are equal."""
    codes = [i % (2 ** (max_bits + 1) - 1) + 1 for i in range(BITS)]
    return [sum(1 << i for i, code in enumerate(codes) if (code & v).bit_count() % 2)
            for v in range(1, 2 ** (max_bits + 1))]


def _signed(value: int) -> int:
    return value - (1 << BITS) if value >> (BITS - 1) else value


def fingerprints(docs: DataFrame, id_col: str, text_col: str, shingle_words: int) -> DataFrame:
    """(id, fp): the fingerprint of every row as a signed 64-bit number."""
    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fps = [_signed(fingerprint(t.as_py(), shingle_words)) for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(fps, pa.int64())], ["id", "fp"])

    return docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text")) \
               .mapInArrow(hashed, "id long, fp long")


def linked_fingerprints(distinct: DataFrame, max_bits: int) -> DataFrame:
    """Pairs (a, b), a < b, of the ``id``s of distinct ``fp`` values within ``max_bits`` differing bits.

    A pair can meet in several tables; it is taken only from the first one. One
    crowded bucket is a skewed key of a sort-merge join, which adaptive
    execution splits and which spills instead of holding the bucket in memory.
    That join is asked for by name: Spark judges a side by the size of ``distinct``,
    not of its copies in all tables, and would broadcast these through the driver.
    """
    masks = covering_masks(max_bits)
    tables = F.array(*[F.struct(F.lit(v).alias("table"), F.col("fp").bitwiseAND(F.lit(_signed(mask))).alias("key"))
                       for v, mask in enumerate(masks)])
    keyed = distinct.select("id", "fp", F.inline(tables))
    left, right = keyed.alias("l"), keyed.alias("r")
    differing = F.col("l.fp").bitwiseXOR(F.col("r.fp"))
    first = F.coalesce(*[F.when(differing.bitwiseAND(F.lit(_signed(mask))) == 0, v) for v, mask in enumerate(masks)])
    return (left.join(right.hint("merge"), (F.col("l.table") == F.col("r.table")) & (F.col("l.key") == F.col("r.key"))
                      & (F.col("l.id") < F.col("r.id")) & (F.bit_count(differing) <= max_bits)
                      & (first == F.col("l.table")))
            .select(F.col("l.id").alias("a"), F.col("r.id").alias("b")))


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    shingle_words: int = 4, max_bits: int = 4) -> DataFrame:
    """(doc_id, fingerprint, component_id) for every row of ``docs``.

    Rows whose fingerprints differ in at most ``max_bits`` bits are linked;
    ``component_id`` is the smallest id reachable by links, itself included.
    Documents with equal fingerprints enter the search once. NULL and wordless
    texts have fingerprint zero and link like any other. Repeated rows are kept
    and share a component. Rows with a NULL id get their own fingerprint's
    component but never name one. Other columns are ignored.
    """
    hashed = materialize(fingerprints(docs, id_col, text_col, shingle_words), "fingerprints")
    distinct = materialize(hashed.where("id IS NOT NULL").groupBy("fp").agg(F.min("id").alias("id")), "distinct")
    linked = components(linked_fingerprints(distinct, max_bits))
    classes = (distinct.join(linked, F.col("id") == F.col("node"), "left")
               .select("fp", F.coalesce("component", "id").alias("component_id")))
    return (hashed.join(classes, "fp", "left")
            .select(F.col("id").alias("doc_id"), F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"),
                    "component_id"))
