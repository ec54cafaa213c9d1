"""Find benchmark passages in documents by winnowed word fingerprints.

A text's fingerprints are the smallest hash of every run of consecutive k-word
hashes (winnowing). With runs of span - k + 1 hashes, any ``span`` words that a
document shares with a benchmark item give both sides the same fingerprint, so
comparing the few chosen hashes finds every shared span. Each match is then
extended: the spans around it are compared word for word with the benchmark's.

All work on documents is built-in array functions in one scan, and only the
matching spans leave it. A scan looks for at most ``windows_per_scan`` benchmark
windows, which bounds the hash set and the broadcast table a task holds; a
larger benchmark takes several scans, which read numbered rows written before.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfmark.llm.storage import materialize

# Words are ASCII letters and digits and everything outside ASCII; this is what lies between
# them once A-Z are lower-cased.
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
GRAM_WORDS = 4
POSITION_BITS = 31
POSITION = (1 << POSITION_BITS) - 1


def word_list(text: Column) -> Column:
    """The words of a text with A-Z lower-cased; empty for NULL."""
    lowered = F.translate(F.coalesce(text.cast("string"), F.lit("")), string.ascii_uppercase,
                          string.ascii_lowercase)
    return F.array_remove(F.split(lowered, BETWEEN_WORDS), "")


def _shifted(name: str, by: int) -> Column:
    """An array column without its first ``by`` elements."""
    return F.slice(name, by + 1, F.greatest(F.size(name) - by, F.lit(0)))


def winnowed(df: DataFrame, span: int) -> DataFrame:
    """Adds ``marks``, the fingerprints of the word hashes in ``hashes``.

    A mark has the hash in its high bits and the first word's position in the
    low ones. Every ``span`` consecutive words have at least one fingerprint
    among them, which depends on these words alone; shorter lists have none.
    One mark is listed once for every run that it is the lowest of.
    """
    gram = min(GRAM_WORDS, span)
    df = df.withColumn("marks", F.col("hashes"))
    for j in range(1, gram):
        df = df.withColumn("marks", F.zip_with("marks", _shifted("hashes", j),
                                               lambda g, h: g.bitwiseXOR(F.shiftleft(h, j))))
    df = df.withColumn("marks", F.transform("marks", lambda g, i: g.bitwiseAND(F.lit(~POSITION)).bitwiseOR(i.cast("long"))))
    width, run = 1, span - gram + 1
    while width < run:  # minima of runs of ``width`` give those of up to twice that
        step = min(width, run - width)
        df = df.withColumn("marks", F.zip_with("marks", _shifted("marks", step),
                                               lambda a, b: F.least(a, b)))
        width += step
    return df.withColumn("marks", F.slice("marks", 1, F.greatest(F.size("hashes") - (span - 1), F.lit(0))))


def benchmark_windows(benchmark: DataFrame, id_col: str, text_col: str, span: int) -> DataFrame:
    """(words, span, hashes, items): every distinct window of the benchmark and the items that hold it.

    A window is ``span`` consecutive words, or all words of a shorter item.
    """
    words = benchmark.select(F.col(id_col).cast("string").alias("item"), word_list(F.col(text_col)).alias("w"))
    sized = words.where(F.size("w") > 0).withColumn("span", F.least(F.size("w"), F.lit(span)))
    starts = F.sequence(F.lit(1), F.size("w") - F.col("span") + 1)
    return (sized.select("item", "span", F.explode(F.transform(starts, lambda s: F.slice("w", s, F.col("span"))))
                         .alias("w"))
            .groupBy("span", "w").agg(F.sort_array(F.collect_set("item")).alias("items"))
            .select(F.array_join("w", " ").alias("words"), "span", "items",
                    F.transform("w", lambda x: F.xxhash64(x)).alias("hashes")))


def _candidate_spans(rows: DataFrame, windows: DataFrame, span: int) -> DataFrame:
    """Adds to ``spans`` the word spans around fingerprints that the windows of this length also have."""
    keys = (winnowed(windows.where(F.col("span") == span), span)
            .select(F.explode("marks").alias("m")).select(F.shiftright("m", POSITION_BITS).alias("k")).distinct())
    known = ", ".join(str(r.k) for r in keys.collect())
    if not known:
        return rows
    hits = F.expr(f"filter(marks, m -> shiftright(m, {POSITION_BITS}) IN ({known}))")

    def around(mark: Column) -> Column:
        at = mark.bitwiseAND(F.lit(POSITION)).cast("int")
        return F.sequence(F.greatest(at - (span - min(GRAM_WORDS, span)), F.lit(0)),
                          F.least(at, F.size("w") - span))

    found = F.transform(F.array_distinct(F.flatten(F.transform(F.array_distinct("hits"), around))), lambda s: F.struct(
        s.alias("start"), F.lit(span).alias("span"),
        F.array_join(F.slice("w", s + 1, span), " ").alias("words")))
    return (winnowed(rows, span).withColumn("hits", hits)
            .withColumn("spans", F.when(F.size("hits") > 0, F.concat("spans", found)).otherwise(F.col("spans")))
            .drop("marks", "hits"))


def find_benchmark(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   item_col: str = "item_id", item_text_col: str = "text", span: int = 13,
                   windows_per_scan: int = 20_000) -> DataFrame:
    """(doc_id, n_words, hit_positions, items) for every row of ``docs``.

    ``hit_positions`` are the positions (from 0) of the words inside any
    occurrence of a benchmark window, ``items`` the ids, as sorted strings, of
    the items whose windows occur. NULL, empty and wordless texts have no words
    and no hits; benchmark rows without words are ignored, and rows with a NULL
    item id mark words without naming an item. Repeated rows each get their own
    result. An empty benchmark hits nothing. Other columns are ignored.
    """
    windows = materialize(benchmark_windows(benchmark, item_col, item_text_col, span), "windows")
    scans = max(1, -(-windows.count() // windows_per_scan))
    lengths = sorted(r.span for r in windows.select("span").distinct().collect())  # at most ``span`` values
    numbered = docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("doc_id"),
                           F.col(text_col).alias("text"))
    if scans > 1:  # numbers made anew in each scan could go to other rows
        numbered = materialize(numbered, "numbered")
    rows = (numbered.select("row", "doc_id", word_list(F.col("text")).alias("w"))
            .withColumn("hashes", F.transform("w", lambda x: F.xxhash64(x)))
            .withColumn("spans", F.array().cast("array<struct<start:int,span:int,words:string>>")))
    matches = None
    for scan in range(scans):
        part = windows.where(F.pmod(F.xxhash64("words"), F.lit(scans)) == scan)
        scanned = rows
        for length in lengths:
            scanned = _candidate_spans(scanned, part, length)
        scanned = materialize(scanned.select("row", "doc_id", F.size("w").alias("n_words"), "spans"), "spans")
        exact = (scanned.select("row", F.inline("spans"))
                 .join(F.broadcast(part.select("words", "items")), "words")  # at most windows_per_scan rows
                 .select("row", "start", "span", "items"))
        matches = exact if matches is None else matches.unionAll(exact)
    per_row = matches.groupBy("row").agg(
        F.array_distinct(F.flatten(F.collect_list(
            F.sequence(F.col("start"), F.col("start") + F.col("span") - 1)))).alias("hit_positions"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items"))
    return (scanned.select("row", "doc_id", "n_words").join(per_row, "row", "left")
            .select("doc_id", "n_words", F.coalesce("hit_positions", F.array().cast("array<int>")).alias("hit_positions"),
                    F.coalesce("items", F.array().cast("array<string>")).alias("items")))


def is_contaminated(n_hit: Column, n_words: Column) -> Column:
    """True where benchmark passages make up at least a twentieth of the words."""
    return (n_hit > 0) & (20 * n_hit >= n_words)
