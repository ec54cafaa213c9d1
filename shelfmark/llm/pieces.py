"""SentencePiece encoding and decoding that also splits single giant documents.

A byte-pair vocabulary encodes a text in exactly one way in which every two
neighbouring pieces would also be the encoding of their joined text. Encoding is
therefore a best-path search in which a step from piece to piece weighs 0 if
the pair can stand and minus infinity if not, and such a search can be split:

1. A document is cut into chunks. For each chunk alone, the transfer matrix
   says which states at its end (the last piece that ends there, and how far
   before the border it ends) each possible state at its beginning leads to.
2. The matrices of a document, a few dozen entries each, are multiplied in
   order, which leaves one state at every border.
3. Each chunk is traced back between its two known states, on its own.

A document of one chunk has one state at its beginning and needs no matrix; the
SentencePiece library finds its path. Results equal the library's for any chunk
size.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache, lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, IntegerType, StringType, StructField, StructType

from shelfmark.llm.storage import materialize

SPACE = "▁"
START = (0, "")
State = tuple[int, str]  # (characters between a piece's end and the border, the piece)


class Vocabulary:
    """A byte-pair SentencePiece model file."""

    def __init__(self, model_file: str):
        self.library = lib = sentencepiece.SentencePieceProcessor(model_file=model_file)
        size = lib.get_piece_size()
        if not all(lib.get_score(i).is_integer() for i in range(size)):
            raise ValueError("the vocabulary is not a byte-pair one")
        self.ids = {lib.id_to_piece(i): i for i in range(size) if not (
            lib.is_control(i) or lib.is_unknown(i) or lib.is_byte(i) or lib.is_unused(i))}
        self.longest = max(map(len, self.ids))
        self.barrier = next(c for c in "\n\x01\x02\x03" if not any(c in p for p in self.ids))
        self.barrier_ids = len(lib.encode(self.barrier))
        self.can_stand = lru_cache(1 << 20)(self._can_stand)

    def inner(self, piece: str) -> list[int]:
        """Ids of a normalised string that is not at the start of a text."""
        return self.library.encode(self.barrier + piece.replace(SPACE, " "))[self.barrier_ids:]

    def _can_stand(self, left: str, right: str) -> bool:
        if left not in self.ids or right not in self.ids:
            return True  # a character outside the vocabulary never merges
        return self.inner(left + right) == [self.ids[left], self.ids[right]]

    def reachable(self, text: str, border: int, entries: dict[State, int]) -> list[dict[str, int]]:
        """For each position of ``text``: the pieces that can end there and, as bits, the entries leading to them."""
        live: list[dict[str, int]] = [{} for _ in range(len(text) + 1)]
        for (gap, piece), bit in entries.items():
            live[border - gap][piece] = bit
        for end in range(border + 1, len(text) + 1):
            for start in range(max(0, end - self.longest), end):
                piece = text[start:end]
                if live[start] and (piece in self.ids or end - start == 1):
                    bits = 0
                    for before, reached in live[start].items():
                        if not before or self.can_stand(before, piece):
                            bits |= reached
                    if bits:
                        live[end][piece] = bits
        return live

    def transfer(self, text: str, border: int) -> list[tuple[State, State]]:
        """(state at the beginning, state at the end) of every path through ``text[border:]``."""
        states = [START] if not border else [
            (border - end, text[start:end]) for end in range(max(1, border - self.longest + 1), border + 1)
            for start in range(max(0, end - self.longest), end)
            if text[start:end] in self.ids or end - start == 1]
        live = self.reachable(text, border, {state: 1 << i for i, state in enumerate(states)})
        return [(states[i], (len(text) - end, piece)) for end in range(max(border, len(text) - self.longest) + 1,
                                                                     len(text) + 1)
                for piece, bits in live[end].items() for i in range(len(states)) if bits >> i & 1]

    def trace(self, text: str, border: int, entry: State, leave: State) -> list[int]:
        """Ids of the pieces after ``entry`` up to and including ``leave``."""
        live = self.reachable(text, border, {entry: 1})
        end, piece, path = len(text) - leave[0], leave[1], []
        while end > border:
            path.append(piece)
            end -= len(piece)
            piece = next(p for p in live[end] if not p or self.can_stand(p, path[-1]))
        return [i for p in reversed(path) for i in ([self.ids[p]] if p in self.ids else self.inner(p))]


def states_at_borders(transfers: list[list[tuple[State, State]]]) -> list[tuple[State, State]]:
    """The (entry, exit) of each chunk on the one path from a document's start to its end."""
    reached, steps = {START}, []
    for transfer in transfers:
        steps.append([(a, b) for a, b in transfer if a in reached])
        reached = {b for _, b in steps[-1]}
    state = next(b for b in reached if b[0] == 0)
    chosen = []
    for step in reversed(steps):
        entry = next(a for a, b in step if b == state)
        chosen.append((entry, state))
        state = entry
    return chosen[::-1]


@cache
def _vocabulary(model_file: str) -> Vocabulary:
    return Vocabulary(model_file)


def _slices(batches: Iterator[pa.RecordBatch], rows: int = 100) -> Iterator[pa.RecordBatch]:
    """Short batches, so that a task holds the Python objects of few texts at a time."""
    for batch in batches:
        for at in range(0, batch.num_rows, rows):
            yield batch.slice(at, rows)


def _with(schema: StructType, name: str, kind: DataType) -> StructType:
    return StructType([*schema.fields, StructField(name, kind)])


STATE = "struct<gap:int,piece:string>"


def _scan_giants(giants: DataFrame, model_file: str, chunk_chars: int) -> DataFrame:
    """(row, token_ids) of documents (row, text) longer than a chunk."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = _vocabulary(model_file)
        before = 2 * vocabulary.longest
        for batch in batches:
            for row, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                text = vocabulary.library.normalize(text.as_py())
                for chunk, at in enumerate(range(0, len(text), chunk_chars)):
                    border = min(at, before)
                    yield pa.RecordBatch.from_pylist([{"row": row, "chunk": chunk, "border": border,
                                                       "text": text[at - border:at + chunk_chars]}])

    def transfers(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            found = [_vocabulary(model_file).transfer(t, b) for t, b in zip(frame["text"], frame["border"])]
            yield pd.DataFrame({"row": frame["row"], "chunk": frame["chunk"], "paths": [
                [{"entry": {"gap": a[0], "piece": a[1]}, "leave": {"gap": b[0], "piece": b[1]}} for a, b in paths]
                for paths in found]})

    def combine(frame: pd.DataFrame) -> pd.DataFrame:
        frame = frame.sort_values("chunk")
        state = lambda s: (int(s["gap"]), s["piece"])
        chosen = states_at_borders([[(state(p["entry"]), state(p["leave"])) for p in paths] for paths in frame["paths"]])
        as_row = lambda s: {"gap": s[0], "piece": s[1]}
        return pd.DataFrame({"row": frame["row"], "chunk": frame["chunk"], "entry": [as_row(a) for a, _ in chosen],
                             "leave": [as_row(b) for _, b in chosen]})

    def trace(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            yield pd.DataFrame({"row": frame["row"], "chunk": frame["chunk"], "ids": [
                _vocabulary(model_file).trace(t, b, (int(a["gap"]), a["piece"]), (int(z["gap"]), z["piece"]))
                for t, b, a, z in zip(frame["text"], frame["border"], frame["entry"], frame["leave"])]})

    chunks = materialize(giants.mapInArrow(cut, "row long, chunk long, border long, text string")
                         .repartition("row", "chunk"), "chunks")
    borders = (chunks.mapInPandas(transfers, f"row long, chunk long, paths array<struct<entry:{STATE},leave:{STATE}>>")
               .groupBy("row").applyInPandas(combine, f"row long, chunk long, entry {STATE}, leave {STATE}"))
    traced = chunks.join(borders, ["row", "chunk"]).mapInPandas(trace, "row long, chunk long, ids array<int>")
    return (traced.groupBy("row").agg(F.array_sort(F.collect_list(F.struct("chunk", "ids"))).alias("parts"))
            .select("row", F.flatten("parts.ids").alias("token_ids")))


def encode(docs: DataFrame, model_file: str, text_col: str = "text", chunk_chars: int = 100_000) -> DataFrame:
    """``docs`` with the column ``token_ids``, the ids of each text's pieces.

    NULL texts have NULL ids and empty ones none. Repeated rows are encoded
    alike, an empty table stays empty, and all columns are kept; an existing
    ``token_ids`` is replaced. ``model_file`` must be readable on all executors.
    """
    docs = docs.drop("token_ids")
    giant = F.coalesce(F.length(text_col) > chunk_chars, F.lit(False))

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        library = _vocabulary(model_file).library
        for batch in _slices(batches):
            ids = [None if t is None else np.array(library.encode(t), np.int32) for t in batch.column(text_col).to_pylist()]
            yield batch.append_column("token_ids", pa.array(ids, pa.list_(pa.int32())))

    short = docs.where(~giant).mapInArrow(encoded, _with(docs.schema, "token_ids", ArrayType(IntegerType())))
    giants = materialize(docs.where(giant).select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"),
                                                  F.monotonically_increasing_id().alias("row")), "giants")
    scanned = _scan_giants(giants.select("row", F.col(f"doc.`{text_col}`").alias("text")), model_file, chunk_chars)
    return short.unionByName(giants.join(scanned, "row").select("doc.*", "token_ids"))


def decode(encoded: DataFrame, model_file: str, out_col: str = "decoded") -> DataFrame:
    """``encoded`` with the text that its ``token_ids`` stand for; NULL for NULL ids."""
    def decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        library = _vocabulary(model_file).library
        for batch in _slices(batches):
            texts = [library.decode(ids.values.to_numpy().tolist()) if ids.is_valid else None
                     for ids in batch.column("token_ids")]
            yield batch.append_column(out_col, pa.array(texts, pa.string()))

    encoded = encoded.drop(out_col)
    return encoded.mapInArrow(decoded, _with(encoded.schema, out_col, StringType()))
