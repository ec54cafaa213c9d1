"""Exact token counts of every beginning of a text, for byte-level BPE vocabularies.

The last token of a beginning decides the rest: a beginning of i bytes ends in
the one token that may follow the last token of what is before it, where "may
follow" means that the two, joined and encoded again, come out as they are.
So one pass over the bytes gives the count of every beginning,

    count(i) = count(i - length of the last token) + 1,

in time linear in the text, however long a word is. Words recur, so a batch of
texts is split into words, each different word is counted once, and the texts add
up what their words have. The different words are counted together, their first
bytes at once, then their second bytes, and so on.

With the counts stored, "how many tokens are the first n characters" and "how
many characters fit a budget" are look-ups; see tokens_within and
characters_within.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import cache, lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StructField, StructType
from tokenizers import Tokenizer

# Byte-level BPE splits a text into words before it merges bytes: an English ending ('s, 't, 're, 've, 'm, 'll, 'd),
# or characters of one kind with the space before them, or white space.
SPACE, LETTER, NUMBER, OTHER = 1, 2, 3, 4
SHORT = (3, 2, 1)
# Longer words are rare, and are counted one by one. WORDS_AT_ONCE bounds the tables for the others.
LONG_WORD, WORDS_AT_ONCE, KEPT_PAIRS = 64, 50_000, 500_000


def byte_letters() -> dict[str, int]:
    """The byte that each letter of a byte-level vocabulary stands for: printable Latin-1 characters are
    themselves, and the other bytes, in order, are the letters from U+0100 on."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class PrefixCounter:
    """Counts the tokens of all beginnings of texts under the vocabulary in ``tokenizer_file``."""

    def __init__(self, tokenizer_file: str):
        self.library = Tokenizer.from_file(tokenizer_file)
        with open(tokenizer_file, encoding="utf-8") as file:
            stored = json.load(file)
        model, split, added = stored["model"], stored["pre_tokenizer"] or {}, stored["added_tokens"]
        plain = (model["type"] == "BPE" and split.get("type") == "ByteLevel" and split.get("use_regex", True)
                 and not split["add_prefix_space"] and not stored["normalizer"] and not model.get("ignore_merges")
                 and not any(a[k] for a in added for k in ("single_word", "lstrip", "rstrip"))
                 and byte_letters().keys() <= model["vocab"].keys())
        if not plain:
            raise ValueError(f"{tokenizer_file} does not hold a plain byte-level BPE vocabulary")
        letters = byte_letters()
        as_bytes = lambda token: bytes(letters[c] for c in token)
        special = sorted((a["content"] for a in added), key=len, reverse=True)
        self.special = regex.compile("|".join(map(regex.escape, special))) if special else None
        self.special_texts = special
        self.tokens = {as_bytes(t) for t in model["vocab"] if t not in special}
        self.lengths = self._lengths_by_ending()
        pairs = (m if isinstance(m, list) else m.split(" ") for m in model["merges"])
        self.ranks = {(as_bytes(a), as_bytes(b)): rank for rank, (a, b) in enumerate(pairs)}
        self.made = {a + b: (rank, a, b) for (a, b), rank in self.ranks.items()}
        self.may_follow = lru_cache(KEPT_PAIRS)(self._may_follow)
        self.kinds = np.zeros(0x110000, np.uint8)  # of characters; 0: not met yet
        self._number_tokens()
        self._link_endings()

    def _lengths_by_ending(self) -> dict[bytes, tuple[int, ...]]:
        """Lengths of the tokens with the same last four bytes, longest first, and then those without so many."""
        lengths: dict[bytes, set[int]] = {}
        for token in self.tokens:
            if len(token) > 3:
                lengths.setdefault(token[-4:], set()).add(len(token))
        return {ending: (*sorted(found, reverse=True), *SHORT) for ending, found in lengths.items()}

    def _number_tokens(self) -> None:
        """The merges as arrays over token numbers: the rank of what made a token (-1: a byte), and its two parts."""
        self.numbers = {token: i for i, token in enumerate(sorted(self.tokens))}
        self.made_by, self.left_part, self.right_part = np.full((3, len(self.numbers)), -1)
        for token, (rank, a, b) in self.made.items():
            i = self.numbers[token]
            self.made_by[i], self.left_part[i], self.right_part[i] = rank, self.numbers[a], self.numbers[b]
        keys = np.array([self.numbers[a] * len(self.numbers) + self.numbers[b] for a, b in self.ranks], np.int64)
        order = np.argsort(keys)
        self.merge_keys = np.append(keys[order], np.iinfo(np.int64).max)
        self.merge_ranks = np.append(np.array([*self.ranks.values()], np.int64)[order], 0)

    def _link_endings(self) -> None:
        """Tables that find the tokens in which some bytes end, longest first.

        ``after[state, byte]`` goes on by a byte, where a state is the longest beginning of a token in which the bytes
        so far end; ``longest[state]`` is the longest token at their end, and ``shorter[token]`` the next shorter one.
        """
        beginnings = [b"", *sorted({t[:i] for t in self.tokens for i in range(1, len(t) + 1)}, key=len)]
        states = {beginning: state for state, beginning in enumerate(beginnings)}
        longer: list[list[int]] = [[] for _ in beginnings]
        for state, beginning in enumerate(beginnings[1:], 1):
            longer[states[beginning[:-1]]].append(state)
        self.after = np.zeros((len(states), 256), np.int32)
        self.longest = np.zeros(len(states), np.int32)
        self.shorter = np.zeros(len(self.numbers), np.int32)
        self.sizes = np.array([len(t) for t in self.numbers], np.int32)
        endings = [0] * len(states)  # the state without the first bytes
        for state, beginning in enumerate(beginnings):  # shorter ones first
            ending = endings[state]
            self.after[state] = self.after[ending]
            self.longest[state] = self.longest[ending]
            if beginning in self.numbers:
                self.shorter[self.numbers[beginning]] = self.longest[ending]
                self.longest[state] = self.numbers[beginning]
            for child in longer[state]:
                byte = beginnings[child][-1]
                endings[child] = int(self.after[state, byte])
                self.after[state, byte] = child

    def _may_follow(self, left: bytes, right: bytes) -> bool:
        """Whether the bytes of two tokens, encoded together, come out as these tokens.

        Undoes the merges behind them, latest first (of equal ones, the right one is later). They do not come out
        if at some time the parts that meet at the border had an earlier merge of their own.
        """
        limit = len(self.ranks)
        while True:
            if self.ranks.get((left, right), limit) < limit:
                return False
            made_left, made_right = self.made.get(left), self.made.get(right)
            if made_left and (not made_right or made_left[0] > made_right[0]):
                limit, _, left = made_left
            elif made_right:
                limit, right = made_right[0] + 1, made_right[1]
            else:
                return True

    def _all_may_follow(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """``_may_follow`` for arrays of token numbers."""
        answers, at, limit = np.ones(len(left), bool), np.arange(len(left)), np.full(len(left), len(self.ranks))
        while len(at):
            keys = left * np.int64(len(self.numbers)) + right
            found = np.searchsorted(self.merge_keys, keys)
            merged = (self.merge_keys[found] == keys) & (self.merge_ranks[found] < limit)
            answers[at[merged]] = False
            made_left, made_right = self.made_by[left], self.made_by[right]
            more = ~merged & ((made_left >= 0) | (made_right >= 0))
            at, left, right, made_left, made_right = (x[more] for x in (at, left, right, made_left, made_right))
            undo_left = made_left > made_right
            limit = np.where(undo_left, made_left, made_right + 1)
            left, right = np.where(undo_left, self.right_part[left], left), np.where(undo_left, right, self.left_part[right])
        return answers

    def _beginnings(self, data: bytes) -> list[int]:
        """Token counts of the first 1, 2, ... bytes of one word."""
        tokens, may_follow, lengths = self.tokens, self.may_follow, self.lengths
        last, counts = [b""], [0]
        for end in range(1, len(data) + 1):
            for length in lengths.get(data[end - 4:end], SHORT) if end > 3 else SHORT:
                start = end - length
                if start < 0:
                    continue
                token = data[start:end]
                if token in tokens and (not start or may_follow(last[start], token)):
                    last.append(token)
                    counts.append(counts[start] + 1)
                    break
        return counts[1:]

    def _all_beginnings(self, data: np.ndarray, at: np.ndarray, sizes: np.ndarray, counts: np.ndarray) -> None:
        """``_beginnings`` for the words of ``sizes`` bytes, longest first, that stand in ``data`` from ``at`` on.

        Puts the counts at the same places in ``counts``.
        """
        last, totals = np.zeros((2, sizes[0] + 1, len(at)), np.int32)
        states = np.zeros(len(at), np.int32)
        for end in range(1, sizes[0] + 1):
            words = np.arange(np.searchsorted(-sizes, -end, "right"))
            places = at[words] + end - 1
            states = self.after[states[words], data[places]]
            tokens = self.longest[states]
            while len(words):
                starts = end - self.sizes[tokens]
                fits = starts == 0
                inner = np.flatnonzero(~fits)
                fits[inner] = self._all_may_follow(last[starts[inner], words[inner]], tokens[inner])
                done = words[fits]
                last[end, done] = tokens[fits]
                totals[end, done] = totals[starts[fits], done] + 1
                words, tokens = words[~fits], self.shorter[tokens[~fits]]
            counts[places] = totals[end, :len(places)]

    def _count_words(self, words: pa.LargeBinaryArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Token counts of the first 1, 2, ... characters of all words, one word after the other; where each word
        begins among them; and the count of each whole word."""
        offsets = np.frombuffer(words.buffers()[1], np.int64)[words.offset:words.offset + len(words) + 1]
        data = np.frombuffer(words.buffers()[2], np.uint8)[:offsets[-1]]
        sizes, counts = np.diff(offsets), np.zeros(len(data), np.int32)
        order = np.argsort(-sizes, kind="stable")
        n_long = int(np.count_nonzero(sizes > LONG_WORD))
        for word in order[:n_long]:
            counts[offsets[word]:offsets[word + 1]] = self._beginnings(words[word].as_py())
        for start in range(n_long, len(order), WORDS_AT_ONCE):
            some = order[start:start + WORDS_AT_ONCE]
            self._all_beginnings(data, offsets[some], sizes[some], counts)
        for ending in (b"'re", b"'ve", b"'ll"):  # without its last letter, the apostrophe is a word of its own
            if (found := pc.index(words, pa.scalar(ending, words.type)).as_py()) >= 0:
                counts[offsets[found] + 1] = 2
        begins = (data & 0xC0) != 0x80
        ends = np.append(begins[1:], True)  # keep the ends of whole characters
        return counts[ends], np.append(0, np.cumsum(begins))[offsets[:-1]], counts[offsets[1:] - 1]

    def _kind(self, char: str) -> int:
        """How the library classes a character: it makes one word of two characters of the same kind."""
        alike = (kind for kind, other in ((LETTER, "a"), (NUMBER, "1"), (OTHER, "!"))
                 if len(self.library.pre_tokenizer.pre_tokenize_str(other + char)) == 1)
        return next(alike, SPACE)

    def _split(self, chars: np.ndarray, text_starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where words start in texts that stand one after the other, and the runs of white space, as (start, last
        character), of which the last character goes with the next word. Three more characters follow the texts."""
        kinds = self.kinds[chars]
        if not kinds.all():
            for char in np.unique(chars[kinds == 0]):
                self.kinds[char] = self._kind(chr(char))
            kinds = self.kinds[chars]
        first = np.zeros(len(chars), bool)
        first[text_starts] = first[-3:] = True
        changes = first.copy()
        changes[1:] |= kinds[1:] != kinds[:-1]
        leading = (kinds == SPACE)
        leading[:-1] &= changes[1:] & ~first[1:]  # the last white space before something else
        starts = changes | leading
        starts[1:] &= ~(leading[:-1] & (chars[:-1] == ord(" ")))
        quotes = np.flatnonzero(chars[:-3] == ord("'"))
        quotes = quotes[starts[quotes] & ~first[quotes + 1]]
        one, two = chars[quotes + 1], np.where(first[quotes + 2], 0, chars[quotes + 2])
        short = np.isin(one, [*map(ord, "stmd")])
        long = np.logical_or.reduce([(one == ord(a)) & (two == ord(b)) for a, b in ("re", "ve", "ll")])
        starts[quotes[short | long] + 1] = False
        starts[quotes[short] + 2] = starts[quotes[long] + 3] = True
        lasts = np.flatnonzero(leading & ~changes)
        runs = np.flatnonzero(changes)
        return np.flatnonzero(starts[:-3]), np.stack([runs[np.searchsorted(runs, lasts) - 1], lasts])

    def _ordinary(self, texts: pa.LargeStringArray, rows: int) -> Iterator[pa.ListArray]:
        """Counts for ``rows`` texts at a time, in which no special tokens are looked for."""
        offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
        data, parts, words, runs = texts.buffers()[2], [], [], []
        for at in range(0, len(texts), rows):
            own = offsets[at:at + rows + 1]
            raw = data[own[0]:own[-1]].to_pybytes() if own[-1] > own[0] else b""
            begins = np.flatnonzero((np.frombuffer(raw + b"\0", np.uint8) & 0xC0) != 0x80)
            text_starts = np.searchsorted(begins, own - own[0])
            chars = np.frombuffer((raw.decode() + "\0\0\0").encode("utf-32-le"), np.uint32)
            starts, spaces = self._split(chars, text_starts)
            words.append(begins[starts] + own[0])
            runs += [raw[a:b] for a, b in zip(begins[spaces[0]], begins[spaces[1] + 1])]
            parts.append((text_starts.astype(np.int32), starts.astype(np.int32), spaces))
        ends = np.append(np.concatenate(words), offsets[-1])
        found = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(ends) - 1, [None, pa.py_buffer(ends), data])
        found = pa.concat_arrays([found, pa.array(runs, pa.large_binary())]) if runs else found
        found = found.dictionary_encode()
        codes = found.indices.to_numpy()
        within, places, totals = self._count_words(found.dictionary) if len(codes) else (np.zeros(0, np.int32),) * 3
        word, run = 0, len(ends) - 1
        for text_starts, starts, spaces in parts:
            own = codes[word:word + len(starts)]
            lengths = np.diff(starts, append=text_starts[-1])
            before = np.append(0, np.cumsum(totals[own]))
            base = before[np.searchsorted(starts, text_starts)]  # tokens before each text
            base = np.repeat(base[:-1], np.diff(np.searchsorted(starts, text_starts)))
            before = (before[:-1] - base).astype(np.int32)
            counts = within[np.repeat(places[own] - starts, lengths) + np.arange(text_starts[-1])]
            counts += np.repeat(before, lengths)
            if spaces.size:  # up to its end, such a run is still one word
                counts[spaces[1]] = (before[np.searchsorted(starts, spaces[0])]
                                     + totals[codes[run:run + spaces.shape[1]]])
            yield pa.ListArray.from_arrays(text_starts, counts)
            word, run = word + len(starts), run + spaces.shape[1]

    def _with_special(self, texts: list[str]) -> list[np.ndarray]:
        """Counts for texts that hold special tokens."""
        found = [[*self.special.finditer(text)] for text in texts]
        # Until it is complete, a special token is ordinary text.
        pieces = [text[at:end] for text, tokens in zip(texts, found)
                  for at, end in zip([0, *(t.end() for t in tokens)], [*(t.end() - 1 for t in tokens), len(text)])]
        counted = iter(next(self._ordinary(pa.array(pieces, pa.large_string()), len(pieces))))
        whole = []
        for tokens in found:
            parts, base, at = [], 0, 0
            for token in tokens:
                part = next(counted).values.to_numpy()
                before = token.start() - at
                total = int(part[before - 1]) + 1 if before else 1
                parts += [part + base, np.array([total + base], np.int32)]
                base, at = base + total, token.end()
            whole.append(np.concatenate([*parts, next(counted).values.to_numpy() + np.int32(base)]))
        return whole

    def count_all(self, texts: pa.Array, rows: int) -> Iterator[pa.ListArray]:
        """Token counts of the first 1, 2, ... characters of each text, for ``rows`` texts at a time."""
        texts = pc.fill_null(texts.cast(pa.large_string()), "")
        at = 0
        for counts in self._ordinary(texts, rows) if len(texts) else ():
            own = texts.slice(at, rows)
            special = np.zeros(len(own), bool)
            for token in self.special_texts:
                special |= pc.match_substring(own, token).to_numpy(zero_copy_only=False)
            if special.any():
                replaced = pa.array(self._with_special(own.filter(pa.array(special)).to_pylist()), counts.type)
                order = np.arange(len(own))
                order[special] = len(own) + np.arange(len(replaced))
                counts = pa.concat_arrays([counts, replaced]).take(pa.array(order))
            yield counts
            at += rows

    def counts(self, text: str) -> np.ndarray:
        """Token counts of the first 1, 2, ... characters of ``text``, each as if encoded alone."""
        return next(self.count_all(pa.array([text]), 1)).flatten().to_numpy()


@cache
def _counter(tokenizer_file: str) -> PrefixCounter:
    return PrefixCounter(tokenizer_file)


def count_tokens(docs: DataFrame, tokenizer_file: str, text_col: str = "text", out_col: str = "prefix_tokens",
                 rows: int = 100) -> DataFrame:
    """``docs`` with ``prefix_tokens``: the i-th entry is the number of tokens of the text's first i characters.

    The last entry is the count of the whole text. NULL and empty texts have an
    empty list. Strings of special tokens inside a text count as these tokens.
    Repeated rows are counted alike, an empty table stays empty, and all columns
    are kept; an existing ``prefix_tokens`` is replaced. ``tokenizer_file`` must
    be readable on all executors. A task holds the lists of ``rows`` texts at a
    time.
    """
    docs = docs.drop(out_col)

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _counter(tokenizer_file)
        for batch in batches:
            for i, counts in enumerate(counter.count_all(batch.column(text_col), rows)):
                yield batch.slice(i * rows, rows).append_column(out_col, counts)

    return docs.mapInArrow(counted, StructType([*docs.schema.fields, StructField(out_col, ArrayType(IntegerType()))]))


def total_tokens(prefix_tokens: Column) -> Column:
    """Tokens of the whole text."""
    return F.coalesce(F.get(prefix_tokens, F.size(prefix_tokens) - 1), F.lit(0))


def tokens_within(prefix_tokens: Column, chars: Column | int) -> Column:
    """Tokens of the first ``chars`` characters (of the whole text if it is shorter)."""
    last = F.least(F.lit(chars) if isinstance(chars, int) else chars, F.size(prefix_tokens))
    return F.coalesce(F.get(prefix_tokens, last - 1), F.lit(0))


def characters_within(prefix_tokens: Column, budget: int) -> Column:
    """The most characters from the text's start that take at most ``budget`` tokens."""
    fits = F.transform(prefix_tokens, lambda count, i: F.when(count <= budget, i + 1).otherwise(0))
    return F.coalesce(F.array_max(fits), F.lit(0))
