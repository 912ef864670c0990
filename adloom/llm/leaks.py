"""Find passages of documents that are close copies of benchmark items.

A document holds an item if some passage of it becomes the item by edits of at
most a fifth of the item's words.  Such passages are found as follows.

* Only windows that share enough word pairs with items of their length are looked
  at: an edit breaks at most two pairs (three where a word is doubled), so a near
  copy keeps the rest.  A word repeated over and over counts as one pair.
* The windows of an item's length in these stretches, and the item itself, go
  through the same random walks.  At each step a walk writes down the current word
  and a coin drawn for this word and step decides whether it moves on.  Walks
  over similar texts soon fall into step again after an edit, so a small edit
  distance becomes a small Hamming distance.
* Each repetition compares a few positions of a new walk.  There are as many
  repetitions as simulated edits need to reach the target recall.
* What agrees somewhere is checked by its exact edit distance.

Items of fewer than five words must stand in a document word for word.  In scripts
that are written without spaces, each character counts as a word.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StructField, StructType

from .common import blocks, whole_text

#: Edits allowed for each word of an item, and the fewest words of an item whose near copies are searched for.
EDITS, MIN_WORDS = 0.2, 5
#: Share of the near copies at the limit of EDITS that the repetitions must find.
RECALL = 0.99
#: Positions of a walk that one repetition compares.
SAMPLED = 3
#: Items that are searched for in one pass over the documents.
ITEMS_PER_PASS = 20_000
#: Characters that a task searches at a time.
BLOCK_CHARS = 4_000_000

#: A-Z become a-z; other ASCII characters but letters and digits separate words.
_WORDS = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()
#: Thai, Lao, Burmese, Khmer, Japanese and Chinese characters, and the marks between them.
_UNSPACED = re.compile("([\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3005-\u3007\u3040-\u30ff\u31f0-\u31ff\u3400-\u4dbf\u4e00-\u9fff\uf900-\ufaff\uff66-\uff9f\U00020000-\U0003ffff])")
_MARKS = re.compile("[\u3000-\u3004\u3008-\u303f\uff01-\uff0f\uff1a-\uff20\uff3b-\uff40\uff5b-\uff65]")
_PAIR_BITS = 22


def words_of(text: str | None) -> list[bytes]:
    text = text or ""
    if not text.isascii() and _UNSPACED.search(text):
        text = _UNSPACED.sub(r" \1 ", _MARKS.sub(" ", text))
    return text.encode("utf-8", "surrogatepass").translate(_WORDS).split()


def _mix(x: np.ndarray) -> np.ndarray:
    """Scatter 64-bit integers."""
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15)
    return (x ^ (x >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)


def run_keys(words: np.ndarray, length: int) -> np.ndarray:
    """A number for each run of so many words."""
    keys = np.zeros(max(0, len(words) - length + 1), np.uint64)
    for n in range(length):
        keys = _mix(keys + words[n : n + len(keys)].astype(np.uint64))
    return keys


def walk_keys(windows: np.ndarray, lengths: np.ndarray, repetition: int) -> np.ndarray:
    """A number for each window (row of word ids, zeros after its length) made of sampled positions of one random walk."""
    rng = np.random.default_rng(repetition)
    stops = (rng.random((SAMPLED, 1)) * 2 * lengths).astype(np.int64)
    rows, at = np.arange(len(windows)), np.zeros(len(windows), np.int64)
    seen = np.empty((int(stops.max(initial=0)) + 1, len(windows)), np.uint64)
    for step in range(len(seen)):
        seen[step] = windows[rows, np.minimum(at, windows.shape[1] - 1)]
        at += (_mix(seen[step] + np.uint64(rng.integers(1, 1 << 62))) >> np.uint64(63)).astype(np.int64)
    keys = lengths.astype(np.uint64)
    for stop in stops:
        keys = _mix(keys + seen[stop, rows])
    return keys


def repetitions(length: int, edits: int, recall: float = RECALL, trials: int = 500) -> int:
    """How many repetitions find ``recall`` of the windows with so many random edits."""
    rng = np.random.default_rng(length)
    items = rng.integers(1, 1 << 30, (trials, length)).astype(np.uint64)
    edited = items.copy()
    for row in edited:
        for _ in range(edits):
            at, kind = rng.integers(length), rng.integers(3)
            if kind == 0:
                row[at] = rng.integers(1, 1 << 30)
            elif kind == 1:
                row[at:-1] = row[at + 1 :].copy()
            else:
                row[at + 1 :] = row[at:-1].copy()
    missed, n, lengths = np.ones(trials, bool), 0, np.full(trials, length)
    while missed.mean() > 1 - recall:
        missed &= walk_keys(items, lengths, n) != walk_keys(edited, lengths, n)
        n += 1
    return n


def edit_distance(item: list[int], passage: list[int]) -> int:
    """Fewest edits that turn some part of ``passage`` into ``item``."""
    row = np.zeros(len(passage) + 1, np.int64)
    places, words = np.arange(len(passage) + 1), np.array(passage)
    for n, word in enumerate(item, 1):
        new = np.empty_like(row)
        new[0] = n
        new[1:] = np.minimum(row[:-1] + (words != word), row[1:] + 1)
        row = np.minimum.accumulate(new - places) + places
    return int(row.min())


@dataclass
class Index:
    """The items of one pass: their words, the word pairs they hold and their walks."""

    vocabulary: dict[bytes, int] = field(default_factory=dict)
    items: list[list[int]] = field(default_factory=list)
    #: For each pair a bit for each length of items, modulo 64, that has it.
    pairs: np.ndarray = field(default_factory=lambda: np.zeros(1 << _PAIR_BITS, np.uint64))
    #: For each repetition, the items by the key of their walk.
    tables: list[dict[int, list[int]]] = field(default_factory=list)
    #: For each length: the word pairs that a near copy shares with the items at least.
    enough: dict[int, int] = field(default_factory=dict)
    #: For each length below MIN_WORDS, the items by the key of their words.
    short: dict[int, dict[int, list[int]]] = field(default_factory=dict)
    #: Whether short items count only in documents that have no other words.
    alone: bool = False

    @classmethod
    def of(cls, texts: list[str | None], alone: bool = False) -> Index:
        self = cls(alone=alone)
        by_length: dict[int, list[int]] = {}
        for number, text in enumerate(texts):
            item = [self.vocabulary.setdefault(w, len(self.vocabulary) + 1) for w in words_of(text)]
            self.items.append(item)
            if len(item) >= MIN_WORDS:
                by_length.setdefault(len(item), []).append(number)
                self.pairs[self._pair_slots(np.array(item))] |= self._bit(len(item))
            elif item:
                key = int(run_keys(np.array(item), len(item))[0])
                self.short.setdefault(len(item), {}).setdefault(key, []).append(number)
        for length, numbers in by_length.items():
            broken = int(EDITS * length)
            for words in (np.array(self.items[n]) for n in numbers):
                least = int((self._shared(words) > 0).sum()) - broken * (3 if (words[1:] == words[:-1]).any() else 2)
                self.enough[length] = max(1, min(least, self.enough.get(length, least)))
        if by_length:
            numbers = [n for found in by_length.values() for n in found]
            lengths = np.array([len(self.items[n]) for n in numbers])
            flat = np.array([w for n in numbers for w in self.items[n]] + [0] * max(by_length))
            windows = self._windows(flat, np.cumsum(lengths) - lengths, lengths)
            for repetition in range(repetitions(max(by_length), int(EDITS * max(by_length)))):
                table: dict[int, list[int]] = {}
                for number, key in zip(numbers, walk_keys(windows, lengths, repetition).tolist()):
                    table.setdefault(key, []).append(number)
                self.tables.append(table)
        return self

    @staticmethod
    def _pair_slots(words: np.ndarray) -> np.ndarray:
        both = words[:-1].astype(np.uint64) << np.uint64(32) | words[1:].astype(np.uint64)
        return (_mix(both) >> np.uint64(64 - _PAIR_BITS)).astype(np.int64)

    @staticmethod
    def _bit(length: int) -> np.uint64:
        return np.uint64(1 << length % 64)

    def _windows(self, words: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """The words from each start, zeros after each length."""
        step = np.arange(max(self.enough))
        return np.where(step < lengths[:, None], words[starts[:, None] + step], 0).astype(np.uint64)

    def _shared(self, words: np.ndarray) -> np.ndarray:
        """The bits of each word and the next, none if they are a pair of no item; zeros are no words."""
        doubled = words[1:] == words[:-1]
        again = np.concatenate([[False], doubled[1:] & doubled[:-1]])
        return np.where((words[:-1] > 0) & (words[1:] > 0) & ~again, self.pairs[self._pair_slots(words)], np.uint64(0))

    def _worth_a_look(self, words: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """The documents in which some stretch as long as the shortest item has enough pairs.

        Cut into such stretches, a near copy has at least its mean in one of them.
        """
        short = min(self.enough) - 1
        least = min(-(-e // -(-(length - 1) // short)) for length, e in self.enough.items())
        hits = np.concatenate([[0], np.cumsum(self._shared(words) > 0)])
        return np.unique(np.searchsorted(ends, np.nonzero(hits[short:] - hits[:-short] >= least)[0], "right"))

    def _in_a_row(self, docs: list[list[bytes]]) -> tuple[np.ndarray, np.ndarray]:
        """The word ids of all documents, kept apart by zeros, which are in no item; and where each ends."""
        find = self.vocabulary.get
        flat: list[int] = []
        ends = []
        for d in docs:
            flat += [find(w, 0) for w in d]
            flat.append(0)
            ends.append(len(flat))
        return np.array(flat + [0] * max(self.enough, default=0)), np.array(ends)

    def _short_items(self, words: np.ndarray, ends: np.ndarray) -> Iterator[tuple[int, int, int, int]]:
        """Where each short item first stands in each document, as ``search`` yields it."""
        starts = np.concatenate([[0], ends[:-1]])
        for length, table in self.short.items():
            keys = run_keys(words, length)
            at = np.nonzero(np.isin(keys, np.fromiter(table, np.uint64, len(table))))[0]
            docs = np.searchsorted(ends, at, "right")
            if self.alone:
                whole = ends[docs] - 1 - starts[docs] == length
                at, docs = at[whole], docs[whole]
            _, first = np.unique(np.column_stack([docs.astype(np.uint64), keys[at]]), axis=0, return_index=True)
            for doc, place in zip(docs[first].tolist(), at[first].tolist()):
                for item in table[int(keys[place])]:
                    yield doc, item, place - int(starts[doc]), 0

    def search(self, docs: list[list[bytes]]) -> Iterator[tuple[int, int, int, int]]:
        """Yield (document, item, first word of a window, edits) for the best window of each item in each document."""
        if not docs or not (self.tables or self.short):
            return
        words, ends = self._in_a_row(docs)
        yield from self._short_items(words, ends)
        if not self.tables:
            return
        chosen = self._worth_a_look(words, ends)
        if not len(chosen):
            return
        words, ends = self._in_a_row([docs[n] for n in chosen])
        shared = self._shared(words)
        found, sizes = [], []
        for length, enough in self.enough.items():
            hits = np.concatenate([[0], np.cumsum((shared & self._bit(length)) > 0)])
            found.append(np.nonzero(hits[length - 1 :] - hits[: len(hits) - length + 1] >= enough)[0])
            sizes.append(np.full(len(found[-1]), length))
        starts, lengths = np.concatenate(found), np.concatenate(sizes)
        tried: set[tuple[int, int]] = set()
        for part in np.array_split(np.arange(len(starts)), 1 + len(starts) * max(self.enough) // 1_000_000):
            windows = self._windows(words, starts[part], lengths[part])
            for repetition, table in enumerate(self.tables):
                keys = walk_keys(windows, lengths[part], repetition)
                for n in np.nonzero(np.isin(keys, np.fromiter(table, np.uint64, len(table))))[0]:
                    tried |= {(item, int(starts[part[n]])) for item in table[int(keys[n])]}
        best: dict[tuple[int, int], tuple[int, int]] = {}
        checked = (-1, -1, -1)  # item, document and last window that the passage before this one covers
        for item, start in sorted(tried):
            doc, length = int(np.searchsorted(ends, start, "right")), len(self.items[item])
            if (item, doc) == checked[:2] and start <= checked[2]:
                continue
            allowed = int(EDITS * length)
            checked = (item, doc, start + allowed)
            first = int(ends[doc - 1]) if doc else 0
            passage = words[max(first, start - allowed) : min(int(ends[doc]) - 1, start + length + 2 * allowed)]
            edits = edit_distance(self.items[item], passage.tolist())
            if edits <= allowed:
                best[doc, item] = min(best.get((doc, item), (edits, start - first)), (edits, start - first))
        for (doc, item), (edits, start) in best.items():
            yield int(chosen[doc]), item, start, edits


def _finder(texts: list[str | None], docs: DataFrame, alone: bool = False) -> Callable[[Column], Column]:
    """A column function from a text to its leaks: array of (item, start, edits)."""
    index = docs.sparkSession.sparkContext.broadcast(Index.of(texts, alone))
    leak = StructType([StructField(n, IntegerType()) for n in ("item", "start", "edits")])

    @F.pandas_udf(ArrayType(leak))
    def find(batch: pd.Series) -> pd.Series:
        found: list[list[dict]] = []
        for texts in blocks(batch, BLOCK_CHARS):
            at = len(found)
            found += [[] for _ in texts]
            for doc, item, start, edits in index.value.search([words_of(t) for t in texts]):
                found[at + doc].append({"item": item, "start": start, "edits": edits})
        return pd.Series(found, dtype=object)

    return find


def _passes(benchmark: DataFrame, per_pass: int) -> Iterator[list]:
    """The items (item_id, text), in lists of about ``per_pass``."""
    rows = benchmark.select("item_id", "text").distinct()
    parts = max(1, -(-rows.count() // per_pass))
    for part in range(parts):
        yield sorted(rows.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)) == part).collect(), key=str)


def leaked_items(docs: DataFrame, benchmark: DataFrame, per_pass: int = ITEMS_PER_PASS) -> DataFrame:
    """List the benchmark items that documents hold.

    Reads doc_id and text of ``docs``, item_id and text of ``benchmark``, and
    returns doc_id, item_id, start_word (where the closest window begins) and
    edits.  Documents without leaks don't appear.  Null and empty texts hold
    nothing; items of fewer than five words are found word for word.
    """
    found = None
    for items in _passes(benchmark, per_pass):
        ids = docs.sparkSession.createDataFrame([(n, r.item_id) for n, r in enumerate(items)], f"item int, item_id {dict(benchmark.dtypes)['item_id']}")
        leaks = docs.select("doc_id", F.explode(_finder([r.text for r in items], docs)(whole_text())).alias("leak"))
        # as many rows as one pass has items
        named = leaks.select("doc_id", "leak.*").join(F.broadcast(ids), "item")
        named = named.select("doc_id", "item_id", F.col("start").alias("start_word"), "edits")
        found = named if found is None else found.union(named)
    return found


def drop_leaks(docs: DataFrame, benchmark: DataFrame, per_pass: int = ITEMS_PER_PASS) -> DataFrame:
    """Keep the documents, with all columns, that hold no benchmark item.

    An item of fewer than five words, such as "yes", stands in too many texts by
    chance: it drops only documents that say nothing else.
    """
    for items in _passes(benchmark, per_pass):
        docs = docs.where(F.size(_finder([r.text for r in items], docs, alone=True)(whole_text())) == 0)
    return docs
