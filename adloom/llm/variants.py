"""Group the spellings of a word: which rare words are one letter away from a frequent one.

Two words are near if one letter inserted, deleted or replaced turns one into the
other.  That letter lies in one half of the word, so the other half is the same in
both.  Words are therefore dealt out by their halves, the right one as it stands and
the left one in reversed words, and each hand of words gets an index of suffix
ranks over all its words, with marks between them.  In it a search reads the half that
must match letter by letter, then goes on across the other half and may differ once.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .common import lower_ascii, saved, whole_text

#: The least length and number of occurrences of a word.
MIN_LETTERS, MIN_COUNT = 6, 5
#: How many times as frequent a spelling must be for a near one to count as its variant.
RATIO = 5
#: Words of one hand, about.
HAND = 50_000


def _ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The numbers from each start on, so many each, one after the other."""
    return np.repeat(starts - np.concatenate([[0], np.cumsum(sizes)[:-1]]), sizes) + np.arange(sizes.sum())


class SuffixRanks:
    """An index over distinct words for reading them from their ends.

    All words stand in a row with marks around them.  What a search has read so far is
    the start of some suffixes of this row, and these have ranks next to each other.
    """

    def __init__(self, words: list[str]):
        self.words = sorted(words)
        row = np.frombuffer(("\0" + "\0".join(self.words) + "\0").encode("utf-32-le", "surrogatepass"), "<u4")
        self._letters, text = np.unique(row, return_inverse=True)
        size = len(text)
        # sort the suffixes by their first letter, then by their first two, four, eight ...
        order, rank, read = np.argsort(text, kind="stable"), text, 1
        while rank[order[-1]] < size - 1:
            after = np.zeros(size, np.int64)
            after[:-read] = rank[read:] + 1
            key = rank * (size + 1) + after
            order = np.argsort(key, kind="stable")
            rank = np.empty(size, np.int64)
            rank[order] = np.cumsum(np.diff(key[order], prepend=key[order[0]]) > 0)
            read *= 2
        self._before = text[order - 1]  # the letter that stands before each suffix
        self._size = size + 1
        self._keys = np.sort(self._before * self._size + np.arange(size))

    def _extend(self, letter: np.ndarray | int, rank: np.ndarray) -> np.ndarray:
        """Where the suffixes from ``rank`` on begin once ``letter`` is put before them."""
        return np.searchsorted(self._keys, letter * self._size + rank)

    def _all_letters(self, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Every letter that can be put before each range of ranks: the range's number, the letter, and the new range."""
        firsts, at, which = np.unique(low, return_index=True, return_inverse=True)
        lasts = high[at]  # ranges with the same start are the same, others don't overlap
        sizes = lasts - firsts
        pairs = np.unique(np.repeat(np.arange(len(firsts)), sizes) * len(self._letters) + self._before[_ranges(firsts, sizes)])
        parent, letter = np.divmod(pairs, len(self._letters))
        parent, letter = parent[letter > 0], letter[letter > 0]
        new_low, new_high = self._extend(letter, firsts[parent]), self._extend(letter, lasts[parent])
        counts = np.bincount(parent, minlength=len(firsts))
        child = _ranges((np.cumsum(counts) - counts)[which], counts[which])
        return np.repeat(np.arange(len(low)), counts[which]), letter[child], new_low[child], new_high[child]

    def near(self, words: list[str], same: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The places in ``words`` and in ``self.words`` of each pair one letter apart whose last ``same`` letters agree."""
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        row = np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), "<u4")
        known = np.searchsorted(self._letters, row).clip(max=len(self._letters) - 1)
        row = np.where(self._letters[known] == row, known, len(self._letters))  # a letter of no word comes last
        ends = np.cumsum(lengths)
        marks = len(self.words) + 1
        exact = np.arange(len(words)), np.zeros(len(words), np.int64), np.full(len(words), marks)
        erred = tuple(np.zeros(0, np.int64) for _ in range(3))
        found = []
        for read in range(int(lengths.max(initial=-1)) + 1):
            word, low, high = exact
            open_ = read >= same[word]
            at, letter, new_low, new_high = self._all_letters(low[open_], high[open_])
            branch = word[open_][at]
            # an inserted letter
            erred = tuple(map(np.concatenate, zip(erred, (branch, new_low, new_high))))
            whole = lengths[erred[0]] == read
            first, last = self._extend(0, erred[1][whole]), self._extend(0, erred[2][whole])
            found.append((erred[0][whole][last > first], first[last > first] - 1))  # before all words stands the last mark
            erred = self._read_on(tuple(x[~whole] for x in erred), row, ends, read)
            # a replaced and a left out letter
            more = lengths[branch] > read
            more[more] = row[ends[branch[more]] - 1 - read] != letter[more]
            skip = open_ & (lengths[word] > read)
            erred = tuple(map(np.concatenate, zip(erred, (branch[more], new_low[more], new_high[more]), (word[skip], low[skip], high[skip]))))
            exact = self._read_on(tuple(x[lengths[word] > read] for x in exact), row, ends, read)
        asked, listed = map(np.concatenate, zip(*found)) if found else (np.zeros(0, np.int64),) * 2
        return tuple(np.divmod(np.unique(asked * marks + listed), marks))

    def _read_on(self, states: tuple, row: np.ndarray, ends: np.ndarray, read: int) -> tuple:
        """Read the next letter from the right in each word; drop what no word goes on with."""
        word, low, high = states
        letter = row[ends[word] - 1 - read]
        low, high = self._extend(letter, low), self._extend(letter, high)
        return word[high > low], low[high > low], high[high > low]


def _hands(words: DataFrame) -> DataFrame:
    """Deal out ``words`` (word, n) so that near words meet: hand, text, n, same, asks, listed and turned.

    A word asks for near ones in the hand of its half, and is listed there and in those of
    the halves that words one letter longer or shorter have.  A half that very many words
    share gets several hands; each lists some of them, and all ask in each.
    """
    letters = F.char_length("word")
    sides = []
    for turned, text in ((0, F.col("word")), (1, F.reverse("word"))):
        same = F.expr(f"({'char_length(word)'} + {turned}) div 2").cast("int")
        halves = F.array_distinct(F.array(*[F.expr(f"(char_length(word) + {turned} + {d}) div 2").cast("int") for d in (-1, 0, 1)]))
        sides.append(words.select(text.alias("text"), "n", same.alias("same"), F.lit(turned == 1).alias("turned"), letters.alias("letters"), F.explode(halves).alias("half")))
    dealt = sides[0].union(sides[1]).withColumn("key", F.xxhash64("turned", F.expr("right(text, half)"))).withColumn("asks", F.col("half") == F.col("same"))
    large = dealt.groupBy("key").count().where(F.col("count") > HAND).select("key", F.ceil(F.col("count") / HAND).alias("parts"))
    # at most one row for each HAND words
    dealt = dealt.join(F.broadcast(large), "key", "left").withColumn("parts", F.coalesce("parts", F.lit(1)))
    own = F.pmod(F.xxhash64("text"), F.col("parts"))
    dealt = dealt.withColumn("own", own).withColumn("part", F.explode(F.when(F.col("asks"), F.sequence(F.lit(0).cast("bigint"), F.col("parts") - 1)).otherwise(F.array("own"))))
    return dealt.select(F.xxhash64("key", "part").alias("hand"), "text", "n", "same", "asks", (F.col("part") == F.col("own")).alias("listed"), "turned")


def near_words(words: DataFrame) -> DataFrame:
    """Pairs of distinct ``words`` (word, n) that are one letter apart, in both directions: word, near and near_n."""
    words = saved(words.select("word", "n"))
    hands = max(1, round(4 * words.count() / HAND))

    def search(dealt: pd.DataFrame) -> pd.DataFrame:
        listed = dealt[dealt["listed"]].drop_duplicates("text").sort_values("text")
        asking = dealt[dealt["asks"]].drop_duplicates("text")
        index = SuffixRanks(listed["text"].tolist())
        asked, found = index.near(asking["text"].tolist(), asking["same"].to_numpy(np.int64))
        return pd.DataFrame({"word": asking["text"].to_numpy()[asked], "near": np.array(index.words, object)[found], "near_n": listed["n"].to_numpy()[found], "turned": bool(dealt["turned"].iloc[0])})

    dealt = _hands(words).withColumn("hand", F.pmod("hand", F.lit(hands))).repartition(2 * hands, "turned", "hand")
    pairs = dealt.groupBy("turned", "hand").applyInPandas(search, "word string, near string, near_n long, turned boolean")
    back = lambda c: F.when(F.col("turned"), F.reverse(c)).otherwise(F.col(c)).alias(c)
    return pairs.select(back("word"), back("near"), "near_n").distinct()


def letter_runs(docs: DataFrame, at_least: int = 1) -> DataFrame:
    """Each run of Latin letters in the texts, with A-Z in lower case: doc_id and word, a row for each occurrence."""
    runs = F.explode(F.regexp_extract_all(whole_text(), F.lit(f"[A-Za-zÀ-ÿ]{{{at_least},}}"), F.lit(0)))
    return docs.select("doc_id", runs.alias("word")).withColumn("word", lower_ascii(F.col("word")))


def spelling_variants(occurrences: DataFrame, min_letters: int = MIN_LETTERS, min_count: int = MIN_COUNT, ratio: int = RATIO) -> DataFrame:
    """Find the usual form of each word.

    Reads ``word`` of ``occurrences`` (a row for each, as from ``letter_runs``) and returns
    a row for each word with enough letters and occurrences: word, form (the most frequent
    near word, the first in order among equals, if it is at least ``ratio`` times as
    frequent; else null), root (the last form that forms lead to; the word itself if it
    has none), n (occurrences), n_near (number of near words) and form_n.  Null words
    don't count.
    """
    counted = occurrences.where(F.char_length("word") >= min_letters).groupBy("word").agg(F.count("*").alias("n"))
    counted = saved(counted.where(F.col("n") >= min_count))
    first = F.min(F.struct((-F.col("near_n")).alias("n"), F.col("near").alias("word")))
    near = near_words(counted).groupBy("word").agg(F.count("*").alias("n_near"), first.alias("first"))
    joined = counted.join(near, "word", "left").withColumn("found", -F.col("first.n") >= ratio * F.col("n"))
    forms = saved(joined.select(
        "word", "n", F.coalesce("n_near", F.lit(0).cast("bigint")).alias("n_near"),
        F.when(F.col("found"), F.col("first.word")).alias("form"), F.when(F.col("found"), -F.col("first.n")).alias("form_n"),
    ))
    # each form is several times as frequent as the one before, so few lead from one to the next
    most = forms.agg(F.max("n")).first()[0] or 1
    roots = forms.where("form is not null").select("word", F.col("form").alias("root"))
    for _ in range(math.ceil(math.log2(1 + math.log(most, ratio)))):
        roots = saved(roots.join(roots.select(F.col("word").alias("root"), F.col("root").alias("next")), "root", "left").select("word", F.coalesce("next", "root").alias("root")))
    return forms.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
