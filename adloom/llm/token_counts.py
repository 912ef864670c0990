"""How many tokens each document has under a byte-pair vocabulary, without producing the tokens.

A text starts as single characters.  Among the neighbours that form a piece of the
vocabulary, those with the best rank merge first, the leftmost among equals.  Each
merge takes away one symbol, so the count is the number of characters less the
number of merges.  A heap holds the pairs that may merge and a linked list the
symbols that are left.
"""

from __future__ import annotations

import heapq
import os
import re
from functools import lru_cache
from pathlib import Path

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .common import blocks, whole_text

#: Counts that a process remembers, and the longest stretch of text among them.
REMEMBERED, REMEMBERED_CHARS = 1_000_000, 64
#: Characters that a task reads at a time.
BLOCK_CHARS = 4_000_000
LIMIT = 4096
SPACE = "\u2581"


def merges(text: str, ranks: dict[str, float]) -> tuple[int, list[int]]:
    """How many merges ``text`` takes, and the places of the characters that stay single.

    ``ranks`` gives the rank of each piece; lower ranks merge first.
    """
    size, rank_of = len(text), ranks.get
    ends = list(range(1, size + 1))  # where the symbol that starts at a place ends; 0 if none starts there any more
    before = list(range(-1, size - 1))  # where the symbol to the left starts
    pairs = [(rank, i, i + 2) for i in range(size - 1) if (rank := rank_of(text[i : i + 2])) is not None]
    heapq.heapify(pairs)
    done = 0
    while pairs:
        _, start, end = heapq.heappop(pairs)
        middle = ends[start]
        if not middle or middle >= end or ends[middle] != end:
            continue  # one of the two has merged with another symbol
        ends[start], ends[middle] = end, 0
        done += 1
        left = before[start]
        if left >= 0 and (rank := rank_of(text[left:end])) is not None:
            heapq.heappush(pairs, (rank, left, end))
        if end < size:
            before[end] = start
            if (rank := rank_of(text[start : ends[end]])) is not None:
                heapq.heappush(pairs, (rank, start, ends[end]))
    return done, [i for i, end in enumerate(ends) if end == i + 1]


class TokenCounts(dict):
    """Token counts of stretches of text, worked out when first asked for.

    ``model`` is the content of a SentencePiece byte-pair model that writes
    characters outside its vocabulary as bytes.
    """

    def __init__(self, model: bytes):
        from sentencepiece import SentencePieceProcessor

        super().__init__()
        self._library = SentencePieceProcessor(model_proto=model)
        ids = range(self._library.get_piece_size())
        plain = [i for i in ids if not (self._library.is_control(i) or self._library.is_unknown(i) or self._library.is_byte(i))]
        self._ranks = {self._library.id_to_piece(i): -self._library.get_score(i) for i in plain}
        if sum(map(self._library.is_byte, ids)) != 256:
            raise ValueError("the model doesn't write unknown characters as bytes")
        #: Characters that stand side by side in some piece; between all others nothing ever merges.
        self._joined = {piece[i : i + 2] for piece in self._ranks for i in range(len(piece) - 1)}
        # if no piece spans the start of a word, words can be counted one by one
        apart = not any(pair[0] != SPACE and pair[1] == SPACE for pair in self._joined)
        self._stretches = re.compile(f"{SPACE}+[^{SPACE}]*|[^{SPACE}]+" if apart else "(?s:.+)").findall

    def __missing__(self, stretch: str) -> int:
        cuts = [0, *(i for i in range(1, len(stretch)) if stretch[i - 1 : i + 1] not in self._joined), len(stretch)]
        if len(cuts) > 2:
            count = sum(self[stretch[i:j]] for i, j in zip(cuts, cuts[1:]))
        else:
            done, single = merges(stretch, self._ranks)
            unknown = [stretch[i] for i in single if stretch[i] not in self._ranks]
            count = len(stretch) - done + sum(len(c.encode("utf-8", "surrogatepass")) - 1 for c in unknown)
        if len(stretch) <= REMEMBERED_CHARS:
            if len(self) >= REMEMBERED:
                self.clear()
            self[stretch] = count
        return count

    def of(self, text: str) -> int:
        """The number of tokens of a text, without any that mark its start or end."""
        return sum(map(self.__getitem__, self._stretches(self._library.normalize(text))))


@lru_cache(maxsize=1)
def token_counts(model: bytes) -> TokenCounts:
    """The counter of this process; tasks that follow each other share what it has learned."""
    return TokenCounts(model)


def model_data(file: str, folder: str | None = None) -> bytes:
    """The content of a model file; its folder is TOKENIZER_DIR unless given."""
    return Path(folder or os.environ["TOKENIZER_DIR"], file).read_bytes()


def count_tokens(docs: DataFrame, model: bytes, limit: int = LIMIT) -> DataFrame:
    """Count the tokens of each document.

    Reads doc_id and text of ``docs`` and returns a row for each of its rows: doc_id,
    n_bytes (of the text as UTF-8), n_tokens and over_limit (more than ``limit``
    tokens).  Null texts count as empty ones, which have no tokens.
    """
    data = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("bigint")
    def count(texts: pd.Series) -> pd.Series:
        of = token_counts(data.value).of
        return pd.Series([of(t) for block in blocks(texts, BLOCK_CHARS) for t in block], dtype="int64")

    counted = docs.select("doc_id", F.octet_length(whole_text()).cast("bigint").alias("n_bytes"), count(whole_text()).alias("n_tokens"))
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
