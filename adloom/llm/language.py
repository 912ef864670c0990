"""Language of each document, by a recurrent network over the bytes of its words.

The network labels every byte position of a word with a probability for each
language; a document's probabilities are the means over all its positions.  A
word gets the same labels wherever it stands, so each distinct word of a batch
is read once.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from . import gru
from .common import blocks, in_fold, thinned

UNKNOWN = "und"
#: Longer words are read in parts.
WORD_BYTES = 24
#: Bound of the training sample: documents of each language, which are read whole.
SAMPLE_DOCS = 400
#: Least score of a text that is in some language at all.
LEAST_SCORE = 0.3
#: Characters that a task reads at a time.
BLOCK_CHARS = 16_000_000

#: A-Z become a-z; all other ASCII characters that aren't letters separate words.
_LETTERS = bytes(b if b > 127 or chr(b).isalpha() else 32 for b in range(256)).lower()
#: Parts of a word that end where a character does.
_PARTS = re.compile(rb"(?s:.{1,%d})(?![\x80-\xbf])" % WORD_BYTES).findall


def words_of(text: str | None) -> list[bytes]:
    """Runs of letters as UTF-8, in parts of at most ``WORD_BYTES``."""
    words = (text or "").encode("utf-8", "surrogatepass").translate(_LETTERS).split()
    if words and max(map(len, words)) > WORD_BYTES:
        return [part for w in words for part in _PARTS(w)]
    return words


def _by_length(words: list[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each length: the places of such words, and their bytes (word, byte)."""
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    for length in np.unique(lengths):
        at = np.nonzero(lengths == length)[0]
        yield at, np.frombuffer(b"".join([words[i] for i in at]), np.uint8).reshape(-1, length)


def fit(sample: list[tuple[str, str]], hidden: int = 16, turns: int = 400, batch: int = 1024) -> tuple[list[str], gru.Weights]:
    """Train on (language, text) pairs; returns the languages and the weights."""
    languages = sorted({lang for lang, _ in sample})
    words, labels = [], []
    for lang, text in sample:
        found = words_of(text)
        words += found
        labels += [languages.index(lang)] * len(found)
    if not words:
        return languages, gru.new_weights(hidden, max(1, len(languages)), np.random.default_rng(0))
    groups = list(_by_length(words))
    classes = np.array(labels)
    return languages, gru.train([x for _, x in groups], [classes[at] for at, _ in groups], len(languages), hidden, turns, batch)


def probabilities(weights: gru.Weights, texts: pd.Series, block: int = 4096) -> np.ndarray:
    """Mean probability of each language over the positions of each text; zeros for texts without words."""
    index: dict[bytes, int] = {}
    docs = [np.array([index.setdefault(w, len(index)) for w in words_of(t)], np.int64) for t in texts]
    words = list(index)
    sums = np.zeros((len(words), len(weights["out_bias"])))
    for at, rows in _by_length(words):
        for i in range(0, len(at), block):
            sums[at[i : i + block]] = gru.position_probabilities(weights, rows[i : i + block]).sum(axis=0)
    lengths = np.fromiter(map(len, words), float, len(words))
    return np.array([sums[d].sum(axis=0) / max(1.0, lengths[d].sum()) for d in docs]).reshape(len(docs), sums.shape[1])


def _has_letters(text: str) -> Column:
    return F.coalesce(F.col(text).rlike(r"\p{L}"), F.lit(False))


def predictor(languages: list[str], weights: gru.Weights) -> Callable[[str], Column]:
    """A column function from a text to (lang, score).

    ``und`` with score 0 stands for null texts and texts without any letter.
    """
    kind = StructType([StructField("lang", StringType()), StructField("score", DoubleType())])

    @F.pandas_udf(kind)
    def predict(texts: pd.Series) -> pd.DataFrame:
        chances = np.concatenate([probabilities(weights, t) for t in blocks(texts, BLOCK_CHARS)] or [np.zeros((0, len(languages)))])
        best = chances.argmax(axis=1) if len(chances) else np.zeros(0, int)
        return pd.DataFrame({"lang": [languages[i] for i in best], "score": chances.max(axis=1).clip(0, 1) if len(chances) else []})

    def column(text: str) -> Column:
        nothing = F.struct(F.lit(UNKNOWN).alias("lang"), F.lit(0.0).alias("score"))
        return F.when(_has_letters(text), predict(text)).otherwise(nothing) if languages else nothing

    return column


def learn(docs: DataFrame, folds: int = 5, held_out: int = 0) -> tuple[list[str], gru.Weights]:
    """Train on the documents with a language and an id outside the held-out fold; returns the languages and the weights."""
    known = docs.where(F.col("lang").isNotNull() & F.col("text").isNotNull() & F.col("doc_id").isNotNull())
    known = known.where(~in_fold("doc_id", folds, held_out)).select("lang", "text")
    sample = thinned(known, "lang", "text", SAMPLE_DOCS).select("lang", "text")
    return fit(sorted(map(tuple, sample.collect())))


def identify(docs: DataFrame, folds: int = 5, held_out: int = 0) -> DataFrame:
    """Predict the language of each document.

    Learns from text and lang of the documents outside the held-out fold.
    Returns a row for each input row: doc_id, held_out, lang_pred and score.  With
    nothing to learn from, every prediction is ``und``.
    """
    found = predictor(*learn(docs, folds, held_out))("text").alias("found")
    return docs.select("doc_id", in_fold("doc_id", folds, held_out).alias("held_out"), found).select(
        "doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score"
    )


def drop_unknown(docs: DataFrame, least_score: float = LEAST_SCORE) -> DataFrame:
    """Keep the documents, with all columns, that are in one of the languages of the labelled ones.

    Texts without letters go, and so do those for which no language is likely.  Where no
    document has a label, all texts with letters stay.
    """
    languages, weights = learn(docs)
    if len(languages) < 2:
        return docs.where(_has_letters("text"))
    return docs.where(predictor(languages, weights)("text")["score"] >= least_score)
