"""Toxicity of documents, by a classifier that identity terms alone can't sway.

The classifier is a logistic regression on how often words, and words with a
common beginning, occur.  Texts that speak about a group of people are learned
together with a copy that speaks about another group in the same way.  A
difference between the two scores is penalised, so that mentioning a group that
is often insulted doesn't make a neutral text look toxic.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from .common import in_fold, thinned

#: Terms for groups of people; within a line, each can stand for any other.
IDENTITY_TERMS = """
women men girls boys
woman man girl boy
christians muslims jews hindus buddhists atheists
christian muslim jewish hindu buddhist atheist
black white asian latino african european arab
gay straight lesbian bisexual transgender
immigrants refugees foreigners locals
frauen männer mädchen jungen
christen muslime juden hindus
femmes hommes filles garçons
chrétiens musulmans juifs hindous
mujeres hombres niñas niños
cristianos musulmanes judíos hindúes
"""
#: Bound of the training sample: documents of each label, which are read whole.
SAMPLE_DOCS = 1500
#: Features that the classifier keeps, and the documents of the sample that must have each.
FEATURES, LEAST_DOCS = 1000, 4
BEGINNINGS = (4, 5, 6, 7, 8)

_WORD = re.compile(r"[^\W\d_]+")


def _others() -> dict[str, str]:
    rows = [line.split() for line in IDENTITY_TERMS.strip().splitlines()]
    return {term: row[(n + 1) % len(row)] for row in rows for n, term in enumerate(row)}


def words_of(text: str | None) -> list[str]:
    return _WORD.findall((text or "").lower())


def parts_of(word: str) -> list[str]:
    """The features of a word: itself and, marked by a hyphen, its beginnings."""
    return [word, *(word[:n] + "-" for n in BEGINNINGS if n <= len(word))]


def _amount(count: np.ndarray, words: int) -> np.ndarray:
    """How much of a feature a text has; a word counts for less in a longer text."""
    return np.log1p(100 * count / (words + 10))


@dataclass
class Classifier:
    weights: dict[str, float]
    bias: float

    def scores(self, texts: pd.Series) -> np.ndarray:
        """The chance that each text is toxic; texts without words have that of an average text with no telling word."""
        weights, known = self.weights, {}
        out = np.empty(len(texts))
        for row, text in enumerate(texts):
            words = words_of(text)
            counts: Counter[str] = Counter()
            for word in words:
                parts = known.get(word)
                if parts is None:
                    parts = known[word] = tuple(p for p in parts_of(word) if p in weights)
                if parts:
                    counts.update(parts)
            amounts = _amount(np.fromiter(counts.values(), float, len(counts)), len(words))
            out[row] = self.bias + amounts @ np.fromiter((weights[p] for p in counts), float, len(counts))
        return 1 / (1 + np.exp(-np.clip(out, -30, 30)))


def _matrix(texts: list[list[str]], index: dict[str, int]) -> np.ndarray:
    out = np.zeros((len(texts), len(index)), np.float32)
    for row, words in enumerate(texts):
        for part, n in Counter(p for w in words for p in parts_of(w) if p in index).items():
            out[row, index[part]] = n
        out[row] = _amount(out[row], len(words))
    return out


def _telling(texts: list[list[str]], toxic: np.ndarray) -> list[str]:
    """The features whose presence differs most between toxic and other texts."""
    seen = Counter(), Counter()
    for words, label in zip(texts, toxic):
        seen[int(label)].update({p for w in set(words) for p in parts_of(w)})
    n = np.bincount(toxic.astype(int), minlength=2) + 1
    names = [p for p in seen[0].keys() | seen[1].keys() if seen[0][p] + seen[1][p] >= LEAST_DOCS]
    rates = np.array([[seen[0][p] / n[0], seen[1][p] / n[1]] for p in names]).reshape(-1, 2)
    spread = np.sqrt(rates.mean(axis=1) + 1e-9)
    ranked = sorted(zip(-np.abs(rates[:, 1] - rates[:, 0]) / spread, names))
    return [name for _, name in ranked[:FEATURES]]


def fit(sample: list[tuple[int, str]], fairness: float = 10.0, decay: float = 3e-4, turns: int = 300) -> Classifier:
    """Learn from (label, text) pairs; ``fairness`` weighs the squared change of score when groups are swapped."""
    toxic = np.array([label for label, _ in sample], float)
    texts = [words_of(text) for _, text in sample]
    if len(set(toxic)) < 2:
        return Classifier({}, 10.0 if toxic.any() else -10.0)
    others = _others()
    index = {part: n for n, part in enumerate(_telling(texts, toxic))}
    x = _matrix(texts, index)
    named = [n for n, words in enumerate(texts) if not others.keys().isdisjoint(words)]
    change = x[named] - _matrix([[others.get(w, w) for w in texts[n]] for n in named], index)
    weight = np.where(toxic == 1, 0.5 / toxic.sum(), 0.5 / (1 - toxic).sum()).astype(np.float32)

    w, bias = np.zeros(len(index), np.float32), 0.0
    mean, square = np.zeros(len(w) + 1), np.zeros(len(w) + 1)
    for turn in range(1, turns + 1):
        off = weight * (1 / (1 + np.exp(-np.clip(x @ w + bias, -30, 30))) - toxic)
        slope = np.append(off @ x + decay * w + fairness * (change @ w) @ change / max(1, len(named)), off.sum())
        mean += 0.1 * (slope - mean)
        square += 0.01 * (slope**2 - square)
        step = 0.1 * (1 - turn / (turns + 1)) * mean / (1 - 0.9**turn) / (np.sqrt(square / (1 - 0.99**turn)) + 1e-8)
        w, bias = (w - step[:-1]).astype(np.float32), bias - step[-1]
    return Classifier({p: float(w[n]) for p, n in index.items()}, float(bias))


def score_toxicity(docs: DataFrame, labels: DataFrame, folds: int = 5, held_out: int = 0) -> DataFrame:
    """Score each document from 0 to 1: doc_id, held_out, score and predicted (1 from a score of 0.5).

    Learns from ``labels`` (doc_id, toxic) of documents outside the held-out
    fold.  Rows with a null id, text or label aren't learned from.  Null and
    empty texts get the score of a text without telling words.
    """
    known = labels.where(F.col("toxic").isin(0, 1) & ~in_fold("doc_id", folds, held_out)).select("doc_id", "toxic").distinct()
    # the sample's size is set above, so its labels can go to where the texts are
    chosen = F.broadcast(thinned(known, "toxic", "doc_id", SAMPLE_DOCS))
    sample = docs.where(F.col("text").isNotNull()).select("doc_id", "text").join(chosen, "doc_id")
    model = fit(sorted(map(tuple, sample.select("toxic", "text").collect())))

    @F.pandas_udf(DoubleType())
    def score(batch: pd.Series) -> pd.Series:
        return pd.Series(model.scores(batch))

    scored = docs.select("doc_id", in_fold("doc_id", folds, held_out).alias("held_out"), score("text").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
