"""Quality of documents, from statistics of their characters and words.

Random Fourier features approximate a Gaussian kernel over the statistics, so a
linear fit on them can follow curved borders.  The fit needs only sums over the
labelled documents, which Spark adds up by partition.  Isotonic regression then
turns its values into chances.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from operator import eq

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from .common import in_fold, saved, whole_text

STATISTICS = ["length", "upper", "digits", "stops", "marks", "symbols", "lines", "word length", "distinct", "doubled", "lone marks"]
FEATURES = 128
WIDTH = 3.0
RIDGE = 1e-3
#: Steps on which the isotonic fit is made.
STEPS = 1000

_KINDS = np.zeros((256, 6))
for _column, _characters in enumerate(["ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", ".,;:", "!?", "#$%&*|=_~^<>{}[]\\/@+", "\n"]):
    _KINDS[list(_characters.encode()), _column] = 1


def statistics(text: str) -> list[float]:
    """The STATISTICS of a text: shares of its bytes and words, and logarithms of lengths; zeros if it is empty."""
    data = text.encode("utf-8", "surrogatepass")
    words = data.split()
    if not words:
        return [0.0] * len(STATISTICS)
    shares = np.bincount(np.frombuffer(data, np.uint8), minlength=256) @ _KINDS / len(data)
    n = len(words)
    doubled = sum(map(eq, words, words[1:])) / n
    lone = sum(map(words.count, (b"|", b"-", b"*", b"#"))) / n
    return [np.log1p(n), *shares, np.log(len(data) / n), len(set(words)) / n**0.9, doubled, lone]


@F.pandas_udf(ArrayType(DoubleType()))
def _statistics(texts: pd.Series) -> pd.Series:
    return pd.Series([statistics(t) for t in texts], dtype=object)


@dataclass
class Kernel:
    """Random Fourier features of a Gaussian kernel over standardised statistics."""

    mean: np.ndarray
    scale: np.ndarray
    seed: int = 0

    def features(self, rows: pd.Series) -> np.ndarray:
        x = (np.array(rows.tolist(), float).reshape(-1, len(self.mean)) - self.mean) / self.scale
        rng = np.random.default_rng(self.seed)
        waves = rng.normal(0, 1 / WIDTH, (x.shape[1], FEATURES))
        cosines = np.cos(np.clip(x, -5, 5) @ waves + rng.uniform(0, 2 * np.pi, FEATURES))
        return np.column_stack([cosines, np.ones(len(x))])


def _normal_equations(known: DataFrame, kernel: Kernel) -> tuple[np.ndarray, np.ndarray]:
    """Sums of feature products, and of features times label, over all rows."""
    size = FEATURES + 1

    def add_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((size, size + 1))
        for batch in batches:
            x = kernel.features(batch["stats"])
            total += x.T @ np.column_stack([x, batch["quality"]])
        yield pd.DataFrame({"cell": np.arange(total.size), "value": total.ravel()})

    cells = known.mapInPandas(add_up, "cell int, value double").groupBy("cell").agg(F.sum("value").alias("value"))
    total = np.zeros(size * (size + 1))
    for cell, value in cells.collect():  # as many as the features squared
        total[cell] = value
    total = total.reshape(size, size + 1)
    return total[:, :size], total[:, size]


def isotonic(weights: np.ndarray, values: np.ndarray) -> np.ndarray:
    """The rising sequence closest to ``values`` by weighted squares."""
    pools: list[list[float]] = []  # weight, mean, length
    for weight, value in zip(weights, values):
        pools.append([weight, value, 1])
        while len(pools) > 1 and pools[-2][1] >= pools[-1][1]:
            w, v, n = pools.pop()
            last = pools[-1]
            last[1] = (last[0] * last[1] + w * v) / (last[0] + w)
            last[0] += w
            last[2] += n
    return np.repeat([p[1] for p in pools], [int(p[2]) for p in pools])


def score_quality(docs: DataFrame, labels: DataFrame, folds: int = 4, held_out: int = 2) -> DataFrame:
    """Score each document from 0 to 1: doc_id, held_out, score and predicted (1 from a score of 0.7).

    Learns from all ``labels`` (doc_id, quality) of documents outside the
    held-out fold; rows with a null id or label aren't learned from.  Null and
    empty texts are scored like any other, by statistics of zero.  Without labels
    every score is 0.5.
    """
    stats = saved(docs.select("doc_id", in_fold("doc_id", folds, held_out).alias("held_out"), _statistics(whole_text()).alias("stats")))
    rated = labels.where(F.col("quality").isin(0, 1)).select("doc_id", F.col("quality").cast("double").alias("quality")).distinct()
    known = saved(stats.where("not held_out").join(rated, "doc_id").select("stats", "quality"))
    if known.isEmpty():
        return stats.select("doc_id", "held_out", F.lit(0.5).alias("score"), F.lit(0).alias("predicted"))

    each = [F.col("stats")[n] for n in range(len(STATISTICS))]
    row = known.agg(*map(F.avg, each), *map(F.stddev_pop, each)).first()
    mean, spread = np.array(row, float).reshape(2, -1)
    kernel = Kernel(mean, np.where(spread > 1e-9, spread, 1))
    products, sums = _normal_equations(known, kernel)
    weights = np.linalg.solve(products + RIDGE * products[-1, -1] * np.eye(len(sums)), sums)

    @F.pandas_udf(DoubleType())
    def fitted(rows: pd.Series) -> pd.Series:
        return pd.Series(kernel.features(rows) @ weights)

    step = F.round(F.greatest(F.lit(0), F.least(F.lit(1), fitted("stats"))) * STEPS)
    counts = known.groupBy(step.alias("step")).agg(F.count("*").alias("n"), F.avg("quality").alias("quality"))
    at, n, good = np.array(sorted(map(tuple, counts.collect())), float).T
    chances = isotonic(n, good)

    @F.pandas_udf(DoubleType())
    def calibrated(values: pd.Series) -> pd.Series:
        return pd.Series(np.interp(values * STEPS, at, chances))

    scored = stats.select("doc_id", "held_out", calibrated(fitted("stats")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.7).cast("int"))
