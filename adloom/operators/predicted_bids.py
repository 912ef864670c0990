"""Bids for keywords with few results of their own, from what clicks on other keywords earn.

A ridge regression learns what a click earns from a keyword's words, match type,
campaign and bid.  Keywords are dealt into folds, and each is judged by the model
that was trained without its fold, so its own results never count.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml.feature import HashingTF
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import exprs as X
from ..settings import DEFAULT, Settings

FOLDS = 4
#: Places for features; more words than that share places.
FEATURES = 1 << 16
#: A feature gets half of the effect that its clicks show once chance moves their mean by this part of it; with fewer clicks, less.
HALF_TRUSTED_ERROR = 0.1


def _traits() -> Column:
    """What a keyword is judged by.  Bids count in steps of half a doubling."""
    plain = lambda c: F.lower(F.trim(F.coalesce(F.col(c).cast("string"), F.lit(""))))
    step = F.floor(2 * F.log2(F.greatest("current_bid", F.lit(0.01)))).cast("string")
    words = F.transform(F.array_distinct(X.word_tokens(plain("keyword_text"))), lambda w: F.concat(F.lit("word "), w))
    others = [("match", plain("match_type")), ("campaign", plain("campaign_id")), ("bid", F.coalesce(step, F.lit("")))]
    return F.concat(words, F.array(*[F.concat(F.lit(f"{name} "), value) for name, value in others]))


def _judged(keywords: DataFrame, others: DataFrame) -> DataFrame:
    """Add what a click on each keyword should earn, learned from ``others``."""
    seen = others.where(F.col("clicks") > 0).withColumn("earned", F.col("revenue") / F.col("clicks"))
    products = {"clicks": F.col("clicks"), "revenue": F.col("revenue"), "rr": F.col("revenue") ** 2, "rc": F.col("revenue") * F.col("clicks"),
                "cc": F.col("clicks") ** 2, "re": F.col("revenue") * F.col("earned")}
    sums = seen.agg(*[F.coalesce(F.sum(value), F.lit(0.0)).alias(name) for name, value in products.items()]).first()
    mean = sums.revenue / sums.clicks if sums.clicks else 0.0
    spread = max(0.0, sums.re / sums.clicks - mean**2) ** 0.5 if sums.clicks else 0.0
    if spread <= 1e-6 * mean or mean <= 0:
        return keywords.withColumn("expected", F.lit(float(mean)))
    # the variance of the mean of some clicks is this by their number
    noise = (sums.rr - 2 * mean * sums.rc + mean**2 * sums.cc) / sums.clicks
    half_trusted = noise / (HALF_TRUSTED_ERROR * mean) ** 2
    # the learner measures the penalty in spreads of the label
    ridge = LinearRegression(
        labelCol="earned", weightCol="clicks", predictionCol="expected", standardization=False, solver="l-bfgs", maxIter=30,
        regParam=spread * half_trusted / sums.clicks,
    )
    return ridge.fit(seen).transform(keywords)


def predicted_bids(keywords: DataFrame, s: Settings = DEFAULT) -> DataFrame:
    """What a click on each keyword is expected to earn, and the bid that reaches the target return with it."""
    known = keywords.select("row_id", "keyword_id", "revenue", F.col("clicks").cast("double").alias("clicks"), _traits().alias("traits"))
    known = HashingTF(numFeatures=FEATURES, binary=True, inputCol="traits", outputCol="features").transform(known)
    fold = F.crc32(F.col("row_id").cast("string")) % FOLDS
    judged = [_judged(known.where(fold == n), known.where(fold != n)).select("row_id", "keyword_id", "expected") for n in range(FOLDS)]
    # sums over partitions come in any order, which changes the last digits
    earns = F.greatest(F.round("expected", 4), F.lit(0.0))
    return reduce(DataFrame.union, judged).select("row_id", "keyword_id", earns.alias("revenue_per_click")).withColumn(
        "predicted_bid", X.clamp(F.col("revenue_per_click") / s.target_roas, s.min_bid, s.max_bid)
    )
