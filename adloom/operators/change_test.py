"""Whether rates changed on a day, or only varied as they do from day to day.

Clicks of one day depend on each other (weekends, sales, weather), so tests that take
each click as a trial of its own find changes everywhere.  Here whole days are dealt
anew to the two sides, again and again; a change is real if few deals differ as much
as the true one.
"""

from __future__ import annotations

from collections.abc import Iterator
from datetime import date, timedelta
from functools import lru_cache
from itertools import combinations
from math import comb

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..settings import DEFAULT, Settings
from ..sources.reports import parse_report_date

#: Each metric as a percentage of one count in another.
METRICS = {"ctr": ("clicks", "impressions"), "conversion_rate": ("conversions", "clicks")}
#: Random deals where there are more ways than this; the p-value is then off by 0.01 at most, but for one case in thousands.
DEALS = 20_000


@lru_cache(maxsize=64)
def deals(days: int, before: int) -> np.ndarray:
    """Ways to choose the days before the change, one per row: all if there are few, else random ones, the same each time."""
    if comb(days, before) <= DEALS:
        chosen = np.array(list(combinations(range(days), before)), np.int64).reshape(-1, before)
    else:
        chosen = np.random.default_rng(days * 1000 + before).random((DEALS, days)).argsort(axis=1)[:, :before]
    out = np.zeros((len(chosen), days))
    np.put_along_axis(out, chosen, 1.0, axis=1)
    return out


def _rates(parts: np.ndarray, wholes: np.ndarray) -> np.ndarray:
    return np.divide(parts * 100.0, wholes, out=np.zeros(len(parts)), where=wholes > 0)


def p_value(parts: np.ndarray, wholes: np.ndarray, after: np.ndarray) -> float:
    """The share of deals in which the rates of both sides differ at least as much as in fact."""
    ways = np.vstack([~after, deals(len(after), int((~after).sum()))]).astype(float)
    first, first_of = ways @ parts, ways @ wholes
    apart = np.abs(_rates(parts.sum() - first, wholes.sum() - first_of) - _rates(first, first_of))
    return float((apart[1:] >= apart[0] - 1e-9).mean())


def campaign_change_test(terms: DataFrame, change_day: date, s: Settings = DEFAULT) -> DataFrame:
    """Click-through and conversion rate of each campaign before and from ``change_day`` on, and whether they really changed.

    Sides with few impressions or clicks get no p-value and the verdict 'too small'.
    A campaign's days are summed before they leave the JVM, so a row holds 28 days at most.
    """
    span = timedelta(days=s.change_window_days)
    days = terms.withColumn("day", parse_report_date("report_date")).where(
        (F.col("day") >= F.lit(change_day - span)) & (F.col("day") < F.lit(change_day + span))
    )
    counts = ["impressions", "clicks", "conversions"]
    sums = days.groupBy("campaign_id", "day").agg(*[F.sum(c).alias(c) for c in counts])
    sides = sums.groupBy("campaign_id").agg(F.sort_array(F.collect_list(F.struct("day", *counts))).alias("days")).select(
        "campaign_id", F.transform("days", lambda d: d["day"] >= F.lit(change_day)).alias("after"), *[F.col(f"days.{c}").alias(c) for c in counts]
    )

    def tested(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for campaign in batch.itertuples(index=False):
                after = np.asarray(campaign.after, bool)
                for metric, (part, whole) in METRICS.items():
                    parts, wholes = (np.asarray(getattr(campaign, c), float) for c in (part, whole))
                    old, new = (float(_rates(parts[side].sum(keepdims=True), wholes[side].sum(keepdims=True))[0]) for side in (~after, after))
                    p, verdict = None, "too small"
                    if min(wholes[~after].sum(), wholes[after].sum()) >= s.change_min_base:
                        p = p_value(parts, wholes, after)
                        verdict = "no change" if p >= s.change_max_p else "better" if new > old else "worse"
                    rows.append((campaign.campaign_id, metric, old, new, p, verdict))
            yield pd.DataFrame(rows, columns=["campaign_id", "metric", "before_rate", "after_rate", "p_value", "verdict"]).astype({"p_value": "Float64"})

    return sides.mapInPandas(tested, "campaign_id string, metric string, before_rate double, after_rate double, p_value double, verdict string")
