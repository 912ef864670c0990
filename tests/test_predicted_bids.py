"""Bids learned from other keywords, over made-up results."""

import random

import pytest

from adloom.operators.predicted_bids import predicted_bids

SCHEMA = "row_id long, keyword_id string, keyword_text string, match_type string, current_bid double, campaign_id string, clicks long, revenue double"


@pytest.fixture(scope="module")
def keywords():
    """Clicks on keywords with 'luxury' earn four times as much; all else is chance."""
    r, rows = random.Random(2), []
    for n in range(2000):
        text = " ".join(r.sample(["oak", "sofa", "bed", "lamp", "blue", "luxury"], 2))
        clicks = r.choice([0, 5, 40, 200])
        orders = sum(r.random() < 0.05 for _ in range(clicks))
        rows.append((n, f"k{n}", text, r.choice(["exact", "broad"]), 1.0, f"c{n % 50}", clicks, orders * (240.0 if "luxury" in text else 60.0)))
    return rows


def test_better_than_one_bid_for_all(spark, keywords):
    got = {r.row_id: r for r in predicted_bids(spark.createDataFrame(keywords, SCHEMA)).collect()}
    assert len(got) == len(keywords) and all(r.revenue_per_click >= 0 and 0.5 <= r.predicted_bid <= 10 for r in got.values())
    seen = [(k[6], k[7] / k[6], got[k[0]].revenue_per_click) for k in keywords if k[6]]
    mean = sum(c * e for c, e, _ in seen) / sum(c for c, *_ in seen)
    assert sum(c * (e - p) ** 2 for c, e, p in seen) < 0.9 * sum(c * (e - mean) ** 2 for c, e, _ in seen)
    average = lambda luxury: (lambda v: sum(v) / len(v))([got[k[0]].revenue_per_click for k in keywords if ("luxury" in k[2]) == luxury])
    assert average(True) > 2 * average(False)


def test_own_results_do_not_count(spark, keywords):
    changed = [(*keywords[0][:6], 10**6, 10.0**9), *keywords[1:]]
    first = [predicted_bids(spark.createDataFrame(k, SCHEMA)).where("row_id = 0").first() for k in (keywords, changed)]
    assert first[0] == first[1]


def test_without_results(spark, keywords):
    rows = [(1, "a", None, None, None, None, 0, 0.0), (2, "b", "", "exact", 0.0, "", 0, 0.0)]
    assert {tuple(r) for r in predicted_bids(spark.createDataFrame(rows, SCHEMA)).collect()} == {(1, "a", 0.0, 0.5), (2, "b", 0.0, 0.5)}
    assert predicted_bids(spark.createDataFrame([], SCHEMA)).count() == 0
