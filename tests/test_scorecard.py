"""Weekly results of made-up campaigns, one of each kind."""

from datetime import date

import pytest

from adloom.operators.scorecard import weekly_scorecard
from rows import reports

CAMPAIGNS = {"b": "Our BRAND category", "k": "Category sofas", "x": "competitor names", "g": "generic", "o": "Sofas", "": None}


def line(campaign, day, impressions, clicks, conversions, spend, revenue):
    cells = dict(impressions=impressions, clicks=clicks, conversions=conversions, spend=spend, revenue=revenue)
    return {"search_term": "sofa", "campaign_id": campaign, "report_date": day} | {k: str(v) for k, v in cells.items()}


@pytest.fixture(scope="module")
def scored(spark):
    r = reports(spark, campaign_report=[{"campaign_id": c, "campaign_name": n} for c, n in CAMPAIGNS.items()], search_term_report=[
        # a Sunday and the Monday after it
        line("b", "2026-11-01", 400, 20, 1, 10, 50), line("b", "11/2/2026", 0, 0, 0, 0, 0),
        line("k", "2026-11-03", 600, 10, 0, 10, 36), line("k", "2026-11-08", 400, 10, 1, 10, 36),
        line("x", "2026-11-03", 2000, 20, 1, 10, 24), line("g", "2026-11-03", 100, 9, 9, 10, 900),
        line("o", "2026-11-03", 1000, 900, 0, 0, 5), line("o", "2026-11-10", 1000, 900, 0, 10, 24.1),
        line("unheard of", "2026-11-03", 1000, 100, 1, 10, 24), line("b", "no date", 1, 1, 1, 1, 1),
    ])
    return {(x.campaign_id, x.week_start): x for x in weekly_scorecard(r.search_terms, r.campaigns).collect()}


@pytest.mark.parametrize("campaign, week, kind, alerts", [
    ("b", date(2026, 10, 26), "brand", ["conversion_rate"]),  # return and clicks are at their targets, 5 of 4 % convert
    ("b", date(2026, 11, 2), "brand", []),
    ("k", date(2026, 11, 2), "category", ["conversion_rate", "roas"]),  # 3.6 is exactly a fifth over 3
    ("x", date(2026, 11, 2), "competitor", ["conversion_rate", "roas"]),
    ("g", date(2026, 11, 2), "generic", []),  # under ten clicks
    ("o", date(2026, 11, 2), "other", []),  # nothing was spent
    ("o", date(2026, 11, 9), "other", []),
    ("unheard of", date(2026, 11, 2), "other", ["roas"]),
])
def test_alerts(scored, campaign, week, kind, alerts):
    assert (scored[campaign, week].kind, scored[campaign, week].alerts) == (kind, alerts)


def test_sums_of_a_week(scored):
    assert len(scored) == 8
    week = scored["k", date(2026, 11, 2)]
    assert (week.spend, week.revenue, week.roas, week.ctr, week.conversion_rate) == (20, 72, 3.6, 2, 5)
