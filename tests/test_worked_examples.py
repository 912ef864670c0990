"""Hand-worked examples of each analysis on small reports built here."""

import pytest
from pyspark.sql import functions as F

from adloom.operators import bids, budgets, keywords, negatives
from adloom.operators.metrics import with_search_term_metrics
from adloom.plans.pipeline import Analyses
from rows import reports


def kw(text, bid, imp, clicks, conv, spend, rev, **extra):
    row = {"keyword_id": f"K-{text}", "keyword_text": text, "match_type": "exact", "campaign_id": "C1",
           "current_bid": str(bid), "impressions": str(imp), "clicks": str(clicks), "conversions": str(conv),
           "spend": str(spend), "revenue": str(rev)}
    row.update(extra)
    return row


def test_bid_recommendations_example(spark):
    r = reports(spark, keyword_report=[
        kw("oak table", 1.00, 2000, 100, 5, 80, 600),
        kw("floor lamp", 2.00, 5000, 80, 1, 160, 96),
        kw("wool rug", 1.00, 4000, 120, 0, 90, 0),
        kw("desk", 1.00, 2000, 1, 0, 0.50, 0),
        kw("mirror", 1.00, 9, 0, 0, 0, 0),
    ], campaign_report=[{"campaign_id": "C1", "campaign_name": "Main"}])
    rows = {x.keyword_text: x for x in bids.bid_recommendations(r.keywords, r.campaigns).collect()}
    assert set(rows) == {"oak table", "floor lamp", "wool rug", "desk"}
    oak = rows["oak table"]
    assert (oak.action, oak.recommended_bid, oak.bid_change_percentage) == ("increase", 1.3, 30.0)
    assert oak.revenue_change == pytest.approx(131.4) and oak.spend_change == pytest.approx(78.47, abs=0.01)
    assert oak.rationale == "ROAS 7.5x exceeds target; High conversion rate 5.0%"
    assert oak.campaign_name == "Main"
    lamp = rows["floor lamp"]
    assert (lamp.action, lamp.recommended_bid, lamp.bid_change_percentage) == ("decrease", 1.4, -30.0)
    assert lamp.revenue_change == pytest.approx(-19.296)
    assert lamp.rationale == "ROAS 0.6x below target; ACoS 166.7% exceeds target"
    rug = rows["wool rug"]
    assert (rug.action, rug.recommended_bid, rug.spend_savings) == ("pause", 0.0, 3.0)
    assert rug.rationale == "No conversions. 120 clicks, $90.00 spent"
    assert rows["desk"].rationale == "CTR too low. 1 clicks, $0.50 spent"
    order = [x.keyword_text for x in sorted(rows.values(), key=lambda x: x["rank"])]
    assert order == ["oak table", "floor lamp", "wool rug", "desk"]


def test_peer_median_bid_example(spark):
    r = reports(spark, keyword_report=[kw("bed frame", 1, 500, 5, 0, 1, 0), kw("daybed", 2, 500, 5, 0, 1, 0),
                                       kw("BED rail", 4, 500, 5, 0, 1, 0)])
    got = {x.keyword_id: x.peer_median_bid for x in bids.peer_median_bid(r.keywords).collect()}
    assert got == {"K-bed frame": 3.0, "K-daybed": None, "K-BED rail": 1.5}


def test_peer_median_bid_matches_self_join(spark):
    texts = ["bed frame", "daybed", "BED rail", "sofa bed", "bed", "oak bed", "table", "side table", "tab", "a"]
    rows = [kw(t, b, imp, 1, 0, 1, 0) for t, b, imp in zip(texts, [1, 2, 4, 3, 5, 2.5, 1, 7, 3, 9],
                                                           [500, 50, 900, 101, 100, 300, 700, 800, 200, 400])]
    r = reports(spark, keyword_report=rows)
    got = {x.keyword_id: x.peer_median_bid for x in bids.peer_median_bid(r.keywords).collect()}
    for t in texts:
        w = t.split()[0].lower()
        peers = sorted(b for (t2, b, imp) in [(x["keyword_text"], float(x["current_bid"]), int(x["impressions"])) for x in rows]
                       if t2 != t and imp > 100 and w in t2.lower())
        want = None
        if peers:
            n = len(peers)
            want = peers[n // 2] if n % 2 else (peers[n // 2 - 1] + peers[n // 2]) / 2
        assert got[f"K-{t}"] == want, t


def camp(cid, budget, spend, imp, clicks, conv, rev, roas):
    return {"campaign_id": cid, "campaign_name": f"Campaign {cid}", "daily_budget": str(budget), "spend": str(spend),
            "impressions": str(imp), "clicks": str(clicks), "conversions": str(conv), "revenue": str(rev), "roas": str(roas)}


def test_budget_example(spark):
    r = reports(spark, campaign_report=[
        camp("C1", 100, 2910, 100000, 2000, 60, 14550, 5),
        camp("C2", 100, 1500, 50000, 1000, 20, 3000, 2),
        camp("C3", 50, 300, 50000, 150, 0, 0, 0),
    ])
    plan = {x.campaign_id: x for x in budgets.budget_plan(r.campaigns, r.keywords).collect()}
    c1, c2, c3 = plan["C1"], plan["C2"], plan["C3"]
    assert (c1.recommended_budget, c1.priority, c1["rank"]) == (180.0, 1, 1)
    assert c1.revenue_change == pytest.approx(450.0)
    assert c1.rationale == ("Strong ROAS 5.0x; Hitting budget cap (97% utilization); "
                            "99% impression share opportunity; High conversion rate 3.0%")
    assert (c2.recommended_budget, c2.priority) == (123.28, 3)
    assert c2.rationale == "Testing scale: ROAS 2.0x, 100% impression share opportunity"
    assert (c3.action, c3.recommended_budget, c3.priority) == ("pause", 0.0, 5)
    assert c3.rationale == "Low ROAS 0.0x; No conversions from 150 clicks; Low budget utilization 20%; Poor CTR 0.30%"
    capped = budgets.apply_budget_constraint(budgets.budget_recommendations(budgets.budget_plan(r.campaigns, r.keywords)), 200.0)
    got = {x.campaign_id: x.recommended_budget for x in capped.collect()}
    assert got == {"C1": 152.76, "C2": 115.35, "C3": 0.0}


def term(text, imp, clicks, conv, spend, rev, share, campaign="C1", keyword=None):
    return {"search_term": text, "keyword_id": keyword, "campaign_id": campaign, "impressions": str(imp), "clicks": str(clicks),
            "conversions": str(conv), "spend": str(spend), "revenue": str(rev), "supplier_share": str(share),
            "report_date": "2026-10-05", "loaded_at": None}


def test_keyword_expansion_example(spark):
    r = reports(spark, search_term_report=[term("round dining table", 2000, 50, 2, 40, 200, 10)])
    recs = Analyses(r).keyword_recommendations.collect()
    got = {(x.match_type, x.keyword_text): (x.suggested_bid, x.expected_impressions, x.expected_roas, x.opportunity_score) for x in recs}
    assert got == {
        ("broad", "round"): (0.74, 3000, 4.5, 156.0), ("broad", "round dining"): (0.74, 3000, 4.5, 156.0),
        ("broad", "table"): (0.74, 3000, 4.5, 156.0),
        ("phrase", "dining table"): (0.92, 1200, 5.0, 126.67), ("phrase", "round dining"): (0.92, 1200, 5.0, 126.67),
        ("exact", "round dining table"): (1.1, 600, 5.0, 114.67),
    }
    assert [x.source_search_terms for x in recs][0] == ["round dining table"]


def test_volume_seeds_accepted_in_file_order(spark):
    rows = [term(t, 1000, 0, 0, 0, 0, 5) for t in ["round dining table", "dining table", "dining"]]
    r = reports(spark, search_term_report=rows)
    e = Analyses(r).expansion
    assert sorted(x.search_term for x in e.accepted.collect()) == ["dining", "round dining table"]


def test_negative_recommendations_example(spark):
    r = reports(spark, search_term_report=[
        term("cheap sofa", 900, 60, 0, 35, 0, 10, "C1"),
        term("discount rug", 900, 5, 0, 4, 0, 10, "C2"),
        term("IKEA desk", 900, 2, 0, 1, 0, 10, "C2"),
    ])
    recs = negatives.negative_recommendations(with_search_term_metrics(r.search_terms)).orderBy("rank").collect()
    got = [(x.negative_keyword, x.match_type, x.application_level, x.wasted_spend, x.wasted_clicks, x.confidence_score) for x in recs]
    assert got == [
        ("cheap", "phrase", "account", 74.0, 125, 0.9),
        ("cheap sofa", "exact", "account", 35.0, 60, 0.95),
        ("sofa", "phrase", "campaign", 35.0, 60, 0.7),
        ("IKEA", "phrase", "account", 1.0, 2, 1.0),
    ]


def test_search_term_tokens_keep_repeats_and_accents(spark):
    r = reports(spark, search_term_report=[term("décor with 2024 sofa sofa", 10, 0, 0, 0, 0, 0)])
    got = [x.token for x in negatives.search_term_tokens(r.search_terms).orderBy("pos").collect()]
    assert got == ["décor", "sofa", "sofa"]


def test_volume_percentile_averages_ties(spark):
    prods = [{"sku": f"S{i}", "revenue": str(v), "clicks": "0"} for i, v in enumerate([10, 20, 20, 40])]
    r = reports(spark, product_report=prods)
    got = [x.volume_percentile for x in Analyses(r).product_frame.orderBy("row_id").collect()]
    assert got == [25.0, 62.5, 62.5, 100.0]


def test_median_cpc_default_without_clicks(spark):
    r = reports(spark, keyword_report=[kw("lamp", 1, 10, 0, 0, 0, 0)])
    assert keywords.median_keyword_cpc(r.keywords).collect()[0].median_cpc == 1.5
