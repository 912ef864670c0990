"""Summary and review tables built from the recommendation tables.

These are the tables behind the run summary, the review sheets people approve
from, and the dashboard panels.  Each reads whole recommendation tables and
reduces them with aggregates or distributed top-k; only bounded results (one
summary row, at most a few dozen highlight rows) are ever small.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions import exprs as X
from ..settings import DEFAULT, Settings


def _sum0(c: str) -> Column:
    return F.coalesce(X.money_sum(c), F.lit(0.0))


def expected_impact(bid_recs: DataFrame, budget_plan: DataFrame, negative_recs: DataFrame) -> DataFrame:
    """One row: revenue gain from bid and budget changes, spend savings from
    negatives (as merged), and a zero ROAS improvement."""
    bids = bid_recs.agg(_sum0("revenue_change").alias("_b"))
    budgets = budget_plan.agg(_sum0("monthly_revenue_change").alias("_u"))
    negs = negative_recs.agg(_sum0("wasted_spend").alias("spend_savings"))
    return bids.crossJoin(budgets).crossJoin(negs).select(
        (F.col("_b") + F.col("_u")).alias("revenue_increase"),
        "spend_savings",
        F.lit(0.0).alias("roas_improvement"),
    )


def optimization_summary(
    campaigns: DataFrame, keywords: DataFrame, products: DataFrame, keyword_recs: DataFrame,
    bid_recs: DataFrame, budget_recs: DataFrame, negative_recs: DataFrame, impact: DataFrame,
) -> DataFrame:
    """One row of report sizes, account totals, recommendation counts and impact."""
    camp = campaigns.agg(
        F.count("*").cast("bigint").alias("campaigns"), _sum0("total_spend").alias("total_spend"), _sum0("revenue").alias("total_revenue")
    )

    def n(df: DataFrame, name: str) -> DataFrame:
        return df.agg(F.count("*").cast("bigint").alias(name))

    out = (
        camp.crossJoin(n(keywords, "keywords")).crossJoin(n(products, "products"))
        .crossJoin(n(keyword_recs, "keyword_recommendations")).crossJoin(n(bid_recs, "bid_recommendations"))
        .crossJoin(n(budget_recs, "budget_recommendations")).crossJoin(n(negative_recs, "negative_recommendations"))
        .crossJoin(impact)
    )
    return out.select(
        "campaigns", "keywords", "products", "total_spend", "total_revenue",
        X.ratio("total_revenue", "total_spend").alias("overall_roas"),
        "keyword_recommendations", "bid_recommendations", "budget_recommendations", "negative_recommendations",
        "revenue_increase", "spend_savings", "roas_improvement",
    )


def recommendation_rollup(keyword_recs: DataFrame, bid_recs: DataFrame, negative_recs: DataFrame, budget_recs: DataFrame) -> DataFrame:
    """Four lines: recommendation kind, count, impact text and priority."""
    kw = keyword_recs.agg(F.count("*").alias("n")).select(
        F.lit("New Keywords").alias("type"), "n", F.lit("Expand keyword coverage").alias("impact"), F.lit("High").alias("priority"))
    bid = bid_recs.agg(F.count("*").alias("n"), _sum0("revenue_change").alias("x")).select(
        F.lit("Bid Adjustments").alias("type"), "n",
        F.concat(F.lit("$"), X.fmt_grouped("x", 2), F.lit(" monthly revenue")).alias("impact"), F.lit("High").alias("priority"))
    neg = negative_recs.agg(F.count("*").alias("n"), _sum0("wasted_spend").alias("y")).select(
        F.lit("Negative Keywords").alias("type"), "n",
        F.concat(F.lit("$"), X.fmt_grouped("y", 2), F.lit(" spend savings")).alias("impact"), F.lit("Medium").alias("priority"))
    bud = budget_recs.agg(F.count("*").alias("n")).select(
        F.lit("Budget Reallocation").alias("type"), "n", F.lit("Optimize spend distribution").alias("impact"), F.lit("Medium").alias("priority"))
    out = kw.unionByName(bid).unionByName(neg).unionByName(bud)
    return out.select("type", F.col("n").cast("bigint").alias("recommendations"), "impact", "priority")


def keyword_review(keyword_recs: DataFrame) -> DataFrame:
    return keyword_recs.select(
        "rank", F.col("keyword_text").alias("keyword"), "match_type", "suggested_bid", "expected_roas", "opportunity_score",
        F.array_join(F.slice("source_search_terms", 1, 3), ", ").alias("source_search_terms"),
    )


def bid_review(bid_recs: DataFrame) -> DataFrame:
    return bid_recs.select(
        "rank", "keyword_id", F.col("keyword_text").alias("keyword"), "current_bid", "recommended_bid",
        F.col("bid_change_percentage").alias("change_pct"), "action",
        F.when(F.col("action") == "pause", F.lit(0.0)).otherwise(F.col("revenue_change")).alias("expected_revenue_impact"),
    )


def negative_review(negative_recs: DataFrame) -> DataFrame:
    return negative_recs.select(
        "rank", "negative_keyword", F.lower("match_type").alias("match_type"), F.col("application_level").alias("level"),
        "wasted_spend", F.size("affected_campaigns").cast("int").alias("campaigns_affected"),
        F.col("confidence_score").alias("confidence"),
    )


def budget_review(budget_plan: DataFrame) -> DataFrame:
    return budget_plan.select(
        "rank", F.col("campaign_name").alias("campaign"), "current_budget", "recommended_budget",
        F.col("budget_change_percentage").alias("change_pct"), "priority",
        F.col("monthly_revenue_change").alias("expected_impact"),
    )


REVIEW_LABELS = {
    "keyword_review": {"keyword": "Keyword", "match_type": "Match Type", "suggested_bid": "Suggested Bid",
                       "expected_roas": "Expected ROAS", "opportunity_score": "Opportunity Score",
                       "source_search_terms": "Source Search Terms"},
    "bid_review": {"keyword_id": "Keyword ID", "keyword": "Keyword", "current_bid": "Current Bid",
                   "recommended_bid": "Recommended Bid", "change_pct": "Change %", "action": "Action",
                   "expected_revenue_impact": "Expected Revenue Impact"},
    "negative_review": {"negative_keyword": "Negative Keyword", "match_type": "Match Type", "level": "Level",
                        "wasted_spend": "Wasted Spend", "campaigns_affected": "Campaigns Affected", "confidence": "Confidence"},
    "budget_review": {"campaign": "Campaign", "current_budget": "Current Budget", "recommended_budget": "Recommended Budget",
                      "change_pct": "Change %", "priority": "Priority", "expected_impact": "Expected Impact"},
}


def roas_vs_target(campaigns: DataFrame, n: int = 10, s: Settings = DEFAULT) -> DataFrame:
    """Overall ROAS and its gap to the target beside the first ``n`` campaigns."""
    T = s.target_roas
    overall = campaigns.agg(_sum0("revenue").alias("_r"), _sum0("total_spend").alias("_s")).select(
        X.ratio("_r", "_s").alias("overall_roas")
    )
    order = [F.col("row_id").asc()]
    first = campaigns.orderBy(*order).limit(n)
    first = first.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("position"), "row_id", "campaign_name", "roas")
    return first.crossJoin(F.broadcast(overall)).select(
        "position", "row_id", "campaign_name", "roas", "overall_roas",
        F.lit(float(T)).alias("target_roas"), ((F.col("overall_roas") - T) / T).alias("relative_gap"),
    )


def revenue_impact_forecast(impact: DataFrame, weeks: int = 12) -> DataFrame:
    """Cumulative weekly revenue forecast from the expected revenue increase."""
    w = impact.select(F.col("revenue_increase").alias("_R"), F.explode(F.sequence(F.lit(1), F.lit(weeks))).alias("week"))
    w = w.withColumn("weekly_impact", F.col("_R") / 4 * F.pow(F.lit(1.1), F.col("week") / 4.0))
    # at most ``weeks`` rows: a single-task window is fine
    cum = Window.orderBy("week").rowsBetween(Window.unboundedPreceding, 0)
    return w.select(F.col("week").cast("int"), "weekly_impact", F.sum("weekly_impact").over(cum).alias("cumulative_revenue"))


def top_opportunities(keyword_recs: DataFrame, product_recs: DataFrame, keywords: int = 5, products: int = 3) -> DataFrame:
    kw = keyword_recs.where(F.col("rank") <= keywords).select(
        F.col("rank").cast("int").alias("position"), F.lit("New Keyword").alias("type"),
        F.col("keyword_text").alias("opportunity"),
        F.concat(F.lit("Score: "), X.fmt("opportunity_score", 1)).alias("impact"),
        F.concat(F.lit("Add as "), F.col("match_type")).alias("action"),
    )
    n_kw = keyword_recs.where(F.col("rank") <= keywords).agg(F.count("*").cast("int").alias("_k"))
    pr = product_recs.where(F.col("rank") <= products).crossJoin(n_kw).select(
        (F.col("rank").cast("int") + F.col("_k")).alias("position"), F.lit("Product").alias("type"),
        F.substring("product_name", 1, 30).alias("opportunity"),
        F.concat(F.lit("Tier: "), F.col("current_tier")).alias("impact"),
        F.substring("recommended_action", 1, 30).alias("action"),
    )
    return kw.unionByName(pr)


def _money(c: str) -> Column:
    return F.concat(F.lit("$"), X.fmt(c, 2))


def _signed(c: str) -> Column:
    return F.concat(F.when(F.col(c) >= 0, F.lit("+")).otherwise(F.lit("")), X.fmt(c, 1), F.lit("%"))


def report_highlights(keyword_recs: DataFrame, bid_recs: DataFrame, budget_plan: DataFrame, negative_recs: DataFrame) -> DataFrame:
    """Detailed-report sections: the leading 20 keyword, 20 bid, 15 budget and
    20 negative recommendations, with money as $x.xx and changes as +x.x%."""
    kw = keyword_recs.where(F.col("rank") <= 20).select(
        F.lit("keywords").alias("section"), "rank", F.col("keyword_text").alias("item"),
        F.col("match_type").alias("detail"), _money("suggested_bid").alias("amount"),
        X.fmt("opportunity_score", 1).alias("change"), "rationale",
    )
    bid = bid_recs.where(F.col("rank") <= 20).select(
        F.lit("bids").alias("section"), "rank", F.col("keyword_text").alias("item"), F.col("action").alias("detail"),
        F.concat(_money("current_bid"), F.lit(" -> "), _money("recommended_bid")).alias("amount"),
        _signed("bid_change_percentage").alias("change"), "rationale",
    )
    bud = budget_plan.where(F.col("rank") <= 15).select(
        F.lit("budgets").alias("section"), "rank", F.col("campaign_name").alias("item"), F.col("action").alias("detail"),
        F.concat(_money("current_budget"), F.lit(" -> "), _money("recommended_budget")).alias("amount"),
        _signed("budget_change_percentage").alias("change"), "rationale",
    )
    neg = negative_recs.where(F.col("rank") <= 20).select(
        F.lit("negatives").alias("section"), "rank", F.col("negative_keyword").alias("item"),
        F.concat_ws(" / ", "match_type", "application_level").alias("detail"), _money("wasted_spend").alias("amount"),
        X.fmt("confidence_score", 2).alias("change"), "rationale",
    )
    return kw.unionByName(bid).unionByName(bud).unionByName(neg)


def executive_dashboard(
    roas_target: DataFrame, coverage: DataFrame, bands: DataFrame, forecast: DataFrame, opportunities: DataFrame
) -> DataFrame:
    """The dashboard panels as one long table: panel, position, label, value, detail."""
    rt = roas_target.select(
        F.lit("roas_vs_target").alias("panel"), "position", F.col("campaign_name").alias("label"),
        F.col("roas").alias("value"),
        F.concat(F.lit("overall "), X.fmt("overall_roas", 2), F.lit(" vs target "), X.fmt("target_roas", 1)).alias("detail"),
    )
    cov = coverage.select(
        F.explode(F.array(
            F.struct(F.lit(1).alias("position"), F.lit("Targeted").alias("label"), F.col("targeted_search_terms").cast("double").alias("value")),
            F.struct(F.lit(2).alias("position"), F.lit("Untargeted").alias("label"), F.col("untargeted_search_terms").cast("double").alias("value")),
        )).alias("p"), "coverage_rate",
    ).select(F.lit("search_term_coverage").alias("panel"), "p.position", "p.label", "p.value",
             F.concat(X.fmt("coverage_rate", 1), F.lit("% covered")).alias("detail"))
    order = F.when(F.col("band") == "Poor", 1).when(F.col("band") == "Below Target", 2).when(F.col("band") == "On Target", 3).otherwise(4)
    bd = bands.select(F.lit("product_roas_bands").alias("panel"), order.alias("position"), F.col("band").alias("label"),
                      F.col("products").cast("double").alias("value"),
                      F.concat(F.lit("spend $"), X.fmt("spend", 2), F.lit(", revenue $"), X.fmt("revenue", 2)).alias("detail"))
    fc = forecast.select(F.lit("revenue_forecast").alias("panel"), F.col("week").alias("position"),
                         F.concat(F.lit("Week "), F.col("week").cast("string")).alias("label"),
                         F.col("cumulative_revenue").alias("value"),
                         F.concat(F.lit("weekly $"), X.fmt("weekly_impact", 2)).alias("detail"))
    op = opportunities.select(F.lit("top_opportunities").alias("panel"), "position", F.col("opportunity").alias("label"),
                              F.lit(None).cast("double").alias("value"),
                              F.concat_ws(" | ", "type", "impact", "action").alias("detail"))
    out = rt.unionByName(cov).unionByName(bd).unionByName(fc).unionByName(op)
    return out.select("panel", F.col("position").cast("int"), "label", "value", "detail")
