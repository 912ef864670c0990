"""Where search terms sell, and so in which campaign each should run.

Several campaigns of an advertiser often pay for the same search.  Lines are summed
per term and campaign first, so everything after that grows with the number of such
pairs, not with the number of lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import exprs as X
from ..settings import DEFAULT, Settings
from .blocking import spelt

STOPPED = ["paused", "archived"]


def running(campaigns: DataFrame) -> DataFrame:
    return campaigns.where(~F.lower("status").isin(STOPPED))


def term_sales(terms: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Clicks, spend, revenue and return of each term in each running campaign.

    Case, punctuation and spacing don't separate terms; lines without words are left out.
    """
    lines = terms.withColumn("term", spelt("search_term")).where(F.col("term") != "")
    sums = lines.join(running(campaigns), "campaign_id", "left_semi").groupBy("term", "campaign_id").agg(
        F.sum("clicks").alias("clicks"), *[F.round(X.money_sum(c), 6).alias(c) for c in ("spend", "revenue")]
    )
    return sums.withColumn("roas", F.round(X.ratio("revenue", "spend"), 6))


def search_term_routing(terms: DataFrame, campaigns: DataFrame, s: Settings = DEFAULT) -> DataFrame:
    """The campaigns that should exclude a term because it sells well in another one, its home.

    The home is the campaign with the most revenue among those that reach the target return.
    """
    pairs = term_sales(terms, campaigns).where(F.col("clicks") >= s.routing_min_clicks)
    best = F.min(F.struct(-F.col("revenue"), "campaign_id", "roas"))
    homes = pairs.where(F.col("roas") >= s.target_roas).groupBy("term").agg(best.alias("home"))
    return pairs.where(F.col("roas") < s.poor_roas).join(homes, "term").select(
        "term", "campaign_id", "clicks", "spend", "revenue", "roas",
        F.col("home.campaign_id").alias("home_campaign_id"), F.col("home.roas").alias("home_roas"),
    )


def keyword_placement(recommended: DataFrame, terms: DataFrame, campaigns: DataFrame, s: Settings = DEFAULT) -> DataFrame:
    """The campaign for each recommended keyword: where the search term it comes from sells best.

    Campaigns with enough clicks and the target return go first, then those with more
    revenue.  Keywords whose term has no lines in a running campaign get ``default_campaign``.
    """
    new = recommended.select("rank", "keyword_text", "match_type", spelt(F.col("source_search_terms")[0]).alias("term"))
    sales = term_sales(terms, campaigns).join(new, "term", "left_semi")
    proven = (F.col("clicks") >= s.routing_min_clicks) & (F.col("roas") >= s.target_roas)
    order = F.struct((~proven).alias("unproven"), -F.col("revenue"), -F.col("clicks"), "campaign_id", "clicks", "spend", "revenue")
    best = sales.groupBy("term").agg(F.min(order).alias("best")).select(
        "term", *[F.col(f"best.{c}").alias(c) for c in ("campaign_id", "clicks", "spend", "revenue")]
    )
    names = running(campaigns).groupBy("campaign_id").agg(F.min_by("campaign_name", "row_id").alias("campaign_name"))
    placed = new.join(best, "term", "left").join(names, "campaign_id", "left")
    missing = {"campaign_id": "default_campaign", "campaign_name": "", "clicks": 0, "spend": 0.0, "revenue": 0.0}
    return placed.fillna(missing).select("rank", "keyword_text", "match_type", *missing)
