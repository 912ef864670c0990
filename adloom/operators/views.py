"""Cross-report views: keywords beside their campaigns, search-term
opportunities, products beside campaign keyword totals, efficiency extremes,
targeting coverage and product return bands.

Per-campaign totals are grouped before they are joined back, never computed
with a window partitioned by campaign (the catch-all campaign alone holds a
tenth of all lines).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions import exprs as X
from ..functions.ordering import with_position

BANDS = ["Poor", "Below Target", "On Target", "Star"]


def _campaign_names(campaigns: DataFrame) -> DataFrame:
    return campaigns.groupBy("campaign_id").agg(
        F.min_by("campaign_name", "row_id").alias("campaign_name"),
        F.min_by("daily_budget", "row_id").alias("daily_budget"),
    )


def campaign_keyword_performance(keywords: DataFrame, campaigns: DataFrame) -> DataFrame:
    totals = keywords.groupBy("campaign_id").agg(X.money_sum("spend").alias("_S"))
    out = keywords.join(_campaign_names(campaigns), "campaign_id", "left").join(totals, "campaign_id", "left")
    return out.select(
        "row_id", "keyword_id", "campaign_id", "campaign_name", "daily_budget", "spend",
        F.when(F.col("daily_budget") > 0, F.col("_S") / F.col("daily_budget")).alias("budget_utilization"),
        F.when(F.col("_S") > 0, F.col("spend") / F.col("_S")).alias("keyword_share_of_campaign"),
    )


def search_term_opportunities(terms: DataFrame, min_impressions: int = 100) -> DataFrame:
    """Untargeted lines with enough impressions, ranked by a volume, return
    and share score (``terms`` carry ``roas``)."""
    t = terms.where(F.col("keyword_id").isNull() & (F.col("impressions") >= min_impressions))
    t = t.withColumn(
        "opportunity_score",
        F.col("impressions") * 0.3 + F.col("roas") * 1000 * 0.4 + F.col("supplier_share") * 10 * 0.3,
    )
    ranked = with_position(t, [("opportunity_score", False), ("row_id", True)], "rank")
    return ranked.select("row_id", "search_term", "impressions", "roas", "supplier_share", "opportunity_score", "rank")


def product_campaign_matrix(products: DataFrame, keywords: DataFrame) -> DataFrame:
    totals = keywords.groupBy("campaign_id").agg(
        X.money_sum("spend").alias("spend_campaign"),
        X.money_sum("revenue").alias("revenue_campaign"),
        F.sum("clicks").cast("bigint").alias("clicks_campaign"),
        F.sum("conversions").cast("bigint").alias("conversions_campaign"),
    )
    out = products.join(totals, products["sku"] == totals["campaign_id"], "left")
    return out.select(
        "row_id", "sku",
        F.col("spend").alias("spend_product"), F.col("revenue").alias("revenue_product"),
        F.col("clicks").alias("clicks_product"), F.col("conversions").alias("conversions_product"),
        "spend_campaign", "revenue_campaign", "clicks_campaign", "conversions_campaign",
    )


def keyword_efficiency_extremes(keywords: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` highest and lowest ROAS x conversion-rate keywords
    (``keywords`` carry metrics); each side is a distributed top-k."""
    scored = keywords.select("row_id", "keyword_id", (F.col("roas") * F.col("conversion_rate")).alias("efficiency_score"))
    sides = []
    for side, score_order in (("top", F.col("efficiency_score").desc()), ("bottom", F.col("efficiency_score").asc())):
        order = [score_order, F.col("row_id").asc()]
        top = scored.orderBy(*order).limit(k)
        sides.append(top.select(
            F.lit(side).alias("side"), F.row_number().over(Window.orderBy(*order)).cast("bigint").alias("rank"),
            "row_id", "keyword_id", "efficiency_score",
        ))
    return sides[0].unionByName(sides[1])


def search_term_coverage(terms: DataFrame) -> DataFrame:
    agg = terms.agg(F.count("*").alias("total_search_terms"), F.count("keyword_id").alias("targeted_search_terms"))
    return agg.select(
        F.col("total_search_terms").cast("bigint"),
        F.col("targeted_search_terms").cast("bigint"),
        (F.col("total_search_terms") - F.col("targeted_search_terms")).cast("bigint").alias("untargeted_search_terms"),
        X.ratio("targeted_search_terms", "total_search_terms").alias("_r"),
    ).withColumn("coverage_rate", F.col("_r") * 100.0).drop("_r")


def product_roas_bands(products: DataFrame) -> DataFrame:
    """Exactly four right-closed ROAS bands (``products`` carry ``roas``)."""
    roas = F.col("roas")
    band = F.when(roas <= 1, "Poor").when(roas <= 2, "Below Target").when(roas <= 3, "On Target").otherwise("Star")
    agg = products.withColumn("band", band).groupBy("band").agg(
        F.count("*").cast("bigint").alias("products"), X.money_sum("spend").alias("spend"), X.money_sum("revenue").alias("revenue")
    )
    labels = products.sparkSession.createDataFrame([(b,) for b in BANDS], "band string")
    out = F.broadcast(labels).join(agg, "band", "left")
    return out.select(
        "band", F.coalesce("products", F.lit(0)).cast("bigint").alias("products"),
        F.coalesce("spend", F.lit(0.0)).alias("spend"), F.coalesce("revenue", F.lit(0.0)).alias("revenue"),
    )
