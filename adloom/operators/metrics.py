"""Performance ratios of campaigns, keywords, search terms and products.

Every ratio is 0 unless its denominator is positive; click-through rate,
conversion rate and ACoS are percentages, margin is a fraction.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import exprs as X


def with_campaign_metrics(campaigns: DataFrame) -> DataFrame:
    return campaigns.withColumns({
        "ctr": X.ratio("clicks", "impressions") * 100.0,
        "conversion_rate": X.ratio("conversions", "clicks") * 100.0,
        "cpc": X.ratio("total_spend", "clicks"),
    })


def campaign_metrics(campaigns: DataFrame) -> DataFrame:
    return with_campaign_metrics(campaigns).select("row_id", "campaign_id", "ctr", "conversion_rate", "cpc")


def with_keyword_metrics(keywords: DataFrame) -> DataFrame:
    return keywords.withColumns({
        "roas": X.ratio("revenue", "spend"),
        "ctr": X.ratio("clicks", "impressions") * 100.0,
        "conversion_rate": X.ratio("conversions", "clicks") * 100.0,
    })


def keyword_metrics(keywords: DataFrame) -> DataFrame:
    return with_keyword_metrics(keywords).select("row_id", "keyword_id", "roas", "ctr", "conversion_rate")


def with_search_term_metrics(terms: DataFrame) -> DataFrame:
    return terms.withColumns({
        "roas": X.ratio("revenue", "spend"),
        "ctr": X.ratio("clicks", "impressions") * 100.0,
        "is_targeted": F.col("keyword_id").isNotNull(),
    })


def search_term_metrics(terms: DataFrame) -> DataFrame:
    return with_search_term_metrics(terms).select("row_id", "search_term", "roas", "ctr", "is_targeted")


def with_product_metrics(products: DataFrame) -> DataFrame:
    margin = X.ratio(F.col("retail_price") - F.col("wholesale_cost"), "retail_price")
    return products.withColumns({
        "roas": X.ratio("revenue", "spend"),
        "margin": margin,
        "true_roas": X.ratio(F.col("revenue") * margin, "spend"),
    })


def product_metrics(products: DataFrame) -> DataFrame:
    return with_product_metrics(products).select("row_id", "sku", "roas", "margin", "true_roas")


def account_performance(campaigns: DataFrame) -> DataFrame:
    """One row of account totals and ratios of those totals (zeros when empty)."""
    totals = campaigns.agg(
        F.coalesce(X.money_sum("total_spend"), F.lit(0.0)).alias("total_spend"),
        F.coalesce(X.money_sum("revenue"), F.lit(0.0)).alias("total_revenue"),
        F.coalesce(F.sum("impressions"), F.lit(0)).cast("bigint").alias("total_impressions"),
        F.coalesce(F.sum("clicks"), F.lit(0)).cast("bigint").alias("total_clicks"),
        F.coalesce(F.sum("conversions"), F.lit(0)).cast("bigint").alias("total_conversions"),
    )
    return totals.withColumns({
        "roas": X.ratio("total_revenue", "total_spend"),
        "ctr": X.ratio("total_clicks", "total_impressions") * 100.0,
        "conversion_rate": X.ratio("total_conversions", "total_clicks") * 100.0,
        "acos": X.ratio("total_spend", "total_revenue") * 100.0,
    })
