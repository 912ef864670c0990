"""Bulk-upload tables and the writers for one run's outputs.

Uploads are written as headed CSV folders (one part file per task, so a large
upload is written in parallel), review tables as Parquet and the run summary
as one nested JSON document.  Row counts for the manifest come from
``Observation`` metrics collected during the write itself, not a second pass.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from ..functions import exprs as X


def _capitalized(c: str):
    return F.concat(F.upper(F.substring(c, 1, 1)), F.lower(F.substring(c, 2, 1 << 20)))


def keyword_upload(keyword_recs: DataFrame, campaigns: DataFrame, source_tag: str = "optimizer") -> DataFrame:
    """Rows adding each recommended keyword, all in the first campaign by file
    order ('default_campaign' when there are none)."""
    first = campaigns.agg(
        F.min_by("campaign_id", "row_id").alias("_cid"), F.min_by("campaign_name", "row_id").alias("_cname")
    )
    f = keyword_recs.crossJoin(F.broadcast(first))
    return f.select(
        "rank",
        F.coalesce("_cid", F.lit("default_campaign")).alias("campaign_id"),
        F.when(F.col("_cid").isNull(), F.lit("")).otherwise(F.col("_cname")).alias("campaign_name"),
        F.lit("").alias("ad_group_id"),
        F.concat(F.substring("keyword_text", 1, 20), F.lit("_adgroup")).alias("ad_group_name"),
        F.col("keyword_text").alias("keyword"),
        _capitalized("match_type").alias("match_type"),
        F.col("suggested_bid").alias("max_cpc"),
        F.lit("Active").alias("status"),
        F.lit("").alias("final_url"),
        F.concat(F.lit(f"source={source_tag}&score="), X.shortest("opportunity_score")).alias("custom_parameters"),
    )


def bid_upload(bid_recs: DataFrame) -> DataFrame:
    """Rows changing keyword bids; pauses are left out."""
    return bid_recs.where(F.col("action") != "pause").select(
        "rank", "keyword_id", F.col("keyword_text").alias("keyword"), "current_bid",
        F.col("recommended_bid").alias("new_bid"), F.col("bid_change_percentage").alias("bid_change_pct"),
        "action", "rationale",
    )


def negative_upload(negative_recs: DataFrame) -> DataFrame:
    """Rows adding negatives: one per affected campaign for campaign-level
    ones, one account-level row otherwise."""
    campaign_level = F.col("application_level") == "campaign"
    targets = F.when(campaign_level, F.col("affected_campaigns")).otherwise(F.array(F.lit("All")))
    f = negative_recs.select("rank", "negative_keyword", "match_type", campaign_level.alias("_c"), F.explode(targets).alias("campaign_id"))
    return f.select(
        "rank", "campaign_id",
        F.when(F.col("_c"), F.lit("")).otherwise(F.lit("Account Level")).alias("campaign_name"),
        "negative_keyword", _capitalized("match_type").alias("match_type"),
        F.when(F.col("_c"), F.lit("Campaign")).otherwise(F.lit("Account")).alias("level"),
    )


def budget_upload(budget_plan: DataFrame) -> DataFrame:
    return budget_plan.select(
        "rank", "campaign_id", "campaign_name", F.col("current_budget").alias("current_daily_budget"),
        F.col("recommended_budget").alias("recommended_daily_budget"), "budget_change",
        F.col("budget_change_percentage").alias("change_pct"), "action", "priority", "rationale",
        F.col("monthly_revenue_change").alias("expected_monthly_revenue_impact"),
    )


UPLOAD_LABELS = {
    "keyword_upload": {"campaign_id": "Campaign ID", "campaign_name": "Campaign Name", "ad_group_id": "Ad Group ID",
                       "ad_group_name": "Ad Group Name", "keyword": "Keyword", "match_type": "Match Type",
                       "max_cpc": "Max CPC", "status": "Status", "final_url": "Final URL",
                       "custom_parameters": "Custom Parameters"},
    "bid_upload": {"keyword_id": "Keyword ID", "keyword": "Keyword", "current_bid": "Current Bid", "new_bid": "New Bid",
                   "bid_change_pct": "Bid Change %", "action": "Action", "rationale": "Rationale"},
    "negative_upload": {"campaign_id": "Campaign ID", "campaign_name": "Campaign Name",
                        "negative_keyword": "Negative Keyword", "match_type": "Match Type", "level": "Level"},
    "budget_upload": {"campaign_id": "Campaign ID", "campaign_name": "Campaign Name",
                      "current_daily_budget": "Current Daily Budget", "recommended_daily_budget": "Recommended Daily Budget",
                      "budget_change": "Budget Change", "change_pct": "Change %", "action": "Action", "priority": "Priority",
                      "rationale": "Rationale", "expected_monthly_revenue_impact": "Expected Monthly Revenue Impact"},
}


def run_tag(run_time: datetime) -> str:
    return run_time.strftime("%Y%m%d_%H%M%S")


def labelled(df: DataFrame, labels: dict[str, str]) -> DataFrame:
    """Order by rank and rename columns to their sheet labels (rank dropped)."""
    ordered = df.orderBy("rank") if "rank" in df.columns else df
    return ordered.select(*[F.col(c).alias(label) for c, label in labels.items()])


def write_counted(df: DataFrame, path: str, fmt: str, name: str) -> int:
    """Write ``df`` and return its row count, measured during the write."""
    obs = Observation(name)
    observed = df.observe(obs, F.count(F.lit(1)).alias("rows"))
    writer = observed.write
    if fmt == "csv":
        writer.option("header", True).option("escape", '"').csv(path)
    elif fmt == "json":
        writer.json(path)
    else:
        writer.parquet(path)
    return int(obs.get.get("rows", 0))


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet and go on from those files."""
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def write_upload(df: DataFrame, base: str, name: str, tag: str) -> int:
    """Write an upload as headed CSV, in rank order, and return its row count."""
    return write_counted(labelled(df, UPLOAD_LABELS[name]), f"{base}/{name}_{tag}.csv", "csv", name)


def summary_document(summary: DataFrame, run_time: datetime) -> DataFrame:
    """The one-row summary as a nested document."""
    return summary.select(
        F.lit(run_time.isoformat()).alias("run_time"),
        F.struct("campaigns", "keywords", "products").alias("reports"),
        F.struct("total_spend", "total_revenue", "overall_roas").alias("account"),
        F.struct(
            F.col("keyword_recommendations").alias("keywords"), F.col("bid_recommendations").alias("bids"),
            F.col("budget_recommendations").alias("budgets"), F.col("negative_recommendations").alias("negatives"),
        ).alias("recommendations"),
        F.struct("revenue_increase", "spend_savings", "roas_improvement").alias("expected_impact"),
    ).coalesce(1)
