"""Validation and repair of typed reports.

Each ``validate_*`` returns ``(repaired, findings)``.  Downstream analyses read
the repaired table; findings have the columns
``entity, row_id, key, severity, rule, message`` with one row per broken rule
per row.  Any finding of severity ``error`` stops a run (``validation_report``).

"Earlier row" rules (repeated ids) are decided with a per-id minimum of
``row_id`` rather than a window partitioned by id, so an id shared by a large
share of rows is pre-aggregated before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.ordering import with_position
from ..sources.reports import _finding, findings_from


def _mark_repeats(df: DataFrame, key: str) -> DataFrame:
    """Add ``_repeat``: true when an earlier row (smaller row_id) has the same key."""
    first = df.groupBy(key).agg(F.min("row_id").alias("_first_row"))
    return df.join(first, key, "left").withColumn("_repeat", F.col("row_id") > F.col("_first_row")).drop("_first_row")


def _positions_of_repeats(df: DataFrame) -> DataFrame:
    """Add ``_p``, the 0-based position by row_id, for rows that repeat a key."""
    pos = with_position(df.select("row_id"), [("row_id", True)], "_p", base=0)
    repeats = df.where("_repeat").select("row_id")
    return df.join(pos.join(repeats, "row_id"), "row_id", "left")


def validate_campaigns(campaigns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Repeated ids get '<id>_<position>', clicks are capped at impressions and
    conversions at the capped clicks."""
    marked = _positions_of_repeats(_mark_repeats(campaigns, "campaign_id"))
    cid = F.col("campaign_id")
    capped_clicks = F.least(F.col("clicks"), F.col("impressions"))
    checks = [
        _finding("campaign", cid, "error", "empty_id", F.lit("Campaign id is empty"), cid == ""),
        _finding("campaign", cid, "warning", "duplicate_id",
                 F.concat(F.lit("Repeated campaign id renamed to "), cid, F.lit("_"), F.col("_p").cast("string")),
                 F.col("_repeat")),
        _finding("campaign", cid, "warning", "spend_without_revenue",
                 F.lit("Spend without revenue"), (F.col("total_spend") > 0) & (F.col("revenue") == 0)),
        _finding("campaign", cid, "warning", "clicks_exceed_impressions",
                 F.lit("Clicks exceed impressions; clicks set to impressions"),
                 F.col("clicks") > F.col("impressions")),
        _finding("campaign", cid, "warning", "conversions_exceed_clicks",
                 F.lit("Conversions exceed clicks; conversions set to clicks"),
                 F.col("conversions") > capped_clicks),
    ]
    findings = findings_from(marked, checks)
    repaired = marked.select(
        "row_id",
        F.when(F.col("_repeat"), F.concat(cid, F.lit("_"), F.col("_p").cast("string"))).otherwise(cid).alias("campaign_id"),
        "campaign_name", "status", "daily_budget", "total_spend", "impressions",
        capped_clicks.alias("clicks"),
        F.least(F.col("conversions"), capped_clicks).alias("conversions"),
        "revenue", "roas",
    )
    return repaired, findings


def validate_keywords(keywords: DataFrame) -> DataFrame:
    """Findings for typed keywords; nothing is repaired."""
    marked = _mark_repeats(keywords, "keyword_id")
    kid = F.col("keyword_id")
    checks = [
        _finding("keyword", kid, "error", "empty_id", F.lit("Keyword id is empty"), kid == ""),
        _finding("keyword", kid, "error", "duplicate_id", F.lit("Keyword id repeats an earlier row"), F.col("_repeat")),
        _finding("keyword", kid, "warning", "invalid_bid", F.lit("Bid is not positive"), F.col("current_bid") <= 0),
        _finding("keyword", kid, "warning", "invalid_match_type",
                 F.concat(F.lit("Unknown match type '"), F.col("match_type"), F.lit("'")),
                 ~F.col("match_type").isin("exact", "phrase", "broad")),
        _finding("keyword", kid, "warning", "impressions_without_clicks",
                 F.lit("Over 1000 impressions without clicks"),
                 (F.col("impressions") > 1000) & (F.col("clicks") == 0)),
    ]
    return findings_from(marked, checks)


def validate_search_terms(terms: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Share is capped at 100; clicks without impressions get 10 impressions per click."""
    imp = F.when((F.col("clicks") > 0) & (F.col("impressions") == 0), F.col("clicks") * 10).otherwise(F.col("impressions"))
    term = F.col("search_term")
    checks = [
        _finding("search_term", term, "warning", "share_over_100", F.lit("Share above 100 capped"), F.col("supplier_share") > 100),
        _finding("search_term", term, "warning", "clicks_without_impressions",
                 F.lit("Clicks without impressions; impressions estimated"),
                 (F.col("clicks") > 0) & (F.col("impressions") == 0)),
        _finding("search_term", term, "warning", "impressions_without_clicks",
                 F.lit("Over 1000 impressions without clicks"), (imp > 1000) & (F.col("clicks") == 0)),
    ]
    findings = findings_from(terms, checks)
    repaired = terms.withColumn("impressions", imp.cast("bigint")).withColumn(
        "supplier_share", F.least(F.col("supplier_share"), F.lit(100.0))
    )
    return repaired, findings


def validate_products(products: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Repeated SKUs get '<sku>_<position>'; a retail price at or below cost
    becomes 1.5 x cost."""
    marked = _positions_of_repeats(_mark_repeats(products, "sku"))
    sku = F.col("sku")
    below = (F.col("wholesale_cost") >= F.col("retail_price")) & (F.col("retail_price") > 0)
    checks = [
        _finding("product", sku, "error", "empty_sku", F.lit("SKU is empty"), sku == ""),
        _finding("product", sku, "warning", "duplicate_sku",
                 F.concat(F.lit("Repeated SKU renamed to "), sku, F.lit("_"), F.col("_p").cast("string")),
                 F.col("_repeat")),
        _finding("product", sku, "warning", "price_below_cost", F.lit("Retail price at or below wholesale cost"), below),
        _finding("product", sku, "warning", "out_of_stock", F.lit("Out of stock"), F.col("inventory_level") == 0),
    ]
    findings = findings_from(marked, checks)
    repaired = marked.select(
        "row_id",
        F.when(F.col("_repeat"), F.concat(sku, F.lit("_"), F.col("_p").cast("string"))).otherwise(sku).alias("sku"),
        "product_name", "wholesale_cost",
        F.when(below & (F.col("wholesale_cost") > 0), F.col("wholesale_cost") * 1.5)
        .otherwise(F.col("retail_price")).alias("retail_price"),
        "impressions", "clicks", "conversions", "spend", "revenue", "inventory_level",
    )
    return repaired, findings


def validate_cross_references(campaigns: DataFrame, keywords: DataFrame, terms: DataFrame) -> DataFrame:
    """Warnings for non-empty references to campaigns or keywords that do not exist."""
    camp_ids = campaigns.select("campaign_id").distinct()
    kw_ids = keywords.select("keyword_id").distinct()

    def orphans(df: DataFrame, entity: str, col: str, targets: DataFrame, rule: str, what: str) -> DataFrame:
        refs = df.where(F.col(col).isNotNull() & (F.col(col) != "")).select("row_id", col)
        missing = refs.join(targets.withColumnRenamed(targets.columns[0], col), col, "left_anti")
        return missing.select(
            F.lit(entity).alias("entity"), "row_id", F.col(col).alias("key"), F.lit("warning").alias("severity"),
            F.lit(rule).alias("rule"), F.concat(F.lit(f"Unknown {what} "), F.col(col)).alias("message"),
        )

    return (
        orphans(keywords, "keyword", "campaign_id", camp_ids, "unknown_campaign", "campaign")
        .unionByName(orphans(terms, "search_term", "campaign_id", camp_ids, "unknown_campaign", "campaign"))
        .unionByName(orphans(terms, "search_term", "keyword_id", kw_ids, "unknown_keyword", "keyword"))
    )


def validation_report(findings: list[DataFrame]) -> DataFrame:
    """Finding counts per (entity, severity, rule)."""
    allf = findings[0]
    for f in findings[1:]:
        allf = allf.unionByName(f)
    return allf.groupBy("entity", "severity", "rule").agg(F.count("*").cast("bigint").alias("findings"))


def has_errors(findings: DataFrame) -> bool:
    """True when any finding is an error (the run must stop)."""
    return not findings.where(F.col("severity") == "error").isEmpty()
