"""The full optimization run: raw reports in; findings, repaired tables,
recommendations, uploads, review tables and a JSON summary out.

Order of work:

1. Load and type the reports (staged once as Parquet), validate and repair.
   Findings are always written; any error stops the run there.
2. The five analyses run independently over the repaired tables and each
   recommendation table is written once.
3. Uploads, review tables and the summary are derived from the *written*
   recommendation tables, so no analysis is computed twice.
"""

from __future__ import annotations

from datetime import datetime
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import bids, budgets, negatives, products
from ..operators.keywords import Expansion
from ..operators.metrics import with_search_term_metrics
from ..operators.quality import has_errors
from . import exports as E
from . import reports as R
from .context import Reports

SUMMARY_SCHEMA = (
    "campaigns bigint, keywords bigint, products bigint, total_spend double, total_revenue double, "
    "overall_roas double, keyword_recommendations bigint, bid_recommendations bigint, "
    "budget_recommendations bigint, negative_recommendations bigint, revenue_increase double, "
    "spend_savings double, roas_improvement double"
)
MANIFEST_SCHEMA = "output string, format string, rows bigint"


class Analyses:
    """The five analyses over one validated report set."""

    def __init__(self, reports: Reports):
        self.r = reports
        self.s = reports.settings

    @cached_property
    def terms(self) -> DataFrame:
        return with_search_term_metrics(self.r.search_terms)

    @cached_property
    def expansion(self) -> Expansion:
        return Expansion(
            self.terms, self.r.keywords, self.s, stage=self.r.staged
        )

    @cached_property
    def keyword_recommendations(self) -> DataFrame:
        return self.expansion.recommendations()

    @cached_property
    def bid_recommendations(self) -> DataFrame:
        return bids.bid_recommendations(self.r.keywords, self.r.campaigns, self.s)

    @cached_property
    def budget_plan(self) -> DataFrame:
        return budgets.budget_plan(self.r.campaigns, self.r.keywords, self.s)

    @cached_property
    def negative_recommendations(self) -> DataFrame:
        return negatives.negative_recommendations(self.terms, self.s)

    @cached_property
    def product_frame(self) -> DataFrame:
        return products.product_frame(self.r.products, self.s)

    @cached_property
    def product_plan(self) -> DataFrame:
        return products.product_plan(self.product_frame, self.s)

    def store(self, *names: str) -> Analyses:
        """Write these results, so that several later uses don't compute them again."""
        for name in names:
            setattr(self, name, self.r.staged(name, getattr(self, name)))
        return self

    def impact(self) -> DataFrame:
        return R.expected_impact(self.bid_recommendations, self.budget_plan, self.negative_recommendations)

    def summary(self) -> DataFrame:
        return R.optimization_summary(
            self.r.campaigns, self.r.keywords, self.r.products, self.keyword_recommendations,
            self.bid_recommendations, self.budget_plan, self.negative_recommendations, self.impact(),
        )


def write_outputs(
    spark: SparkSession, results: dict[str, DataFrame], campaigns: DataFrame, out_dir: str, run_time: datetime,
    source_tag: str = "optimizer",
) -> DataFrame:
    """Write the uploads (only for non-empty recommendation kinds), the review
    tables and the summary; return the manifest ``output, format, rows``.

    ``results`` holds ``keyword_recommendations``, ``bid_recommendations``,
    ``budget_plan``, ``negative_recommendations`` and ``summary``.
    """
    tag = E.run_tag(run_time)
    base = out_dir.rstrip("/")
    kw, bid, bud, neg = (results[k] for k in ["keyword_recommendations", "bid_recommendations", "budget_plan", "negative_recommendations"])
    manifest = []
    uploads = [
        ("keyword_upload", kw, lambda: E.keyword_upload(kw, campaigns, source_tag)),
        ("bid_upload", bid, lambda: E.bid_upload(bid)),
        ("negative_upload", neg, lambda: E.negative_upload(neg)),
        ("budget_upload", bud, lambda: E.budget_upload(bud)),
    ]
    for name, source, build in uploads:
        if source.isEmpty():
            continue
        rows = E.write_upload(build(), base, name, tag)
        manifest.append((name, "csv", rows))
    reviews = {
        "keyword_review": R.keyword_review(kw),
        "bid_review": R.bid_review(bid),
        "negative_review": R.negative_review(neg),
        "budget_review": R.budget_review(bud),
        "recommendation_rollup": R.recommendation_rollup(kw, bid, neg, bud),
    }
    for name, df in reviews.items():
        rows = E.write_counted(df, f"{base}/{name}_{tag}", "table", name)
        manifest.append((name, "table", rows))
    summary = results["summary"]
    rows = E.write_counted(E.summary_document(summary, run_time), f"{base}/optimization_summary_{tag}.json", "json", "optimization_summary")
    manifest.append(("optimization_summary", "json", rows))
    return spark.createDataFrame(manifest, MANIFEST_SCHEMA)


def read_summary(spark: SparkSession, path: str) -> DataFrame:
    """Flatten a written JSON summary back to the one-row summary table.  The
    row is taken into the result (one row), so a later run writing the same
    folder cannot change an earlier result."""
    doc = spark.read.json(path)
    flat = doc.select(
        F.col("reports.campaigns").cast("bigint").alias("campaigns"),
        F.col("reports.keywords").cast("bigint").alias("keywords"),
        F.col("reports.products").cast("bigint").alias("products"),
        F.col("account.total_spend").cast("double").alias("total_spend"),
        F.col("account.total_revenue").cast("double").alias("total_revenue"),
        F.col("account.overall_roas").cast("double").alias("overall_roas"),
        F.col("recommendations.keywords").cast("bigint").alias("keyword_recommendations"),
        F.col("recommendations.bids").cast("bigint").alias("bid_recommendations"),
        F.col("recommendations.budgets").cast("bigint").alias("budget_recommendations"),
        F.col("recommendations.negatives").cast("bigint").alias("negative_recommendations"),
        F.col("expected_impact.revenue_increase").cast("double").alias("revenue_increase"),
        F.col("expected_impact.spend_savings").cast("double").alias("spend_savings"),
        F.col("expected_impact.roas_improvement").cast("double").alias("roas_improvement"),
    )
    return spark.createDataFrame(flat.collect(), SUMMARY_SCHEMA)


#: Columns of each kind of recommendation that make up a change: item, action, current and recommended value.
CHANGES = {
    "keyword": ("keyword_recommendations", "keyword_text", "match_type", None, "suggested_bid"),
    "bid": ("bid_recommendations", "keyword_id", "action", "current_bid", "recommended_bid"),
    "budget": ("budget_plan", "campaign_id", "action", "current_budget", "recommended_budget"),
    "negative": ("negative_recommendations", "negative_keyword", "match_type", None, None),
    "product": ("product_recommendations", "sku", "recommended_action", None, "bid_multiplier"),
}
CHANGE_SCHEMA = "kind string, item string, action string, current_value double, recommended_value double"


def read_changes(spark: SparkSession, out_dir: str) -> DataFrame:
    """One list of all changes that the run in ``out_dir`` recommends."""
    changes = spark.createDataFrame([], CHANGE_SCHEMA)
    for kind, (table, item, action, current, recommended) in CHANGES.items():
        value = lambda c: (F.col(c) if c else F.lit(None)).cast("double")
        written = spark.read.parquet(f"{out_dir.rstrip('/')}/recommendations/{table}")
        changes = changes.union(written.select(F.lit(kind), item, action, value(current), value(recommended)))
    return changes


def run_optimization(
    spark: SparkSession, report_dir: str, out_dir: str, run_time: datetime, settings=None,
    targeting_path: str | None = None, raw: dict[str, DataFrame] | None = None, total_budget: Column | float | None = None,
    budget_share: float | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Run the whole optimization; returns ``(summary, manifest)``.  When any
    validation error exists only the findings are written and both are empty.

    ``raw`` gives report tables that are read in another way, such as CSV exports
    (``sources.reports.read_csv_reports``).  ``total_budget`` is a soft cap on the sum
    of recommended budgets; ``budget_share`` sets it to a share of that sum.  ``out_dir`` must not hold an earlier run."""
    from ..settings import DEFAULT
    from ..sources import reports as src

    base = out_dir.rstrip("/")
    r = Reports(spark, report_dir, settings or DEFAULT, raw=raw, stage_dir=f"{base}/staged", stage="write")
    findings_path = f"{base}/findings"
    r.all_findings().write.parquet(findings_path)
    findings = spark.read.parquet(findings_path)
    empty = spark.createDataFrame([], SUMMARY_SCHEMA), spark.createDataFrame([], MANIFEST_SCHEMA)
    if has_errors(findings):
        return empty

    targeting = src.read_keyword_targeting(spark, targeting_path or src.report_path(report_dir, "keyword_targeting"))
    if targeting is not None:
        src.load_keyword_targeting(targeting).write.parquet(f"{base}/repaired/keyword_targeting")
    repaired = {"campaigns": r.campaigns, "keywords": r.keywords, "search_terms": r.search_terms, "products": r.products}
    for name, df in repaired.items():
        df.write.parquet(f"{base}/repaired/{name}")
    fixed = {name: spark.read.parquet(f"{base}/repaired/{name}") for name in repaired}
    analysed = Reports(spark, report_dir, r.settings, stage_dir=f"{base}/staged", stage="write", repaired=fixed)
    a = Analyses(analysed).store("product_frame")
    tables = {
        "keyword_recommendations": a.keyword_recommendations,
        "bid_recommendations": a.bid_recommendations,
        "budget_plan": budgets.cap_total(a.budget_plan, budget_share) if budget_share else budgets.apply_budget_constraint(a.budget_plan, total_budget),
        "negative_recommendations": a.negative_recommendations,
        "product_recommendations": a.product_plan,
        "product_tier_metrics": products.product_tier_metrics(a.product_frame),
    }
    written = {}
    for name, df in tables.items():
        path = f"{base}/recommendations/{name}"
        df.write.parquet(path)
        written[name] = spark.read.parquet(path)
    impact = R.expected_impact(written["bid_recommendations"], written["budget_plan"], written["negative_recommendations"])
    written["summary"] = R.optimization_summary(
        fixed["campaigns"], fixed["keywords"], fixed["products"], written["keyword_recommendations"],
        written["bid_recommendations"], written["budget_plan"], written["negative_recommendations"], impact,
    )
    manifest = write_outputs(spark, written, fixed["campaigns"], base, run_time)
    summary = read_summary(spark, f"{base}/optimization_summary_{E.run_tag(run_time)}.json")
    return summary, manifest
