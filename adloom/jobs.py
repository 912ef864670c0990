"""Job entry points: one function per result table, each taking a Spark
session and the folder holding the report tables (``<kind>.parquet``).

Every job reads whole reports, types and repairs them as described in
``sources.reports`` and ``operators.quality``, and returns a lazy DataFrame.
Jobs that write (the full run, the output writer and the streaming jobs) put
their files in a fresh folder under the session's checkpoint folder unless an
output folder is passed.
"""

from __future__ import annotations

import uuid
from datetime import date, datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .operators import backtest, bids, blocking, budgets, change_test, keywords, metrics, negatives, predicted_bids as predicted, products, quality, routing, scorecard, views
from .plans import exports, reports
from .plans.context import Reports
from .plans.pipeline import CHANGE_SCHEMA, Analyses, read_changes, read_summary, run_optimization, write_outputs as _write_outputs
from .session import ensure_checkpoint_dir, tune_session
from .sources import reports as src
from .streaming import search_terms as stream

RUN_TIME = datetime(2027, 1, 1, 0, 0, 0)
#: The day from which lines show the effect of earlier changes.
CHANGE_DAY = date(2026, 12, 1)
#: The results that summaries and overviews use several times.
RESULTS = ["keyword_recommendations", "bid_recommendations", "budget_plan", "negative_recommendations"]


def _work_dir(spark: SparkSession, name: str) -> str:
    base = ensure_checkpoint_dir(spark).rstrip("/")
    return f"{base}/adloom-{name}/{uuid.uuid4().hex}"


def _r(spark: SparkSession, report_dir: str) -> Reports:
    return Reports(spark, report_dir)


def _run(spark: SparkSession, report_dir: str) -> Reports:
    """The reports for a job that reads them several times."""
    return Reports(spark, report_dir, stage="write")


def _typed(loaded: tuple[DataFrame, DataFrame], out: str) -> DataFrame:
    """Write a typed report and what was found while reading it; return the report."""
    table, findings = loaded
    findings.write.parquet(f"{out}/findings")
    return exports.write_table(table, f"{out}/typed")


def _validated(checked: tuple[DataFrame, DataFrame], out: str) -> DataFrame:
    """Write a repaired table and its findings; return the findings."""
    table, findings = checked
    table.write.parquet(f"{out}/repaired")
    return exports.write_table(findings, f"{out}/findings")


def _recommended(spark, report_dir, out: str, tables: list[str], name: str, build, upload=None, upload_name=None) -> DataFrame:
    """Check the named tables, then write recommendations and, if there are any, their upload file.

    If a finding is an error, the findings are written and nothing is recommended.
    """
    r = _run(spark, report_dir)
    if quality.has_errors(exports.write_table(r.findings(*tables), f"{out}/findings")):
        nothing = {kind: spark.createDataFrame([], schema) for kind, schema in src.RAW_SCHEMAS.items()}
        return build(Analyses(Reports(spark, None, raw=nothing)))
    table = exports.write_table(build(Analyses(r)), f"{out}/{name}")
    if upload and not table.isEmpty():
        exports.write_upload(upload(table, r), out, upload_name, exports.run_tag(RUN_TIME))
    return table


# ---------------------------------------------------------------- loading


def load_campaign_report(spark, report_dir, out_dir: str | None = None):
    return _typed(_r(spark, report_dir)._campaigns_loaded, out_dir or _work_dir(spark, "load-campaigns"))


def load_keyword_report(spark, report_dir, out_dir: str | None = None):
    return _typed(_r(spark, report_dir)._keywords_loaded, out_dir or _work_dir(spark, "load-keywords"))


def load_search_term_report(spark, report_dir, out_dir: str | None = None):
    # typed once for table and findings: dropping replayed lines moves and sorts the whole report
    return _typed(_run(spark, report_dir)._terms_loaded, out_dir or _work_dir(spark, "load-search_terms"))


def load_product_report(spark, report_dir, out_dir: str | None = None):
    return _typed(_r(spark, report_dir)._products_loaded, out_dir or _work_dir(spark, "load-products"))


def load_keyword_targeting(spark, report_dir):
    raw = src.read_keyword_targeting(tune_session(spark), src.report_path(report_dir, "keyword_targeting"))
    if raw is None:
        return spark.createDataFrame([], "row_id bigint, campaign_id string, ad_group_name string, targeting_type string, "
                                         "targeting string, state string, bid double, impressions bigint, clicks bigint, spend double")
    return src.load_keyword_targeting(raw)


def load_findings(spark, report_dir):
    """Warnings for measure cells that could not be read (read as 0)."""
    r = _r(spark, report_dir)
    out = r.load_findings
    acc = out[0]
    for f in out[1:]:
        acc = acc.unionByName(f)
    return acc


def normalize_report_dates(spark, report_dir):
    r = _r(spark, report_dir)
    return src.normalize_report_dates(src.distinct_deliveries(r.raw("search_term_report")))


def resolve_report_layouts(spark, report_dir):
    """How each report's columns resolve onto the fixed layout, with the number
    of non-missing cells per resolved column."""
    from .functions.exprs import is_missing

    r = _r(spark, report_dir)
    parts = []
    for kind in ["campaign_report", "keyword_report", "search_term_report", "product_report"]:
        resolved = src.resolve_columns(r.raw(kind), kind)
        cols = [c for c in resolved.columns if c != "row_id"]
        present = set(r.raw(kind).columns)
        counts = resolved.agg(*[F.sum(F.when(~is_missing(F.col(c).cast("string")), 1).otherwise(0)).alias(c) for c in cols])
        stack = F.explode(F.array(*[
            F.struct(F.lit(c).alias("column"),
                     F.lit(next((a for a in src.ALIASES[kind][c][0] if a in present), "(default)")).alias("source"),
                     F.col(c).cast("bigint").alias("filled"))
            for c in cols
        ]))
        parts.append(counts.select(F.lit(kind).alias("report"), stack.alias("s")).select("report", "s.*"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# ---------------------------------------------------------------- validation


def validate_campaigns(spark, report_dir, out_dir: str | None = None):
    return _validated(_run(spark, report_dir)._campaigns_checked, out_dir or _work_dir(spark, "validate-campaigns"))


def validate_keywords(spark, report_dir, out_dir: str | None = None):
    out = out_dir or _work_dir(spark, "validate-keywords")
    return exports.write_table(_r(spark, report_dir).keyword_findings, f"{out}/findings")


def validate_search_terms(spark, report_dir, out_dir: str | None = None):
    return _validated(_run(spark, report_dir)._terms_checked, out_dir or _work_dir(spark, "validate-search_terms"))


def validate_products(spark, report_dir, out_dir: str | None = None):
    return _validated(_run(spark, report_dir)._products_checked, out_dir or _work_dir(spark, "validate-products"))


def validate_cross_references(spark, report_dir):
    return _r(spark, report_dir).cross_reference_findings


def validation_report(spark, report_dir, out_dir: str | None = None):
    """Write every finding and count them by rule; a full run stops if any is an error."""
    found = reduce(DataFrame.unionByName, _run(spark, report_dir).validation_findings)
    out = out_dir or _work_dir(spark, "validation")
    return quality.validation_report([exports.write_table(found, f"{out}/findings")])


# ---------------------------------------------------------------- metrics and views


def campaign_metrics(spark, report_dir):
    return metrics.campaign_metrics(_r(spark, report_dir).campaigns)


def keyword_metrics(spark, report_dir):
    return metrics.keyword_metrics(_r(spark, report_dir).keywords)


def search_term_metrics(spark, report_dir):
    return metrics.search_term_metrics(_r(spark, report_dir).search_terms)


def product_metrics(spark, report_dir):
    return metrics.product_metrics(_r(spark, report_dir).products)


def account_performance(spark, report_dir):
    return metrics.account_performance(_r(spark, report_dir).campaigns)


def campaign_keyword_performance(spark, report_dir):
    r = _r(spark, report_dir)
    return views.campaign_keyword_performance(r.keywords, r.campaigns)


def search_term_opportunities(spark, report_dir):
    r = _r(spark, report_dir)
    return views.search_term_opportunities(
        metrics.with_search_term_metrics(r.search_terms)
    )


def product_campaign_matrix(spark, report_dir):
    r = _r(spark, report_dir)
    return views.product_campaign_matrix(r.products, r.keywords)


def keyword_efficiency_extremes(spark, report_dir):
    return views.keyword_efficiency_extremes(metrics.with_keyword_metrics(_r(spark, report_dir).keywords))


def search_term_coverage(spark, report_dir):
    return views.search_term_coverage(_r(spark, report_dir).search_terms)


def product_roas_bands(spark, report_dir):
    return views.product_roas_bands(metrics.with_product_metrics(_r(spark, report_dir).products))


# ---------------------------------------------------------------- keyword expansion


def _expansion(spark, report_dir) -> keywords.Expansion:
    return Analyses(_run(spark, report_dir)).expansion


def expansion_seeds(spark, report_dir):
    return _expansion(spark, report_dir).seeds


def phrase_variants(spark, report_dir):
    return keywords.phrase_variants(_expansion(spark, report_dir).seeds)


def broad_variants(spark, report_dir):
    return keywords.broad_variants(_expansion(spark, report_dir).seeds)


def keyword_candidates(spark, report_dir):
    return _expansion(spark, report_dir).candidates


def uncovered_volume_seeds(spark, report_dir):
    return _expansion(spark, report_dir).accepted


def median_keyword_cpc(spark, report_dir):
    r = _r(spark, report_dir)
    return keywords.median_keyword_cpc(r.keywords)


def approx_median_keyword_cpc(spark, report_dir):
    return keywords.approx_median_keyword_cpc(_r(spark, report_dir).keywords)


def score_keyword_candidates(spark, report_dir):
    return _expansion(spark, report_dir).scored()


def keyword_recommendations(spark, report_dir, out_dir: str | None = None):
    return _recommended(
        spark, report_dir, out_dir or _work_dir(spark, "keywords"), ["search_terms", "keywords", "campaigns"],
        "keyword_recommendations", lambda a: a.keyword_recommendations,
        lambda table, r: exports.keyword_upload(table, r.campaigns), "keyword_upload",
    )


# ---------------------------------------------------------------- bids


def _bid_frame(spark, report_dir) -> DataFrame:
    return bids.keyword_bid_frame(_r(spark, report_dir).keywords)


def bid_impact(spark, report_dir):
    """Projected change of traffic, spend and return of each bid change."""
    r = _run(spark, report_dir)
    return bids.bid_impact(bids.keyword_bid_frame(r.keywords), bids.peer_median_bid(r.keywords))


def target_cpc(spark, report_dir):
    return _bid_frame(spark, report_dir).select("row_id", "keyword_id", "target_cpc")


def bid_actions(spark, report_dir):
    return _bid_frame(spark, report_dir).select("row_id", "keyword_id", "current_cpc", "action", "reason")


def estimated_ad_position(spark, report_dir):
    return _bid_frame(spark, report_dir).select("row_id", "keyword_id", "position")


def peer_median_bid(spark, report_dir):
    return bids.peer_median_bid(_r(spark, report_dir).keywords)


def bid_increases(spark, report_dir):
    r = _r(spark, report_dir)
    inc = bids.bid_increases(bids.keyword_bid_frame(r.keywords), bids.peer_median_bid(r.keywords))
    return inc.select("row_id", "keyword_id", "current_bid", "recommended_bid", "bid_change_percentage", "rationale")


def bid_decreases(spark, report_dir):
    dec = bids.bid_decreases(_bid_frame(spark, report_dir))
    return dec.select("row_id", "keyword_id", "current_bid", "recommended_bid", "bid_change_percentage", "rationale")


def bid_pauses(spark, report_dir):
    p = bids.bid_pauses(_bid_frame(spark, report_dir))
    return p.select("row_id", "keyword_id", "current_bid", "recommended_bid", "bid_change_percentage", "spend_savings", "rationale")


def bid_recommendations(spark, report_dir, out_dir: str | None = None):
    return _recommended(
        spark, report_dir, out_dir or _work_dir(spark, "bids"), ["keywords", "campaigns"],
        "bid_recommendations", lambda a: a.bid_recommendations, lambda table, r: exports.bid_upload(table), "bid_upload",
    )


def predicted_bids(spark, report_dir, out_dir: str | None = None):
    """Bids from what clicks on similar keywords earn."""
    return _recommended(
        spark, report_dir, out_dir or _work_dir(spark, "predicted-bids"), ["keywords"], "predicted_bids",
        lambda a: predicted.predicted_bids(a.r.keywords),
    )


def bid_review(spark, report_dir):
    return reports.bid_review(bid_recommendations(spark, report_dir))


def bid_upload(spark, report_dir, out_dir: str | None = None):
    """The rows of the upload file that comes with the bid recommendations."""
    return exports.bid_upload(bid_recommendations(spark, report_dir, out_dir))


# ---------------------------------------------------------------- budgets


def campaign_budget_metrics(spark, report_dir):
    r = _r(spark, report_dir)
    return budgets.campaign_budget_metrics(r.campaigns, r.keywords)


def _budget_plan(spark, report_dir) -> DataFrame:
    return Analyses(_run(spark, report_dir)).budget_plan


def _checked_budget_plan(spark, report_dir, out_dir: str | None = None) -> DataFrame:
    return _recommended(
        spark, report_dir, out_dir or _work_dir(spark, "budgets"), ["campaigns", "keywords"],
        "budget_plan", lambda a: a.budget_plan, lambda table, r: exports.budget_upload(table), "budget_upload",
    )


def budget_recommendations(spark, report_dir, out_dir: str | None = None):
    return budgets.budget_recommendations(_checked_budget_plan(spark, report_dir, out_dir))


def budget_impact(spark, report_dir):
    return budgets.budget_impact(_budget_plan(spark, report_dir))


def capped_budget_recommendations(spark, report_dir):
    return budgets.capped_budget_recommendations(_budget_plan(spark, report_dir))


def budget_review(spark, report_dir):
    return reports.budget_review(_budget_plan(spark, report_dir))


def budget_upload(spark, report_dir, out_dir: str | None = None):
    """The rows of the upload file that comes with the budget recommendations."""
    return exports.budget_upload(_checked_budget_plan(spark, report_dir, out_dir))


# ---------------------------------------------------------------- negatives


def _terms(spark, report_dir) -> DataFrame:
    return metrics.with_search_term_metrics(_r(spark, report_dir).search_terms)


def zero_conversion_negatives(spark, report_dir):
    return negatives.zero_conversion_negatives(_terms(spark, report_dir))


def low_quality_negatives(spark, report_dir):
    return negatives.low_quality_negatives(_terms(spark, report_dir))


def irrelevant_negatives(spark, report_dir):
    return negatives.irrelevant_negatives(_terms(spark, report_dir))


def competitor_negatives(spark, report_dir):
    return negatives.competitor_negatives(_terms(spark, report_dir))


def search_term_tokens(spark, report_dir):
    return negatives.search_term_tokens(_terms(spark, report_dir))


def wasted_word_negatives(spark, report_dir):
    return negatives.wasted_word_negatives(_terms(spark, report_dir))


def negative_recommendations(spark, report_dir, out_dir: str | None = None):
    return _recommended(
        spark, report_dir, out_dir or _work_dir(spark, "negatives"), ["search_terms"],
        "negative_recommendations", lambda a: a.negative_recommendations,
        lambda table, r: exports.negative_upload(table), "negative_upload",
    )


def negative_review(spark, report_dir):
    return reports.negative_review(negative_recommendations(spark, report_dir))


def negative_upload(spark, report_dir, out_dir: str | None = None):
    """The rows of the upload file that comes with the negative keywords."""
    return exports.negative_upload(negative_recommendations(spark, report_dir, out_dir))


def campaign_negative_coverage(spark, report_dir):
    """What the recommended negatives would block in each campaign."""
    a = Analyses(_run(spark, report_dir)).store("negative_recommendations")
    return blocking.campaign_coverage(a.terms, a.negative_recommendations)


def negative_conflicts(spark, report_dir, out_dir: str | None = None):
    """What each recommended negative would block, to reject harmful ones before upload."""

    def build(a: Analyses) -> DataFrame:
        a.store("negative_recommendations", "keyword_recommendations")
        new = exports.keyword_upload(a.keyword_recommendations, a.r.campaigns)
        return blocking.negative_conflicts(a.negative_recommendations, a.terms, a.r.keywords, new)

    return _recommended(
        spark, report_dir, out_dir or _work_dir(spark, "conflicts"), ["search_terms", "keywords", "campaigns"], "negative_conflicts", build
    )


# ---------------------------------------------------------------- placement and proof


def search_term_routing(spark, report_dir):
    """Campaigns that should exclude a term because it sells in another one."""
    r = _r(spark, report_dir)
    return routing.search_term_routing(r.search_terms, r.campaigns)


def keyword_placement(spark, report_dir, out_dir: str | None = None):
    """The campaign in which each recommended keyword should run."""
    return _recommended(
        spark, report_dir, out_dir or _work_dir(spark, "placement"), ["search_terms", "keywords", "campaigns"], "keyword_placement",
        lambda a: routing.keyword_placement(a.store("keyword_recommendations").keyword_recommendations, a.r.search_terms, a.r.campaigns),
    )


def campaign_change_test(spark, report_dir, change_day: date = CHANGE_DAY):
    """Whether campaigns' rates really changed on a day."""
    return change_test.campaign_change_test(_r(spark, report_dir).search_terms, change_day)


def recommendation_backtest(spark, report_dir, out_dir: str | None = None, cut_day: date = CHANGE_DAY):
    """Recommend from the lines before ``cut_day`` and see how the lines after it would have fared."""

    def build(a: Analyses) -> DataFrame:
        # written with their days, which each analysis would otherwise read from text again
        lines = a.r.search_terms.withColumn("report_day", src.parse_report_date("report_date")).drop("report_date", "loaded_at")
        terms, day = a.r.staged("dated_search_terms", lines), F.col("report_day")
        known = {"search_terms": terms.where(day < F.lit(cut_day)), "keywords": a.r.keywords, "campaigns": a.r.campaigns}
        past = Analyses(Reports(spark, None, stage=a.r.stage, repaired=known)).store("negative_recommendations", "keyword_recommendations")
        return backtest.backtest(past.negative_recommendations, past.keyword_recommendations, terms.where(day >= F.lit(cut_day)))

    return _recommended(
        spark, report_dir, out_dir or _work_dir(spark, "backtest"), ["search_terms", "keywords", "campaigns"], "recommendation_backtest", build
    )


# ---------------------------------------------------------------- products


def _product_frame(spark, report_dir) -> DataFrame:
    return Analyses(_run(spark, report_dir)).product_frame


def product_volume_percentile(spark, report_dir):
    return _product_frame(spark, report_dir).select("row_id", "sku", "volume_score", "volume_percentile")


def approx_product_volume_percentile(spark, report_dir):
    return products.approx_volume_percentile(_r(spark, report_dir).products)


def product_scores(spark, report_dir):
    return _product_frame(spark, report_dir).select("row_id", "sku", "efficiency_score", "scalability_score", "growth_potential")


def product_tiers(spark, report_dir):
    return _product_frame(spark, report_dir).select("row_id", "sku", "tier")


def product_tier_metrics(spark, report_dir):
    return products.product_tier_metrics(_product_frame(spark, report_dir))


def product_recommendations(spark, report_dir, out_dir: str | None = None):
    out = out_dir or _work_dir(spark, "products")

    def build(a: Analyses) -> DataFrame:
        a.store("product_frame")
        if not a.product_frame.isEmpty():
            products.product_tier_metrics(a.product_frame).write.parquet(f"{out}/product_tier_metrics")
        return a.product_plan

    plan = _recommended(spark, report_dir, out, ["products"], "product_recommendations", build)
    return plan.select(*products.REC_COLUMNS)


def product_impact(spark, report_dir):
    return Analyses(_run(spark, report_dir)).product_plan.select(*products.IMPACT_COLUMNS)


# ---------------------------------------------------------------- reports


def expected_impact(spark, report_dir):
    return Analyses(_run(spark, report_dir)).store("bid_recommendations", "budget_plan", "negative_recommendations").impact()


def optimization_summary(spark, report_dir, out_dir: str | None = None, run_time: datetime = RUN_TIME):
    """Write the one-row summary as a nested JSON document, and return it."""
    summary = Analyses(_run(spark, report_dir)).store(*RESULTS).summary()
    path = f"{out_dir or _work_dir(spark, 'summary')}/optimization_summary_{exports.run_tag(run_time)}.json"
    exports.write_counted(exports.summary_document(summary, run_time), path, "json", "optimization_summary")
    return read_summary(spark, path)


def recommendation_rollup(spark, report_dir):
    a = Analyses(_run(spark, report_dir)).store(*RESULTS)
    return reports.recommendation_rollup(a.keyword_recommendations, a.bid_recommendations, a.negative_recommendations, a.budget_plan)


def keyword_review(spark, report_dir):
    return reports.keyword_review(keyword_recommendations(spark, report_dir))


def keyword_upload(spark, report_dir, out_dir: str | None = None):
    """The rows of the upload file that comes with the keyword recommendations."""
    return exports.keyword_upload(keyword_recommendations(spark, report_dir, out_dir), _r(spark, report_dir).campaigns)


def weekly_campaign_scorecard(spark, report_dir):
    r = _r(spark, report_dir)
    return scorecard.weekly_scorecard(r.search_terms, r.campaigns)


def roas_vs_target(spark, report_dir):
    return reports.roas_vs_target(_r(spark, report_dir).campaigns)


def revenue_impact_forecast(spark, report_dir):
    return reports.revenue_impact_forecast(expected_impact(spark, report_dir))


def top_opportunities(spark, report_dir):
    a = Analyses(_run(spark, report_dir))
    return reports.top_opportunities(a.keyword_recommendations, a.product_plan)


def report_highlights(spark, report_dir):
    a = Analyses(_run(spark, report_dir))
    return reports.report_highlights(a.keyword_recommendations, a.bid_recommendations, a.budget_plan, a.negative_recommendations)


def executive_dashboard(spark, report_dir):
    r = _run(spark, report_dir)
    a = Analyses(r).store(*RESULTS)
    return reports.executive_dashboard(
        reports.roas_vs_target(r.campaigns),
        views.search_term_coverage(r.search_terms),
        views.product_roas_bands(metrics.with_product_metrics(r.products)),
        reports.revenue_impact_forecast(a.impact()),
        reports.top_opportunities(a.keyword_recommendations, a.product_plan),
    )


# ---------------------------------------------------------------- writing runs


def write_outputs(spark, report_dir, out_dir: str | None = None, run_time: datetime = RUN_TIME):
    """Write one run's uploads, review tables and summary; returns the manifest."""
    r = _run(spark, report_dir)
    a = Analyses(r).store(*RESULTS)
    results = {
        "keyword_recommendations": a.keyword_recommendations,
        "bid_recommendations": a.bid_recommendations,
        "budget_plan": a.budget_plan,
        "negative_recommendations": a.negative_recommendations,
        "summary": a.summary(),
    }
    return _write_outputs(spark, results, r.campaigns, out_dir or _work_dir(spark, "outputs"), run_time)


def full_optimization(spark, report_dir, out_dir: str | None = None, run_time: datetime = RUN_TIME):
    """The whole run; returns the one-row summary (no row when validation fails)."""
    summary, _ = run_optimization(tune_session(spark), report_dir, out_dir or _work_dir(spark, "run"), run_time)
    return summary


def optimize_exports(spark, export_dir, out_dir: str | None = None, run_time: datetime = RUN_TIME, budget_share: float = budgets.CAP_SHARE):
    """The whole run over headed CSV exports, under a total budget cap; returns one list of all changes.

    The list is empty if a finding is an error.
    """
    spark, out = tune_session(spark), out_dir or _work_dir(spark, "exports")
    summary, _ = run_optimization(spark, export_dir, out, run_time, raw=src.read_csv_reports(spark, export_dir), budget_share=budget_share)
    return spark.createDataFrame([], CHANGE_SCHEMA) if summary.isEmpty() else read_changes(spark, out)


# ---------------------------------------------------------------- streaming


def _stream_dirs(spark, name: str, work_dir: str | None) -> tuple[str, str]:
    """Output and checkpoint of a stream.  A job resumes where the last one with the same folder stopped."""
    base = (work_dir or _work_dir(spark, name)).rstrip("/")
    return f"{base}/out", f"{base}/checkpoint"


def _await(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _arrivals(report_dir: str, source: str | None) -> str:
    """Where lines arrive: a folder of files, or the report itself, which may be a file or a folder."""
    # a stream takes the path of a single file only as a pattern
    return source or src.report_path(report_dir, "{search_term_report}")


def search_term_stream_ingest(spark, report_dir, source: str | None = None, work_dir: str | None = None):
    """Ingest arriving search-term files exactly once; returns the typed table."""
    spark = tune_session(spark)
    out, ckpt = _stream_dirs(spark, "ingest", work_dir)
    _await(stream.start_ingest(spark, _arrivals(report_dir, source), out, ckpt))
    return stream.read_batches(spark, out).drop("batch")


def streaming_search_term_totals(spark, report_dir, source: str | None = None, work_dir: str | None = None):
    """Totals per search term and campaign over all lines that have arrived."""
    spark = tune_session(spark)
    out, ckpt = _stream_dirs(spark, "term-totals", work_dir)
    _await(stream.start_totals(spark, _arrivals(report_dir, source), out, ckpt, ["search_term", "campaign_id"]))
    return stream.finish_totals(stream.latest(spark, out, ["search_term", "campaign_id"]))


def streaming_daily_campaign_spend(spark, report_dir, source: str | None = None, work_dir: str | None = None):
    """Totals per day and campaign over all lines that have arrived."""
    spark = tune_session(spark)
    out, ckpt = _stream_dirs(spark, "daily-spend", work_dir)
    _await(stream.start_totals(spark, _arrivals(report_dir, source), out, ckpt, ["report_day", "campaign_id"]))
    return stream.finish_totals(stream.latest(spark, out, ["report_day", "campaign_id"]))


def streaming_zero_conversion_negatives(spark, report_dir, source: str | None = None, work_dir: str | None = None):
    """Negative keywords from the terms that have not converted so far."""
    spark = tune_session(spark)
    out, ckpt = _stream_dirs(spark, "zero-conversion", work_dir)
    _await(stream.start_totals(
        spark, _arrivals(report_dir, source), out, ckpt, ["search_term"], aggs=stream.zero_conversion_aggs(),
        where=stream.zero_conversion_filter(),
    ))
    return stream.finish_zero_conversion(stream.latest(spark, out, ["search_term"]))
