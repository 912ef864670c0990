"""Properties that hold for any input: results do not depend on how the input
is partitioned, repaired campaigns keep conversions <= clicks <= impressions,
tiers partition the products, and the sketch percentile stays close to the
exact one without breaking order."""

import os

from pyspark.sql import functions as F

from adloom.operators import products
from adloom.plans.context import Reports
from adloom.plans.pipeline import Analyses
from adloom.sources import reports as src
from compare import _key, _norm

KINDS = ["campaign_report", "keyword_report", "search_term_report", "product_report"]


def _rows(df):
    return sorted((tuple(_norm(v) for v in r) for r in df.collect()), key=_key)


def test_results_do_not_depend_on_partitioning(spark, data_dir):
    report_dir = os.path.join(data_dir, "sf0.01")
    raw = {k: src.read_report(spark, src.report_path(report_dir, k), k) for k in KINDS}
    one = Analyses(Reports(spark, None, raw={k: v.coalesce(1) for k, v in raw.items()}, stage="none"))
    many = Analyses(Reports(spark, None, raw={k: v.repartition(13, "row_id") for k, v in raw.items()}, stage="none"))
    assert _rows(one.bid_recommendations) == _rows(many.bid_recommendations)
    assert _rows(one.negative_recommendations) == _rows(many.negative_recommendations)
    assert _rows(one.budget_plan.drop("rationale")) == _rows(many.budget_plan.drop("rationale"))


def test_repaired_campaign_counts_are_ordered(spark, data_dir):
    r = Reports(spark, os.path.join(data_dir, "odd"))
    bad = r.campaigns.where((F.col("conversions") > F.col("clicks")) | (F.col("clicks") > F.col("impressions"))).count()
    assert bad == 0


def test_tiers_partition_products(spark, data_dir):
    a = Analyses(Reports(spark, os.path.join(data_dir, "odd")))
    metrics = products.product_tier_metrics(a.product_frame).collect()
    assert sorted(m.tier for m in metrics) == ["Cull", "Potential", "Star", "Worker"]
    assert sum(m.products for m in metrics) == a.product_frame.count()


def test_sketch_percentile_close_and_monotone(spark, data_dir):
    r = Reports(spark, os.path.join(data_dir, "sf0.1"))
    exact = products.product_volume_percentile(r.products)
    approx = products.approx_volume_percentile(r.products)
    both = exact.join(approx.select("row_id", "approx_percentile"), "row_id")
    assert both.where(F.abs(F.col("volume_percentile") - F.col("approx_percentile")) > 1.0).count() == 0
    rows = sorted((x.volume_score, x.approx_percentile) for x in approx.collect())
    assert all(b[1] >= a[1] for a, b in zip(rows, rows[1:]))
