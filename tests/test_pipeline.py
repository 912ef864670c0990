"""The full run writes every output once and returns its one-row summary."""

import os
from datetime import datetime

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from adloom import jobs
from adloom.plans.pipeline import run_optimization
from adloom.sources.reports import read_csv_reports, read_reports


def test_full_run_writes_outputs(spark, data_dir, tmp_path):
    report_dir = os.path.join(data_dir, "sf0.001")
    summary, manifest = run_optimization(spark, report_dir, str(tmp_path / "run"), datetime(2027, 1, 1))
    rows = summary.collect()
    assert len(rows) == 1 and rows[0].campaigns > 0 and rows[0].keywords > 0
    written = {r.output: (r.format, r.rows) for r in manifest.collect()}
    for name in ["keyword_review", "bid_review", "negative_review", "budget_review", "recommendation_rollup"]:
        assert written[name][0] == "table"
    assert written["optimization_summary"] == ("json", 1)
    assert written["recommendation_rollup"][1] == 4
    assert any(p.name.startswith("bid_upload_20270101_000000") for p in (tmp_path / "run").iterdir())
    summary2 = jobs.optimization_summary(spark, report_dir).collect()[0]
    assert summary2.bid_recommendations == rows[0].bid_recommendations
    assert summary2.negative_recommendations == rows[0].negative_recommendations


def test_rerun_gives_same_summary_and_keeps_the_first_run(spark, data_dir, tmp_path):
    report_dir = os.path.join(data_dir, "sf0.001")
    a = run_optimization(spark, report_dir, str(tmp_path / "a"), datetime(2027, 1, 1))[0].collect()
    b = run_optimization(spark, report_dir, str(tmp_path / "b"), datetime(2027, 1, 1))[0].collect()
    assert a == b
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        run_optimization(spark, report_dir, str(tmp_path / "a"), datetime(2027, 1, 1))


def test_csv_exports_give_the_same_run(spark, data_dir, tmp_path):
    """Exports name their columns differently, and leave out line numbers."""
    report_dir = os.path.join(data_dir, "sf0.001")
    for kind, raw in read_reports(spark, report_dir).items():
        lines = raw.dropDuplicates(["row_id"]).toPandas().sort_values("row_id").drop(columns="row_id")
        lines.columns = [c.replace("_", " ").title() for c in lines.columns]
        lines.to_csv(tmp_path / f"{kind}.csv", index=False)
    want, _ = run_optimization(spark, report_dir, str(tmp_path / "a"), datetime(2027, 1, 1), total_budget=1000.0)
    got, _ = run_optimization(
        spark, str(tmp_path), str(tmp_path / "b"), datetime(2027, 1, 1), raw=read_csv_reports(spark, str(tmp_path)), total_budget=1000.0
    )
    assert got.collect() == want.collect()
    plans = [spark.read.parquet(str(tmp_path / run / "recommendations/budget_plan")).drop("row_id").orderBy("rank").collect() for run in "ab"]
    assert plans[0] == plans[1]
    raised = [r for r in plans[0] if r.action == "increase"]
    free = {r.rank: r for r in jobs.budget_recommendations(spark, report_dir).collect()}
    assert raised and all(r.recommended_budget < free[r.rank].recommended_budget for r in raised)


def test_errors_stop_recommendations(spark, data_dir, tmp_path):
    """A keyword id that repeats is an error: it is written down and no bid changes."""
    for kind, raw in read_reports(spark, os.path.join(data_dir, "sf0.001")).items():
        if kind == "keyword_report":
            raw = raw.union(raw.withColumn("row_id", F.col("row_id") + 1_000_000))
        raw.write.parquet(str(tmp_path / f"{kind}.parquet"))
    got = jobs.bid_recommendations(spark, str(tmp_path), out_dir=str(tmp_path / "out"))
    assert got.count() == 0 and "recommended_bid" in got.columns
    assert spark.read.parquet(str(tmp_path / "out/findings")).where("severity = 'error'").count() > 0
    assert [p.name for p in (tmp_path / "out").iterdir()] == ["findings"]
