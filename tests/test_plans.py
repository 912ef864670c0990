"""Plan shape: no Python evaluation, no cartesian products, partial
aggregation before shuffles, and pruned scans."""

import os
import re
import shutil

import pytest

from adloom import jobs
from adloom.functions import ordering
from adloom.operators import negatives
from adloom.plans.context import Reports
from adloom.plans.pipeline import Analyses
from adloom.sources.reports import distinct_deliveries
from rows import raw_table, reports

RESULTS = ["bid_recommendations", "budget_plan", "negative_recommendations", "keyword_recommendations", "product_plan"]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", RESULTS)
def test_no_python_or_cartesian_nodes(spark, data_dir, monkeypatch, name):
    """The plan of each whole analysis, with nothing written on the way."""
    for module in (ordering, negatives):
        monkeypatch.setattr(module, "saved", lambda df: df)
    plan = _plan(getattr(Analyses(Reports(spark, os.path.join(data_dir, "sf0.001"))), name))
    assert "Scan parquet" in plan
    for node in ["BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "FlatMapGroupsInPandas", "MapInPandas"]:
        assert node not in plan, node


def test_scan_reads_only_needed_columns(spark, data_dir):
    plan = _plan(jobs.search_term_coverage(spark, os.path.join(data_dir, "sf0.001")))
    read = set(re.findall(r"(\w+):", " ".join(re.findall(r"ReadSchema: struct<([^>]*)>", plan))))
    assert read and not read & {"spend", "revenue", "supplier_share", "report_date"}


def test_a_new_export_is_read(spark, data_dir, tmp_path):
    for size in ("sf0.001", "sf0.01"):
        for name in ("search_term_report", "keyword_report"):
            shutil.copyfile(os.path.join(data_dir, size, f"{name}.parquet"), tmp_path / f"{name}.parquet")
        got = jobs.search_term_coverage(spark, str(tmp_path)).collect()
        assert got == jobs.search_term_coverage(spark, os.path.join(data_dir, size)).collect()


def test_peer_median_has_no_nested_loop_join(spark, data_dir):
    plan = _plan(jobs.peer_median_bid(spark, os.path.join(data_dir, "sf0.001")))
    assert "BroadcastNestedLoopJoin" not in plan


def test_each_distinct_term_is_searched_once(spark, monkeypatch):
    """What is searched is one row per term, however many lines and campaigns have it."""
    written, save = [], negatives.saved
    monkeypatch.setattr(negatives, "saved", lambda df: written.append(save(df)) or written[-1])
    lines = [{"search_term": "cheap oak desk", "campaign_id": str(n % 3), "spend": "12", "clicks": "9"} for n in range(9)]
    found = negatives.shared_negatives(reports(spark, search_term_report=lines).search_terms).where("kind = 'irrelevant'").collect()
    assert [(r.negative_keyword, r.wasted_spend, r.affected_campaigns) for r in found] == [("cheap", 108.0, ["0", "1", "2"])]
    assert [tuple(r) for r in written[0].collect()] == [("cheap oak desk", ["cheap", "desk"])]


def test_only_lines_that_count_are_summed(spark, monkeypatch):
    """Lines with neither waste nor an irrelevant or competing word aren't brought together."""
    written, save = [], negatives.saved
    monkeypatch.setattr(negatives, "saved", lambda df: written.append(save(df)) or written[-1])
    lines = [{"search_term": "oak desk", "campaign_id": str(n), "spend": "12", "clicks": "60", "conversions": str(n)} for n in range(5)]
    lines += [{"search_term": "cheap lamp", "campaign_id": "7", "spend": "12", "clicks": "9", "conversions": "1"}]
    found = negatives.shared_negatives(reports(spark, search_term_report=lines).search_terms).collect()
    assert sorted((r.kind, r.negative_keyword, r.wasted_spend) for r in found) == [("irrelevant", "cheap", 12.0)]
    summed = next(df for df in written if {"all", "idle"} <= set(df.columns))
    assert sorted((r.search_term, r.campaign_id) for r in summed.collect()) == [("cheap lamp", "7"), ("oak desk", "0")]


def test_a_staged_report_is_parsed_once(spark, data_dir, tmp_path):
    """The findings of a run's reports come from the typed tables that it wrote."""
    r = Reports(spark, os.path.join(data_dir, "sf0.001"), stage="write", stage_dir=str(tmp_path))
    plain = Reports(spark, os.path.join(data_dir, "sf0.001"))
    for found, expected in zip(r.load_findings, plain.load_findings):
        assert all(str(tmp_path) in path for path in found.inputFiles())
        assert sorted(found.collect(), key=str) == sorted(expected.collect(), key=str)


def test_replayed_lines_are_dropped_with_one_sort(spark):
    lines = spark.createDataFrame([(1, "a"), (2, "b"), (2, "b"), (None, "c"), (None, "c")], "row_id long, search_term string")
    kept = distinct_deliveries(lines)
    assert _plan(kept).count("Sort [") == 1
    assert sorted(map(tuple, kept.collect()), key=str) == [(1, "a"), (2, "b"), (None, "c")]


def test_replayed_lines_are_dropped_once_for_table_and_findings(spark, tmp_path, monkeypatch):
    """Typed search terms and what was found in their cells come from one reading of the report."""
    # made-up lines: one delivered twice, one with a cell that is no number
    lines = [{"row_id": 1, "search_term": "rug", "spend": "2"}] * 2 + [{"row_id": 2, "search_term": "lamp", "spend": "much"}]
    raw_table(spark, "search_term_report", lines).write.parquet(str(tmp_path / "search_term_report.parquet"))
    seen, write = [], jobs._typed
    monkeypatch.setattr(jobs, "_typed", lambda loaded, out: seen.extend(loaded) or write(loaded, out))
    got = jobs.load_search_term_report(spark, str(tmp_path), str(tmp_path / "out"))
    assert sorted((r.row_id, r.spend) for r in got.collect()) == [(1, 2.0), (2, 0.0)]
    assert [r.rule for r in spark.read.parquet(str(tmp_path / "out" / "findings")).collect()] == ["unparseable_spend"]
    assert all("search_terms_typed" in path for df in seen for path in df.inputFiles())
