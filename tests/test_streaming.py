"""Streaming jobs over search-term files that arrive in any order, with a stop, a restart and a replayed delivery; final results equal the batch jobs."""

import os
import shutil

import pytest
from pyspark.sql import functions as F

from adloom import jobs
from adloom.operators.negatives import zero_conversion_negatives
from adloom.plans.context import Reports
from adloom.sources import reports as src
from adloom.streaming import search_terms as stream
from compare import _key, _norm, _same


def _rows(df):
    return sorted((tuple(_norm(v) for v in r) for r in df.collect()), key=_key)


def _assert_same(got, want):
    g, w = _rows(got), _rows(want)
    assert len(g) == len(w)
    for a, b in zip(g, w):
        assert all(_same(x, y, 1e-9) for x, y in zip(a, b)), (a, b)


@pytest.fixture(scope="module")
def arrivals(spark, data_dir, tmp_path_factory):
    """The sf0.01 search-term report cut into four files by arrival time."""
    report_dir = os.path.join(data_dir, "sf0.01")
    raw = src.read_report(spark, src.report_path(report_dir, "search_term_report"), "search_term_report")
    bounds = raw.agg(F.min("loaded_at").cast("long").alias("lo"), F.max("loaded_at").cast("long").alias("hi")).first()
    step = (bounds.hi - bounds.lo) // 4 + 1
    staged = tmp_path_factory.mktemp("arrivals")
    parts = []
    for i in range(4):
        lo, hi = bounds.lo + i * step, bounds.lo + (i + 1) * step
        part = raw.where((F.col("loaded_at").cast("long") >= lo) & (F.col("loaded_at").cast("long") < hi))
        out = staged / f"part{i}"
        part.coalesce(1).write.parquet(str(out))
        parts.append(next(p for p in out.iterdir() if p.name.endswith(".parquet")))
    return report_dir, parts


def _deliver(parts, source, names):
    for name in names:
        i, suffix = name
        shutil.copy(parts[i], source / f"lines-{i}{suffix}.parquet")


def _run_in_two_legs(spark, tmp_path, parts, start):
    source = tmp_path / "source"
    source.mkdir()
    out, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")
    _deliver(parts, source, [(3, ""), (1, "")])
    start(str(source), out, ckpt).awaitTermination()
    # after the stop: the rest arrives, plus a second delivery of file 1
    _deliver(parts, source, [(2, ""), (1, "-again"), (0, "")])
    start(str(source), out, ckpt).awaitTermination()
    return out


def test_ingest_exactly_once(spark, arrivals, tmp_path):
    report_dir, parts = arrivals
    out = _run_in_two_legs(spark, tmp_path, parts,
                           lambda s, o, c: stream.start_ingest(spark, s, o, c, max_files=1))
    got = stream.read_batches(spark, out).drop("batch")
    _assert_same(got, jobs.load_search_term_report(spark, report_dir))


def test_search_term_totals(spark, arrivals, tmp_path, monkeypatch):
    """Changes are merged after every second batch, and batches from before that aren't read again."""
    monkeypatch.setattr(stream, "MERGE_EVERY", 2)
    report_dir, parts = arrivals
    keys = ["search_term", "campaign_id"]
    out = _run_in_two_legs(spark, tmp_path, parts,
                           lambda s, o, c: stream.start_totals(spark, s, o, c, keys, max_files=1))
    got = stream.finish_totals(stream.latest(spark, out, keys))
    read = {os.path.basename(os.path.dirname(f)) for f in got.inputFiles()}
    assert len(read) <= 2 and any(f.startswith("merged=") for f in read)
    terms = Reports(spark, report_dir).search_terms
    want = terms.groupBy(*keys).agg(
        F.count("*").alias("lines"), F.sum("impressions").alias("impressions"), F.sum("clicks").alias("clicks"),
        F.sum("conversions").alias("conversions"), F.sum("spend").alias("spend"), F.sum("revenue").alias("revenue"),
    ).withColumn("roas", F.when(F.col("spend") > 0, F.col("revenue") / F.col("spend")).otherwise(0.0))
    _assert_same(got.select(*want.columns), want)


def test_zero_conversion_negatives(spark, arrivals, tmp_path):
    report_dir, parts = arrivals
    out = _run_in_two_legs(spark, tmp_path, parts, lambda s, o, c: stream.start_totals(
        spark, s, o, c, ["search_term"], aggs=stream.zero_conversion_aggs(), where=stream.zero_conversion_filter(),
        max_files=1))
    got = stream.finish_zero_conversion(stream.latest(spark, out, ["search_term"]))
    _assert_same(got, zero_conversion_negatives(Reports(spark, report_dir).search_terms))


def test_daily_campaign_spend_counts_late_lines(spark, arrivals, tmp_path):
    report_dir, parts = arrivals
    keys = ["report_day", "campaign_id"]
    out = _run_in_two_legs(spark, tmp_path, parts,
                           lambda s, o, c: stream.start_totals(spark, s, o, c, keys, max_files=1))
    got = stream.finish_totals(stream.latest(spark, out, keys))
    terms = Reports(spark, report_dir).search_terms.withColumn("report_day", src.parse_report_date("report_date"))
    want = terms.groupBy(*keys).agg(F.count("*").alias("lines"), F.sum("spend").alias("spend"))
    _assert_same(got.select("report_day", "campaign_id", "lines", "spend"), want)


def test_registered_job_reads_a_folder_and_resumes(spark, arrivals, tmp_path):
    report_dir, parts = arrivals
    source = tmp_path / "search_term_report.parquet"
    source.mkdir()
    work = str(tmp_path / "work")
    _deliver(parts, source, [(2, ""), (0, "")])
    jobs.search_term_stream_ingest(spark, str(tmp_path), work_dir=work)
    _deliver(parts, source, [(0, "-again"), (3, ""), (1, "")])
    got = jobs.search_term_stream_ingest(spark, str(tmp_path), work_dir=work)
    _assert_same(got, jobs.load_search_term_report(spark, report_dir))
