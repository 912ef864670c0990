"""Volume seeds accepted by the join-based rounds equal the sequential walk."""

import os

import pytest

from adloom.operators.keywords import keyword_candidates
from adloom.plans.context import Reports
from adloom.plans.pipeline import Analyses
from rows import reports


@pytest.mark.parametrize("report_set", ["sf0.01", "odd"])
def test_accepted_seeds_equal_sequential_walk(spark, data_dir, report_set):
    _check(Analyses(Reports(spark, os.path.join(data_dir, report_set))).expansion)


def test_single_words_can_cover_each_other(spark):
    texts = ["table-top", "table", "sofa", "sofa/bed", "bed", "round dining table", "dining table", "dining", "desk-chair", "chair"]
    lines = [{"search_term": t, "campaign_id": "1", "impressions": "5000", "clicks": "10", "spend": "5"} for t in texts]
    assert _check(Analyses(reports(spark, search_term_report=lines)).expansion) >= {0, 2}


def _check(e):
    seeds = e.seeds.collect()
    texts = {}
    for c in e.candidates.collect():
        texts.setdefault(c.row_id, set()).add(c.keyword_text.lower())
    covered = set()
    for s in seeds:
        if s["pass"] == 1:
            covered |= texts.get(s.row_id, set())
    want = set()
    for s in sorted((s for s in seeds if s["pass"] == 2), key=lambda s: s.row_id):
        if s.search_term.lower() not in covered:
            want.add(s.row_id)
            covered |= texts.get(s.row_id, set())
    assert {r.row_id for r in e.accepted.collect()} == want
    return want


def test_variants_are_derived_once_per_text(spark):
    staged = {}
    seeds = spark.createDataFrame([(n, 1, "oak desk") for n in range(5)] + [(5, 2, "Sofa")], "row_id long, pass int, search_term string")
    known = spark.createDataFrame([("OAK",), ("sofa",)], "keyword_text string")
    found = keyword_candidates(seeds, known, stage=lambda name, df: staged.setdefault(name, df)).collect()
    assert sorted(r.search_term for r in staged["seed_texts"].collect()) == ["Sofa", "oak desk"]
    texts = {(r.row_id, r.match_type) for r in found if r.keyword_text == "oak desk"}
    assert texts >= {(n, "exact") for n in range(5)} and not {r.row_id for r in found if r.keyword_text == "sofa"}
