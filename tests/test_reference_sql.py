"""Each job against its DuckDB reference SQL on the sf0.01 and odd report sets."""

import os

import pytest

from adloom import jobs
from adloom.oracles import ORACLES, PARTIAL_ORACLES
from compare import compare, duck

SETS = ["sf0.01", "odd"]


@pytest.mark.parametrize("report_set", SETS)
@pytest.mark.parametrize("name", sorted(ORACLES))
def test_matches_reference_sql(spark, data_dir, report_set, name):
    report_dir = os.path.join(data_dir, report_set)
    problems = compare(getattr(jobs, name)(spark, report_dir), duck(report_dir), ORACLES[name])
    assert not problems, "\n".join(problems)


@pytest.mark.parametrize("name", sorted(PARTIAL_ORACLES))
def test_findings_match_reference_sql(spark, data_dir, name):
    report_dir = os.path.join(data_dir, "sf0.01")
    df = getattr(jobs, name)(spark, report_dir).drop("message")
    problems = compare(df, duck(report_dir), PARTIAL_ORACLES[name])
    assert not problems, "\n".join(problems)
