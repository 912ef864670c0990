"""Where terms sell, real changes and backtests, against plain Python over made-up lines."""

import random
import re
from datetime import date, timedelta
from itertools import combinations

import numpy as np
import pytest

from adloom import jobs
from adloom.operators import backtest, change_test, routing
from rows import raw_table

TERMS = "search_term string, campaign_id string, clicks long, spend double, revenue double"
CAMPAIGNS = "row_id long, campaign_id string, campaign_name string, status string"
RUNNING = [(1, "a", "A", "enabled"), (2, "b", "B", ""), (3, "c", "C", "Paused"), (4, "d", "D", "ENABLED"), (5, "e", "E", "archived")]


def split(text):
    return re.findall(r"\w+", text.lower())


@pytest.fixture(scope="module")
def lines():
    r = random.Random(4)
    texts = ["oak bed", "Bed, oak", "OAK  bed!", "café", "sofa", "?!", "bed"]
    rows = [(r.choice(texts), r.choice("abcdef"), r.randrange(6), r.randrange(1, 9) / 2, r.choice([0, 0, 3, 30]) * 1.0) for _ in range(500)]
    # two homes with the same revenue, and pairs exactly at each limit
    return rows + [("tie", "d", 10, 10.0, 30.0), ("tie", "b", 10, 5.0, 30.0), ("tie", "a", 10, 10.0, 15.0), ("edge", "a", 10, 10.0, 30.0), ("edge", "b", 9, 9.0, 0.0), ("edge", "d", 10, 9.0, 0.0)]


def sales(lines):
    sums = {}
    for text, campaign, *values in lines:
        if split(text) and campaign in "abd":
            sums.setdefault((" ".join(split(text)), campaign), []).append(values)
    sums = {k: [round(sum(c), 6) for c in zip(*v)] for k, v in sums.items()}
    return {k: (*v, round(v[2] / v[1], 6) if v[1] > 0 else 0.0) for k, v in sums.items()}


def test_routing(spark, lines):
    want, pairs = set(), {k: v for k, v in sales(lines).items() if v[0] >= 10}
    for (term, campaign), v in pairs.items():
        homes = sorted((-o[2], c, o[3]) for (t, c), o in pairs.items() if t == term and o[3] >= 3)
        if homes and v[3] < 1.5:
            want.add((term, campaign, *v, *homes[0][1:]))
    got = routing.search_term_routing(spark.createDataFrame(lines, TERMS), spark.createDataFrame(RUNNING, CAMPAIGNS)).collect()
    assert {tuple(r) for r in got} == want and len(got) == len(want) > 0
    assert [(r.campaign_id, r.home_campaign_id) for r in got if r.term == "edge"] == [("d", "a")]


def test_placement(spark, lines):
    new = [(n, f"k{n}", "broad", [t]) for n, t in enumerate(["Oak bed", "bed oak", "tie", "edge", "?!", "unheard of", "sofa", "Oak bed"])]
    rec = spark.createDataFrame(new, "rank long, keyword_text string, match_type string, source_search_terms array<string>")
    got = {r["rank"]: tuple(r)[3:] for r in routing.keyword_placement(rec, spark.createDataFrame(lines, TERMS), spark.createDataFrame(RUNNING, CAMPAIGNS)).collect()}
    for rank, _, _, (text,) in new:
        found = [(not (v[0] >= 10 and v[3] >= 3), -v[2], -v[0], c, v) for (t, c), v in sales(lines).items() if t == " ".join(split(text))]
        want = (min(found)[3], min(found)[3].upper(), *min(found)[4][:3]) if found else ("default_campaign", "", 0, 0.0, 0.0)
        assert got[rank] == want
    assert len(got) == len(new)


def test_p_values_equal_all_deals():
    r = np.random.default_rng(1)
    for days, before in ((6, 3), (9, 2), (16, 8), (18, 9)):
        wholes = r.integers(0, 900, days).astype(float)
        parts = np.floor(wholes * r.random(days) / 5)
        after = np.arange(days) >= before

        def apart(first):
            mask = np.isin(np.arange(days), first)
            rates = [100 * parts[m].sum() / wholes[m].sum() if wholes[m].sum() else 0 for m in (mask, ~mask)]
            return abs(rates[0] - rates[1])

        ways = [apart(c) for c in combinations(range(days), before)]
        want = np.mean(np.array(ways) >= apart(range(before)) - 1e-9)
        assert change_test.p_value(parts, wholes, after) == pytest.approx(want, abs=1e-12 if len(ways) <= change_test.DEALS else 0.02)


def test_changes_of_campaigns(spark):
    day, rows = date(2026, 12, 1), []
    for n in range(-16, 16):
        text = (day + timedelta(n)).isoformat()
        # rises for good, swings with the weekday, and has too few clicks
        rows += [("up", text, 1000, 100 if n >= 0 else 50 + n % 3, 10), ("swings", text, 1000, 20 + 60 * (n % 2), 2), ("small", text, 100, 5, 1)]
    rows += [("new", "2026-12-02", 5000, 100, 1), ("old", "2026-01-01", 5000, 100, 1), ("up", "no date", 10**6, 0, 0)]
    table = spark.createDataFrame(rows, "campaign_id string, report_date string, impressions long, clicks long, conversions long")
    got = {(r.campaign_id, r.metric): r for r in change_test.campaign_change_test(table, day).collect()}
    assert {c for c, _ in got} == {"up", "swings", "small", "new"} and len(got) == 8
    assert got["up", "ctr"].verdict == "better" and got["up", "ctr"].after_rate == 10 and got["up", "ctr"].p_value < 0.01
    assert got["up", "conversion_rate"].verdict == "too small" and got["up", "conversion_rate"].p_value is None
    assert got["swings", "ctr"].verdict == "no change" and got["small", "conversion_rate"].verdict == "too small"
    assert (got["new", "ctr"].before_rate, got["new", "ctr"].verdict) == (0, "too small")
    assert change_test.campaign_change_test(table.limit(0), day).count() == 0


def test_backtest(spark, lines):
    negatives = [(1, "bed", "phrase", "account", ["a"]), (2, "Oak bed", "exact", "campaign", ["a", "b"]), (3, "stool", "exact", "account", [])]
    keywords = [(1, "bed oak", "broad"), (2, "oak bed", "exact"), (3, "oak bed", "exact"), (4, "oak", "phrase"), (5, "!", "broad"), (6, "oak sofa", "broad")]
    got = {(r.kind, r["rank"]): r for r in backtest.backtest(
        spark.createDataFrame(negatives, "rank long, negative_keyword string, match_type string, application_level string, affected_campaigns array<string>"),
        spark.createDataFrame(keywords, "rank long, keyword_text string, match_type string"), spark.createDataFrame(lines, TERMS),
    ).collect()}

    def hits(text, match_type, words):
        part = split(text)
        if not part or match_type == "broad":
            return bool(part) and set(part) <= set(words)
        return part == words if match_type == "exact" else any(words[i : i + len(part)] == part for i in range(len(words)))

    every = [("negative", r, t, m, None if level == "account" else c) for r, t, m, level, c in negatives] + [("keyword", *k, None) for k in keywords]
    assert len(got) == len(every)
    for kind, rank, text, match_type, campaigns in every:
        hit = [v for t, c, *v in lines if hits(text, match_type, split(t)) and (campaigns is None or c in campaigns)]
        row, spend, revenue = got[kind, rank], sum(v[1] for v in hit), sum(v[2] for v in hit)
        assert (row.item, row.later_lines, row.later_spend, row.later_revenue) == (text, len(hit), spend, revenue)
        assert row.held_up == (None if not spend else revenue / spend < 1.5 if kind == "negative" else revenue / spend >= 3)


def test_backtest_reads_days_once(spark, tmp_path, monkeypatch):
    """The analyses get lines whose days are written already."""
    days = ["2026-11-30", "12/01/2026", "no day", "2026-12-02"]
    lines = [{"search_term": f"term {n}", "campaign_id": "1", "spend": "9", "report_date": day} for n, day in enumerate(days)]
    for kind in ("campaign_report", "keyword_report", "search_term_report", "product_report"):
        raw_table(spark, kind, lines if kind == "search_term_report" else []).write.parquet(str(tmp_path / f"{kind}.parquet"))
    seen, run = [], backtest.backtest
    monkeypatch.setattr(backtest, "backtest", lambda *tables: seen.append(tables[2]) or run(*tables))
    jobs.recommendation_backtest(spark, str(tmp_path), str(tmp_path / "out"))
    assert sorted(r.search_term for r in seen[0].collect()) == ["term 1", "term 3"]
    assert "report_date" not in seen[0].columns and all("dated_search_terms" in path for path in seen[0].inputFiles())
