import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from adloom.llm import search

TERM = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def terms(text):
    return re.findall(TERM, "".join(c.lower() if c.isascii() else c for c in text or ""))


def all_scores(docs, queries, k):
    """Score every document for every query."""
    counts = [(i, Counter(terms(t))) for i, t in docs if terms(t)]
    total, length = len(counts), sum(sum(c.values()) for _, c in counts)
    holding = Counter(t for _, c in counts for t in c)
    for item, text in set(queries):
        scores = []
        for doc, c in counts:
            m = 75 + 25 * sum(c.values()) * total // length
            weight = lambda t: math.floor(1000 * math.log((2 * total + 2) / (2 * holding[t] + 1)))
            score = sum(weight(t) * (1_000_000_000 * c[t] // (1000 * c[t] + 12 * m)) for t in terms(text))
            if score > 0:
                scores.append((-score, doc))
        yield from ((item, n, doc, -score) for n, (score, doc) in enumerate(sorted(scores)[:k], 1))


@pytest.mark.parametrize("per_pass", [2, 100])
def test_best_documents_equal_scoring_all(spark, corpus, monkeypatch, per_pass):
    """Made-up words, with copies, ties, null and long texts; segments of a few documents each."""
    monkeypatch.setattr(search, "SEGMENT_CELLS", 20_000)
    monkeypatch.setattr(search, "FIRST_DOCS", 50)
    r = random.Random(3)
    words = [f"w{n}é" if n % 7 else f"W{n}" for n in range(200)]
    pick = lambda n: " ".join(words[min(199, int(r.paretovariate(0.4)))] for _ in range(n))
    docs = [(n, pick(r.randrange(1, 60))) for n in range(600)] + [(n, "the same text; w5é w9é") for n in range(1000, 1060)]
    docs += [(2000, None), (2001, ""), (2002, "?! -"), (2003, pick(30_000))]
    queries = [(n, pick(12)) for n in range(6)] + [(7, None), (8, "!"), (9, "unheard of"), (10, "w5é W5é same"), (0, "w9é")] + [(11, "text")] * 2
    table = spark.createDataFrame(queries, "item_id long, text string")
    got = [(x.item_id, x.rank, x.doc_id, x.score) for x in search.search(corpus([(i, t, None) for i, t in docs]), table, 20, per_pass).collect()]
    assert sorted(got) == sorted(all_scores(docs, queries, 20))


def test_search_of_odd_tables(spark, corpus):
    queries = spark.createDataFrame([(1, "blue whale")], "item_id long, text string")
    assert search.search(corpus([]), queries).count() == search.search(corpus([(1, "a", None)]), queries.limit(0)).count() == 0
    rows = search.search(corpus([(None, "Blue", None), (2, "blue", None), (2, "blue", None), (3, "sky", None)] + [(n, "x", None) for n in range(9, 20)]), queries).collect()
    assert [(r.rank, r.doc_id) for r in rows] == [(1, None), (2, 2), (3, 2)]


def test_blocks_are_skipped_without_loss():
    r = np.random.default_rng(2)
    shares = (r.random((500, 40)) < 0.1) * r.integers(1, 1000, (500, 40)).astype(np.float32)
    weights = (r.random((40, 9)) < 0.3) * r.integers(1, 50, (40, 9)).astype(float)
    scores = shares.astype(float) @ weights
    for query, found in enumerate(search.search_segment(shares.astype(np.float32), weights, np.ones(9), 10)):
        least = max(1, np.sort(scores[:, query])[-10])
        assert found == {row: s for row, s in enumerate(scores[:, query]) if s >= least}
