import random
from collections import Counter

import pytest

from adloom.llm import variants


def one_apart(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(b) - len(a) > 1 or a == b:
        return False
    same = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[same + (len(a) == len(b)) :] == b[same + 1 :]


@pytest.mark.parametrize("hand", [20, 50_000])
def test_variants_equal_comparing_all_pairs(spark, monkeypatch, hand):
    """Made-up words of few letters, so that many are near; small hands make halves that need several."""
    monkeypatch.setattr(variants, "HAND", hand)
    r = random.Random(5)
    counts = Counter("".join(r.choice("abé") for _ in range(r.randrange(4, 9))) for _ in range(150))
    for word in counts:
        counts[word] = int(r.paretovariate(0.5)) % 900 + 1
    counts["x" * 3000] = 7
    rows = [(w,) for w, n in counts.items() for _ in range(n)] + [(None,), ("",)]
    words = {w: n for w, n in counts.items() if len(w) >= 6 and n >= 5}
    want = {}
    for w, n in words.items():
        near = sorted((-words[v], v) for v in words if one_apart(w, v))
        form = near[0] if near and -near[0][0] >= 5 * n else None
        want[w] = (form and form[1], n, len(near), form and -form[0])
    got = {x.word: x for x in variants.spelling_variants(spark.createDataFrame(rows, "word string")).collect()}
    assert {w: (x.form, x.n, x.n_near, x.form_n) for w, x in got.items()} == want
    for w, x in got.items():
        root = w
        while want[root][0]:
            root = want[root][0]
        assert x.root == root


def test_variants_of_nothing(spark):
    assert variants.spelling_variants(spark.createDataFrame([], "word string")).count() == 0


def test_letter_runs(corpus):
    rows = variants.letter_runs(corpus([(1, "Déjà-VU, ÉTÉ2x", "fr"), (2, None, None), (3, "", None), (None, "a", None)])).collect()
    assert [(r.doc_id, r.word) for r in rows] == [(1, "déjà"), (1, "vu"), (1, "ÉtÉ"), (1, "x"), (None, "a")]
    assert [r.word for r in variants.letter_runs(corpus([(1, "one three fourteen", "en")]), 5).collect()] == ["three", "fourteen"]
