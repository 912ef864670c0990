import random

import pytest

from adloom.llm.token_counts import TokenCounts, count_tokens, merges, model_data


@pytest.fixture(scope="module")
def model():
    return model_data("piece_bpe_32k.model")


def test_merges_by_rank_then_from_the_left():
    ranks = {"a": 0.0, "b": 0.0, "ab": 2.0, "aa": 1.0, "aab": 3.0}
    assert merges("aaab", ranks) == (2, []) and merges("bxb", ranks) == (0, [0, 1, 2]) and merges("", ranks) == (0, [])


def test_counts_equal_the_library(model):
    """Made-up texts of characters that tokenizers treat in special ways."""
    from sentencepiece import SentencePieceProcessor

    r = random.Random(1)
    texts = ["", " ", "<s> hi </s>", "<0x41>", "▁a▁ b", "\0", "x" * 20_000, " " * 50, "日本語 テキスト", "9" * 3000]
    texts += ["".join(r.choice(" ▁abcthe日é😀\n\t<>s/0,.") for _ in range(r.randrange(60))) for _ in range(3000)]
    of = TokenCounts(model).of
    assert [of(t) for t in texts] == [len(ids) for ids in SentencePieceProcessor(model_proto=model).encode(texts)]


def test_rows_of_documents(corpus, model):
    long = "word " * 5000
    rows = [(1, None, "en"), (2, "", None), (None, "é", "fr"), (3, long, "en"), (3, long, "en")]
    got = [(r.doc_id, r.n_bytes, r.n_tokens, r.over_limit) for r in count_tokens(corpus(rows), model).collect()]
    assert got == [(1, 0, 0, False), (2, 0, 0, False), (None, 2, 1, False)] + [(3, 25_000, 5001, True)] * 2
    assert count_tokens(corpus([]), model).count() == 0
