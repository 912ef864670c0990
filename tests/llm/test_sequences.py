"""From documents to packed token ids; all texts are made up."""

import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from adloom.llm import language
from adloom.llm.packing import tokenised_pieces
from adloom.llm.tokens import tokenizer_data


@pytest.fixture(scope="module")
def tokenizer():
    return tokenizer_data("word_bpe_49k.json")


def plain_ids(tokenizer, text):
    return Tokenizer.from_str(tokenizer).encode(text or "", add_special_tokens=False).ids + [0]


def test_pieces_equal_a_plain_run(corpus, tokenizer):
    texts = [None, "", "a|b | c", "<|startoftext|> x", "<|ENDOFTEXT|>", "Don't STOP, É é İ ß.", "one two " * 3000, "日本語 テキスト", "||", "x y z"]
    rows = tokenised_pieces(corpus([(n, t, None) for n, t in enumerate(texts)]), tokenizer, with_ids=True).collect()
    for n, text in enumerate(texts):
        found = sorted((r for r in rows if r.doc_id == n), key=lambda r: r.piece)
        ids = plain_ids(tokenizer, text)
        assert [i for r in found for i in r.ids] == ids
        assert [r.start for r in found] == list(range(0, len(ids), 2048)) and all(r.length == len(r.ids) for r in found)
        assert all(r.ids_crc32 == zlib.crc32(np.array(r.ids, "<u4").tobytes()) for r in found)


def test_texts_without_labels_stay(corpus):
    docs = corpus([(1, "some words", None), (2, None, None), (3, "12 !", None), (4, "наконец", None)])
    assert sorted(r.doc_id for r in language.drop_unknown(docs).collect()) == [1, 4]


def test_texts_that_no_language_fits_go(corpus):
    r = random.Random(2)
    make = lambda ends, n=40: " ".join(r.choice(["ka", "to", "ri"]) + r.choice(ends) for _ in range(n))
    known = [(n, make(["ing", "ed"]) if n % 2 else make(["ung", "heit"]), "en" if n % 2 else "de") for n in range(80)]
    docs = corpus([*known, (900, "12 !", "en"), (901, make(["ing"]), None)])
    kept = {x.doc_id for x in language.drop_unknown(docs).collect()}
    assert kept == {*range(80), 901}
    assert language.drop_unknown(docs, 1.01).count() == 0


def test_long_words_are_cut_between_characters():
    parts = language.words_of("あいうえおかきくけこ" * 3)
    assert "".join(p.decode() for p in parts) == "あいうえおかきくけこ" * 3 and max(map(len, parts)) <= language.WORD_BYTES
