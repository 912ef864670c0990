"""Rows that are odd in every way the corpus operators must bear; made up for the tests."""

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, kept string, row string"


@pytest.fixture(scope="session")
def corpus(spark):
    """Build a table of documents, with extra columns whose names operators use themselves."""

    def build(rows):
        return spark.createDataFrame([(i, t, lang, "s", len(t or ""), "x", "y") for i, t, lang in rows], SCHEMA)

    return build
