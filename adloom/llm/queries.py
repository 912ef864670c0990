"""Each corpus operator on the tables of a folder, with the parameters used in production."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .article import extract_articles
from .exact_dedup import exact_groups
from .language import identify
from .leaks import leaked_items
from .packing import pack, tokenised_pieces
from .personal_data import PATTERNS, find_personal_data, span_list
from .quality import score_quality
from .search import search
from .simhash import near_duplicates
from .token_counts import count_tokens, model_data
from .tokens import tokenizer_data
from .toxicity import score_toxicity


def _table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


def exact_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Which documents are equal but for the case of A-Z, and which of them stays."""
    groups = exact_groups(_table(spark, sf_dir, "documents"), digests=True)
    return groups.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def simhash_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 64-bit fingerprint of each document and the component of near copies it is in."""
    found = near_duplicates(_table(spark, sf_dir, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id", "kept")


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The language of each document, learned from four fifths of the labelled ones."""
    return identify(_table(spark, sf_dir, "documents"))


def packed_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Where each piece of each document lies in training sequences of 2048 tokens."""
    return pack(tokenised_pieces(_table(spark, sf_dir, "documents"), tokenizer_data("word_bpe_49k.json")))


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Which documents hold which benchmark items, word for word or nearly so."""
    return leaked_items(_table(spark, sf_dir, "documents"), _table(spark, sf_dir, "benchmark"))


def toxic_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How likely each document is toxic, learned from four fifths of the labels."""
    return score_toxicity(_table(spark, sf_dir, "documents"), _table(spark, sf_dir, "labels"))


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How likely each document is good text, learned from three quarters of the labels."""
    return score_quality(_table(spark, sf_dir, "documents"), _table(spark, sf_dir, "labels"))


def page_articles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The main text of each web page."""
    return extract_articles(_table(spark, sf_dir, "pages"))


def personal_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How much personal data each document holds, and where."""
    found = find_personal_data(_table(spark, sf_dir, "documents"))
    return found.select(
        "doc_id",
        *[F.size(k).cast("bigint").alias(f"n_{k}") for k in PATTERNS],
        F.sha2(span_list(*PATTERNS), 256).alias("base_sha256"),
        span_list(*PATTERNS, "term").alias("spans"),
    )


def best_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 20 documents that match each benchmark item best."""
    return search(_table(spark, sf_dir, "documents"), _table(spark, sf_dir, "benchmark"))


def document_tokens(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many tokens each document has, and whether they are more than 4096."""
    return count_tokens(_table(spark, sf_dir, "documents"), model_data("piece_bpe_32k.model"))
