"""Exact duplicates by progressive refinement: length, then prefix, then full text.

Most texts are told apart by their length or by their first characters.  Each
step only looks at texts that the step before could not tell apart:

1. count texts per length;
2. among lengths that occur more than once, count texts per hash of the prefix;
3. hash the full text only where length and prefix both occur more than once.

What a step leaves over is passed on as a table of hash slots.  It has at most
``slots`` rows whatever the size of the corpus, so it can be broadcast; two keys
that share a slot only cost a hash that was not needed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .common import lower_ascii, only_rows, saved, text_hash, whole_text

SLOTS = 1 << 18
PREFIX_CHARS = 200


def _slot(slots: int, *keys: Column) -> Column:
    return F.pmod(F.xxhash64(*keys), F.lit(slots))


def _repeated(rows: DataFrame, slots: int, *keys: str) -> DataFrame:
    """Slots of the keys that more than one row has."""
    counts = rows.groupBy(*keys).agg(F.count("*").alias("n")).where("n > 1")
    return F.broadcast(counts.select(_slot(slots, *map(F.col, keys)).alias("slot"), F.lit(True).alias("repeated")).distinct())


def exact_groups(docs: DataFrame, digests: bool = False, slots: int = SLOTS, prefix_chars: int = PREFIX_CHARS) -> DataFrame:
    """Group documents whose texts are equal after lower-casing A-Z.

    Reads ``doc_id`` and ``text`` and returns a row for each input row: doc_id,
    keep_id (largest doc_id of the group), group_size, kept and text_hash.  With
    ``digests``, text_sha256 holds the SHA-256 of every normalised text, also of
    those that needed no full hash to be told apart.

    A null text counts as empty, and empty texts equal each other.  Null ids
    come before all others.  Where the row to keep is there several times,
    ``kept`` is true for just one of them.
    """
    text = lower_ascii(whole_text())
    length = F.octet_length(whole_text())
    prefix = F.xxhash64(lower_ascii(F.substring(whole_text(), 1, prefix_chars)))

    lengths = _repeated(docs.select(length.alias("length")), slots, "length")
    same_length = docs.select(whole_text().alias("text"), length.alias("length")).join(
        lengths, _slot(slots, F.col("length")) == F.col("slot"), "left_semi"
    )
    prefixes = _repeated(same_length.select("length", prefix.alias("prefix")), slots, "length", "prefix")

    sha = F.sha2(text, 256)
    rows = docs.select("doc_id", "text", length.alias("length"), prefix.alias("prefix")).join(
        prefixes, _slot(slots, F.col("length"), F.col("prefix")) == F.col("slot"), "left"
    )
    told_apart = F.concat_ws(":", "length", "prefix")
    keyed = saved(
        rows.select(
            "doc_id",
            text_hash().alias("text_hash"),
            F.monotonically_increasing_id().alias("row"),
            F.when(F.col("repeated"), sha).otherwise(told_apart).alias("key"),
            *([sha.alias("text_sha256")] if digests else []),
        )
    )
    groups = saved(
        keyed.groupBy("key").agg(F.max(F.struct("doc_id", "row")).alias("keep"), F.count("*").alias("group_size"))
    )
    return keyed.join(groups, "key").select(
        "doc_id",
        F.col("keep.doc_id").alias("keep_id"),
        "group_size",
        (F.col("row") == F.col("keep.row")).alias("kept"),
        "text_hash",
        *(["text_sha256"] if digests else []),
    )


def drop_copies(docs: DataFrame) -> DataFrame:
    """Keep one document, the one with the largest doc_id, of each group of equal texts.

    All columns are returned as they are.  Rows that are alike in id and text
    count as one document.
    """
    return only_rows(docs, exact_groups(docs).where("kept"))
