"""Near duplicates by SimHash fingerprints and covering locality-sensitive hashing.

A fingerprint has 64 bits; near copies differ in at most ``RADIUS`` of them.  To
find all such pairs without comparing everything, each bit position gets a
vector of ``RADIUS + 1`` bits, and for each of the 7 non-zero vectors v one table
keeps the fingerprint's bits whose vector has an odd product with v.  Any two
differing positions leave at least one v whose table reads neither of them.  So
every pair within the radius meets in some table: no pair is missed by chance.
"""

from __future__ import annotations

from itertools import accumulate

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from .common import only_rows, saved, text_hash
from .components import components

RADIUS = 2
SHINGLE_WORDS = 3
SEED = 42
#: Buckets up to this size are compared pair by pair; larger ones meet at common neighbours.
PAIRWISE = 32

_LANES = np.uint64(0x0101010101010101)


def covering_masks(radius: int = RADIUS, bits: int = 64) -> list[int]:
    """Bit masks of which at least one avoids any given ``radius`` positions."""
    vectors = range(1, 2 ** (radius + 1))
    return [sum(1 << i for i in range(bits) if (v & (i % len(vectors) + 1)).bit_count() % 2) for v in vectors]


def _signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def fingerprint(text: str | None, words_per_shingle: int = SHINGLE_WORDS) -> int:
    """SimHash of the word shingles of a text; 0 if it has no words."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = list(accumulate((len(w) + 1 for w in words), initial=0))
    hashed = xxhash.xxh64_intdigest
    last = ends[min(words_per_shingle, len(words)) :]
    hashes = np.fromiter((hashed(joined[a : b - 1], SEED) for a, b in zip(ends, last)), np.uint64, len(last))
    # eight counters of eight bits side by side: sums of up to 255 hashes don't overflow
    starts = np.arange(0, len(hashes), 255)
    votes = np.empty((8, 8), np.int64)
    for bit in range(8):
        sums = np.add.reduceat((hashes >> np.uint64(bit)) & _LANES, starts)
        votes[:, bit] = sums.view(np.uint8).reshape(-1, 8).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * votes.ravel() > len(hashes), bitorder="little").view("<u8")[0])


@F.pandas_udf(LongType())
def _fingerprints(texts: pd.Series) -> pd.Series:
    return pd.Series([_signed(fingerprint(t)) for t in texts], dtype="int64")


def near_links(points: DataFrame) -> DataFrame:
    """Link distinct fingerprints (column ``fp``) that differ in at most two bits.

    Returns (a, b) such that every pair within the radius is connected, directly
    or over others within the radius of each.
    """
    tables = F.array(*[F.struct(F.lit(m).alias("mask"), F.col("fp").bitwiseAND(F.lit(m)).alias("part")) for m in map(_signed, covering_masks())])
    keys = saved(points.select("fp", F.explode(tables).alias("t")).select("fp", "t.mask", "t.part"))
    sizes = saved(keys.groupBy("mask", "part").agg(F.count("*").alias("n")).where("n > 1"))
    met = keys.join(sizes, ["mask", "part"])

    groups = met.where(F.col("n") <= PAIRWISE).groupBy("mask", "part").agg(F.collect_list("fp").alias("fps"))
    near = F.filter("fps", lambda y: (y > F.col("a")) & (F.bit_count(y.bitwiseXOR(F.col("a"))) <= RADIUS))
    pairs = groups.select("fps", F.explode("fps").alias("a")).select("a", F.explode(near).alias("b"))

    # Two fingerprints are within two bits exactly if they share a point at most one bit from each.
    # All that share a point are near each other, so linking them to one of them is enough.
    flips = F.array(F.lit(0).cast("bigint"), *[F.lit(_signed(1 << i)) for i in range(64)])
    free = F.filter(flips, lambda f: f.bitwiseAND(F.col("mask")) == 0)
    around = met.where(F.col("n") > PAIRWISE).select("fp", F.explode(free).alias("flip"))
    around = saved(around.select("fp", F.col("fp").bitwiseXOR(F.col("flip")).alias("point")).distinct())
    hubs = saved(around.groupBy("point").agg(F.min("fp").alias("hub"), F.count("*").alias("n")).where("n > 1"))
    stars = around.join(hubs, "point").where("fp <> hub").select(F.col("hub").alias("a"), F.col("fp").alias("b"))
    return pairs.union(stars).distinct()


def near_duplicates(docs: DataFrame) -> DataFrame:
    """Assign each document to its component of near copies.

    Reads ``doc_id`` and ``text`` and returns a row for each input row: doc_id,
    fingerprint (bigint), component_id (smallest doc_id reachable over links of
    at most two differing bits, its own included), kept (true for one row of each
    component, which has that doc_id) and text_hash.

    Null and empty texts have the fingerprint zero and are linked like any other.
    Null ids are passed over when the smallest is sought.
    """
    prints = docs.select("doc_id", text_hash().alias("text_hash"), _fingerprints("text").alias("fp"))
    prints = saved(prints.withColumn("row", F.monotonically_increasing_id()))
    first = F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "row"))
    points = saved(prints.groupBy("fp").agg(first.alias("first")))
    labels = components(near_links(points.select("fp")))
    member = points.join(labels, F.col("fp") == F.col("node"), "left").select(
        "fp", "first", F.coalesce("component", "fp").alias("component")
    )
    member = saved(member)
    firsts = saved(member.groupBy("component").agg(F.min("first").alias("lead")))
    leads = saved(member.join(firsts, "component").select("fp", "lead"))
    return prints.join(leads, "fp").select(
        "doc_id",
        F.col("fp").alias("fingerprint"),
        F.col("lead.doc_id").alias("component_id"),
        (F.col("row") == F.col("lead.row")).alias("kept"),
        "text_hash",
    )


def drop_near_copies(docs: DataFrame) -> DataFrame:
    """Keep the document with the smallest doc_id of each component, with all columns."""
    return only_rows(docs, near_duplicates(docs).where("kept"))
