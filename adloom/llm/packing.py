"""Pack tokenised documents into as few training sequences as possible.

Documents longer than a sequence are cut; the pieces that fill a sequence alone
need no search.  The others are dealt at random into groups of some thousands,
large enough that hardly any room is lost at their edges.  Each group is packed
by a grouping genetic algorithm on several islands, which are tasks of their own;
between epochs each island gets the best packing of its neighbour.
"""

from __future__ import annotations

import zlib

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StructField, StructType

from . import bins
from .common import blocks, saved, whole_text
from .tokens import word_tokens

SEQUENCE = 2048
#: Characters that a task tokenises at a time.
BLOCK_CHARS = 2_000_000
GROUP = 4096
ISLANDS = 2
EPOCHS = 2


def tokenised_pieces(docs: DataFrame, tokenizer: str, end_id: int = 0, length: int = SEQUENCE, with_ids: bool = False) -> DataFrame:
    """The pieces of each document: doc_id, piece, start, length, ids_crc32 and, if asked for, ids.

    ``tokenizer`` is the text of a tokenizer file.  ``end_id`` closes each document.
    Null texts count as empty ones, which have one piece with ``end_id`` alone.
    """
    data = docs.sparkSession.sparkContext.broadcast(tokenizer)
    end = end_id.to_bytes(4, "little")

    kind = StructType([StructField("total", LongType()), StructField("crcs", ArrayType(LongType())), StructField("ids", ArrayType(ArrayType(IntegerType())))])

    @F.pandas_udf(kind)
    def cut(texts: pd.Series) -> pd.DataFrame:
        encode = word_tokens(data.value).encode
        found = [ids + end for block in blocks(texts, BLOCK_CHARS) for ids in encode(block)]
        pieces = [[ids[i : i + 4 * length] for i in range(0, len(ids), 4 * length)] for ids in found]
        numbers = [[np.frombuffer(p, np.int32) for p in document] if with_ids else None for document in pieces]
        return pd.DataFrame({"total": [len(ids) // 4 for ids in found], "crcs": [[zlib.crc32(p) for p in document] for document in pieces], "ids": numbers})

    start = F.col("piece").cast("bigint") * length
    # Spark would otherwise tokenise once for each part of the result
    once = cut.asNondeterministic()
    pieces = docs.select("doc_id", once(whole_text()).alias("all")).select("doc_id", "all", F.posexplode("all.crcs").alias("piece", "ids_crc32"))
    pieces = pieces.select("doc_id", "piece", F.col("all.total").alias("total"), "ids_crc32", F.col("all.ids").alias("ids"))
    ids = [F.col("ids")[F.col("piece")].alias("ids")] if with_ids else []
    return pieces.select("doc_id", "piece", start.alias("start"), F.least(F.col("total") - start, F.lit(length)).alias("length"), "ids_crc32", *ids)


def _packed_groups(groups: DataFrame, parts: int, capacity: int, islands: int, epochs: int) -> DataFrame:
    """The best packing of each of ``parts`` groups (part, sizes) as (part, bins): the bin of each item."""

    @F.pandas_udf(StructType([StructField("bins", ArrayType(IntegerType())), StructField("used", IntegerType())]))
    def evolve(sizes: pd.Series, seeds: pd.Series, own: pd.Series, migrant: pd.Series) -> pd.DataFrame:
        found = []
        for lengths, seed, *elites in zip(sizes, seeds, own, migrant):
            packings = []
            for numbers in elites:
                if numbers is not None:
                    packing: bins.Packing = [[] for _ in range(max(numbers) + 1)]
                    for item, number in enumerate(numbers):
                        packing[number].append(item)
                    packings.append(packing)
            best = bins.evolve(lengths.tolist(), capacity, packings, int(seed))
            places = [0] * len(lengths)
            for number, members in enumerate(best):
                for item in members:
                    places[item] = number
            found.append((places, len(best)))
        return pd.DataFrame(found, columns=["bins", "used"])

    ring = Window.partitionBy("part").orderBy("island")
    everyone = ring.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    nobody = F.lit(None).cast("array<int>")
    state = groups.select("part", "sizes", F.explode(F.sequence(F.lit(1), F.lit(islands))).alias("island"), nobody.alias("own"), nobody.alias("migrant"))
    for epoch in range(epochs):
        seed = F.xxhash64("part", "island", F.lit(epoch))
        spread = state.repartition(parts * islands, "part", "island")  # a task for each, as they compute for long
        state = saved(spread.select("part", "sizes", "island", evolve("sizes", seed, "own", "migrant").alias("best")))
        best = state
        state = state.select(
            "part", "sizes", "island", F.col("best.bins").alias("own"),
            F.coalesce(F.lead("best.bins").over(ring), F.first("best.bins").over(everyone)).alias("migrant"),
        )
    return best.groupBy("part").agg(F.min_by("best.bins", F.struct("best.used", "island")).alias("bins"))


def pack(pieces: DataFrame, capacity: int = SEQUENCE, group: int = GROUP, islands: int = ISLANDS, epochs: int = EPOCHS) -> DataFrame:
    """Give each row of ``pieces`` (with a ``length`` of 1 to ``capacity``) a sequence_id and its offset there.

    All columns of ``pieces`` are kept.  Rows that are alike are packed like any others.
    """
    names = pieces.columns
    rows = saved(pieces.select(F.struct(*names).alias("item"), F.monotonically_increasing_id().alias("row")))
    alone = F.col("item.length") >= capacity
    parts = max(1, round(rows.where(~alone).count() / group))
    dealt = rows.where(~alone).groupBy(F.pmod(F.xxhash64("row"), F.lit(parts)).alias("part"))
    groups = saved(dealt.agg(F.collect_list(F.struct("row", F.col("item.length").cast("int").alias("length"))).alias("items")))
    sizes = groups.select("part", F.col("items.length").alias("sizes"))
    placed = (
        groups.join(_packed_groups(sizes, parts, capacity, islands, epochs), "part")
        .select("part", F.explode(F.arrays_zip("items", "bins")).alias("z"))
        .select("z.items.row", "z.items.length", (F.col("part") * (1 << 31) + F.col("z.bins")).alias("sequence_id"))
    )
    before = Window.partitionBy("sequence_id").orderBy("row").rowsBetween(Window.unboundedPreceding, -1)
    placed = placed.select("row", "sequence_id", F.coalesce(F.sum("length").over(before), F.lit(0)).cast("bigint").alias("offset"))
    # negative numbers are free for those that fill a sequence alone
    full = rows.where(alone).select("item.*", (-1 - F.col("row")).alias("sequence_id"), F.lit(0).cast("bigint").alias("offset"))
    return rows.where(~alone).join(placed, "row").select("item.*", "sequence_id", "offset").union(full)
