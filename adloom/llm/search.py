"""Find the documents that match each query best, by exact lexical scores.

A document scores the sum, over the terms of a query, of the term's weight (rare
terms weigh more) times its share in the document (more occurrences in a shorter
text count more).  All scores are whole numbers, so that equal documents tie.

Documents are searched in segments.  In each, documents are clustered by how alike
they are, and so is the list of documents of each term: what lies in one cluster is
a block.  A block keeps, for each term, the largest share among its documents.  From
these summaries follows the most that a document of the block can score; only blocks
that can't reach the scores found so far are skipped, so nothing is missed.  The same
holds for a query's frequent terms: where all of them together can't reach these
scores, their lists aren't read.  To start with good scores, the best of a
sample of the documents are looked up first.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StructField, StructType

from ..functions.ordering import first_k_per_group
from .common import blocks, saved, whole_text

#: Queries that are answered in one pass over the documents.
QUERIES_PER_PASS = 256
#: Documents whose best scores are looked up first.
FIRST_DOCS = 20_000
#: Documents times terms that a task holds at a time.
SEGMENT_CELLS = 16_000_000
#: Mean number of documents in a cluster.
CLUSTER = 64
#: Characters that a task splits into terms at a time.
BLOCK_CHARS = 4_000_000

#: A-Z become a-z; ASCII characters but letters and digits separate terms.
_TERMS = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()


def terms_of(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "surrogatepass").translate(_TERMS).split()


def _nearest(shares: np.ndarray) -> np.ndarray:
    """The cluster of each row: the row most like it, by angle, among some that are spread over all."""
    lengths = np.sqrt(np.einsum("ij,ij->i", shares, shares))
    heads = np.linspace(0, len(shares) - 1, max(1, len(shares) // CLUSTER)).astype(int)
    return (shares @ (shares[heads] / np.maximum(lengths[heads], 1)[:, None]).T).argmax(axis=1)


def search_segment(shares: np.ndarray, weights: np.ndarray, floors: np.ndarray, k: int) -> list[dict[int, float]]:
    """For each query, the score of each row that is among its ``k`` best, those that tie with the last included.

    ``shares`` (row, term) and ``weights`` (term, query) hold whole numbers.  Rows below
    a query's floor, which is over 0, don't count.
    """
    clusters = _nearest(shares)
    order = np.argsort(clusters, kind="stable")
    lists, clusters = np.ascontiguousarray(shares[order].T), clusters[order]
    floors = floors.copy()
    most = weights * lists.max(axis=1)[:, None]  # what each term adds at most
    rising = np.argsort(most, axis=0)
    limits = np.empty_like(most)  # and with all terms that add no more than it
    np.put_along_axis(limits, rising, np.take_along_axis(most, rising, axis=0).cumsum(axis=0), axis=0)
    found: list[dict[int, float]] = [{} for _ in floors]
    for term in np.argsort(-most.max(axis=1)):
        asking = np.flatnonzero((most[term] > 0) & (limits[term] >= floors))
        if not len(asking):
            continue
        rows = np.flatnonzero(lists[term])
        firsts = np.flatnonzero(np.diff(clusters[rows], prepend=-1))
        block = np.repeat(np.arange(len(firsts)), np.diff(firsts, append=len(rows)))
        terms = np.flatnonzero(weights[:, asking].any(axis=1))
        listed, weight = lists[np.ix_(terms, rows)], weights[np.ix_(terms, asking)]
        summaries = np.maximum.reduceat(listed, firsts, axis=1)
        worth = weight.T @ summaries >= floors[asking][:, None]
        for n, query in enumerate(asking):
            chosen, own = np.flatnonzero(worth[n, block]), np.flatnonzero(weight[:, n])
            if not len(chosen):
                continue
            scores = weight[own, n] @ listed[np.ix_(own, chosen)]
            good = scores >= floors[query]
            best = found[query]
            best.update(zip(order[rows[chosen[good]]].tolist(), scores[good].tolist()))
            if len(best) > k:
                floors[query] = sorted(best.values())[-k]
                found[query] = {row: score for row, score in best.items() if score >= floors[query]}
    return found


def _term_counts(docs: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """For each document with terms: doc_id, size (its number of terms), and terms and counts of those in ``vocabulary``."""
    known = docs.sparkSession.sparkContext.broadcast(vocabulary)
    kind = StructType([StructField("size", IntegerType()), StructField("terms", ArrayType(IntegerType())), StructField("counts", ArrayType(IntegerType()))])

    @F.pandas_udf(kind)
    def count(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for block in blocks(texts, BLOCK_CHARS):
            for terms in map(terms_of, block):
                numbers, counts = np.unique(np.fromiter(map(known.value.get, terms, repeat(-1)), np.int32, len(terms)), return_counts=True)
                asked = numbers >= 0
                rows.append((len(terms), numbers[asked], counts[asked].astype(np.int32)))
        return pd.DataFrame(rows, columns=["size", "terms", "counts"])

    # Spark would otherwise count once more for the filter
    return docs.select("doc_id", count.asNondeterministic()(whole_text()).alias("found")).select("doc_id", "found.*").where("size > 0")


def _best(counted: DataFrame, weights: np.ndarray, floors: np.ndarray, k: int) -> DataFrame:
    """The ``k`` best rows of each query as (query, score, doc_id, nth); ``counted`` has doc_id, terms, counts and length."""
    asked = counted.sparkSession.sparkContext.broadcast((weights, floors))
    id_type = counted.schema["doc_id"].dataType
    step = max(1, SEGMENT_CELLS // max(1, len(weights)))

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        weights, floors = asked.value
        for batch in batches:
            for at in range(0, len(batch), step):
                docs = batch.iloc[at : at + step]
                shares = np.zeros((len(docs), len(weights)), np.float32)
                rows = np.repeat(np.arange(len(docs)), docs["terms"].map(len))
                counts = np.concatenate(docs["counts"].tolist()).astype(np.int64)
                shares[rows, np.concatenate(docs["terms"].tolist())] = 1_000_000_000 * counts // (1000 * counts + 12 * docs["length"].to_numpy()[rows])
                for query, best in enumerate(search_segment(shares, weights, floors, k)):
                    if best:
                        top = docs.iloc[list(best)][["unnamed", "doc_id"]].assign(query=query, score=np.fromiter(best.values(), np.int64))
                        yield top.sort_values(["score", "unnamed", "doc_id"], ascending=[False, False, True]).head(k)[["query", "score", "unnamed", "doc_id"]]

    # pandas has no whole numbers beside nulls
    named = counted.select(F.col("doc_id").isNull().alias("unnamed"), F.coalesce("doc_id", F.lit("0").cast(id_type)).alias("doc_id"), "terms", "counts", "length")
    found = named.mapInPandas(search, f"query int, score long, unnamed boolean, doc_id {id_type.simpleString()}")
    best = found.select("query", "score", F.when(~F.col("unnamed"), F.col("doc_id")).alias("doc_id"))
    return first_k_per_group(best, ["query"], [("score", False), ("doc_id", True)], k).withColumnRenamed("_nth", "nth")


def _answers(docs: DataFrame, texts: list[str | None], k: int) -> DataFrame | None:
    """The ``k`` best documents of each text as (query, nth, doc_id, score); none if no text has terms."""
    vocabulary: dict[bytes, int] = {}
    queries = [[vocabulary.setdefault(t, len(vocabulary)) for t in terms_of(text)] for text in texts]
    if not vocabulary:
        return None
    counted = saved(_term_counts(docs, vocabulary))
    total, terms = counted.agg(F.count("*"), F.coalesce(F.sum("size"), F.lit(0))).first()
    if not total:
        return None
    holding = np.zeros(len(vocabulary))
    # as many rows as the queries have terms
    for term, n in counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        holding[term] = n
    weights = np.zeros((len(vocabulary), len(queries)))
    for query, asked in enumerate(queries):
        for term in asked:
            weights[term, query] += math.floor(1000 * math.log((2 * total + 2) / (2 * holding[term] + 1)))
    length = F.expr(f"75 + (25L * size * {total}L) div {terms}L")
    listed = counted.where(F.size("terms") > 0).select("doc_id", "terms", "counts", length.alias("length"))
    floors = np.ones(len(queries))
    sample = listed.where(F.pmod(F.xxhash64("doc_id", "length"), F.lit(1_000_000)) < 1_000_000 * FIRST_DOCS / total)
    for query, score in _best(sample, weights, floors, k).where(F.col("nth") == k).select("query", "score").collect():
        floors[query] = score
    return _best(listed, weights, floors, k).select("query", "nth", "doc_id", "score")


def search(docs: DataFrame, queries: DataFrame, k: int = 20, per_pass: int = QUERIES_PER_PASS) -> DataFrame:
    """Return the ``k`` documents that score highest for each query, fewer if fewer score above 0.

    Reads doc_id and text of ``docs``, item_id and text of ``queries``, and returns
    item_id, rank (from 1), doc_id and score.  Equal scores rank by doc_id; rows that are
    alike count one by one.  Null and empty texts have no terms: such documents aren't
    found and such queries find nothing.  Queries that are alike in id and text are one.
    """
    spark, kind = docs.sparkSession, dict(queries.dtypes)["item_id"]
    rows = queries.select("item_id", "text").distinct()
    parts = -(-rows.count() // per_pass)
    found = spark.createDataFrame([], f"item_id {kind}, rank int, doc_id {dict(docs.dtypes)['doc_id']}, score long")
    for part in range(parts):
        asked = sorted(rows.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)) == part).collect(), key=str)
        answers = _answers(docs, [r.text for r in asked], k)
        if answers is not None:
            ids = spark.createDataFrame([(n, r.item_id) for n, r in enumerate(asked)], f"query int, item_id {kind}")
            found = found.union(answers.join(F.broadcast(ids), "query").select("item_id", F.col("nth").alias("rank"), "doc_id", "score"))
    return found
