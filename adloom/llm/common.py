"""Helpers shared by the corpus operators."""

from __future__ import annotations

import string
import uuid
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import ensure_checkpoint_dir


def saved(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and go on from those files.

    Later reads don't compute it again, and they survive the loss of executors.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def blocks(texts: pd.Series, chars: int) -> Iterator[pd.Series]:
    """Cut a batch of texts into runs of about ``chars`` characters, so that a task's memory stays bounded."""
    runs = texts.str.len().fillna(0).cumsum() // chars
    for _, run in texts.groupby(runs.to_numpy(), sort=False):
        yield run


def whole_text(column: str = "text") -> Column:
    """The text, with null read as empty."""
    return F.coalesce(F.col(column), F.lit(""))


def lower_ascii(text: Column) -> Column:
    """Lower-case A-Z and nothing else."""
    # lower() is the faster way and does the same on texts without other letters
    plain = F.octet_length(text) == F.char_length(text)
    return F.when(plain, F.lower(text)).otherwise(F.translate(text, string.ascii_uppercase, string.ascii_lowercase))


def in_fold(doc_id: str, folds: int, fold: int) -> Column:
    """Whether a document's id, by checksum, lies in the given fold; false for null ids."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % folds == fold, F.lit(False))


def text_hash(column: str = "text") -> Column:
    """A number that, with the id, names a row for ``only_rows``."""
    return F.xxhash64(whole_text(column))


def only_rows(docs: DataFrame, kept: DataFrame) -> DataFrame:
    """The documents named in ``kept`` (doc_id, text_hash), with all their columns.

    Rows that are alike in id and text are one document and come out once.
    """
    name = [F.coalesce(F.col("doc_id").cast("string"), F.lit("null")).alias("_id")]
    wanted = kept.select(*name, F.col("text_hash").alias("_hash"))
    named = docs.select("*", *name, text_hash().alias("_hash"))
    # the join has already dealt the rows out by these columns, so this moves nothing again
    return named.join(wanted, ["_id", "_hash"], "left_semi").dropDuplicates(["_id", "_hash"]).drop("_id", "_hash")


def stage_folder(spark: SparkSession) -> str:
    """A new folder name beside the session's checkpoints, which all executors share."""
    return f"{ensure_checkpoint_dir(spark)}/stages-{uuid.uuid4().hex}"


def thinned(rows: DataFrame, label: str, by: str, per_label: int) -> DataFrame:
    """About ``per_label`` rows of each value of ``label``; the values of ``by`` alone decide which."""
    counts = rows.groupBy(label).agg((F.lit(float(per_label)) / F.count("*")).alias("_share"))
    draw = F.pmod(F.xxhash64(by), F.lit(1_000_000)) / 1_000_000
    return rows.join(F.broadcast(counts), label).where(draw < F.col("_share")).drop("_share")
