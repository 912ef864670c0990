"""Global order statistics without a single-task window.

``Window.orderBy(...)`` with no partition moves every row into one task.  The
helpers here give the same exact answers (positions, ranks, running sums, order
statistics) over rows that Spark has dealt out by ranges of the sort keys:

1. ``repartitionByRange`` puts the rows in order across partitions.  They are
   written to the checkpoint folder with the number of their partition, so every
   later step, also one repeated after an executor is lost, sees the same ranges.
2. The sum of each partition gives, added up in order, what lies before it.  This
   table has one row per partition and is broadcast.
3. A window within each partition finishes the running sum.

The sort keys must define a total order (end with a unique column such as
``row_id``), so that ranges stay even when one value is shared by a third of all
rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import saved

OrderSpec = Sequence[tuple[str, bool]]  # (column, ascending)


def _sort_cols(keys: OrderSpec) -> list[Column]:
    return [F.col(k).asc() if asc else F.col(k).desc() for k, asc in keys]


def prefix_sum(df: DataFrame, keys: OrderSpec, weight: Column | None = None, out: str = "_before") -> DataFrame:
    """Add ``out`` = sum of ``weight`` (default 1) over all rows strictly before
    this one in the total order ``keys``."""
    w = (weight if weight is not None else F.lit(1)).cast("bigint")
    ordered = df.withColumn("_w", w).repartitionByRange(*_sort_cols(keys))
    ranged = saved(ordered.withColumn("_range", F.spark_partition_id()))
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    totals = ranged.groupBy("_range").agg(F.sum("_w").alias("_range_w"))
    offsets = totals.select("_range", F.coalesce(F.sum("_range_w").over(before), F.lit(0)).alias("_offset"))
    inner = Window.partitionBy("_range").orderBy(*_sort_cols(keys)).rowsBetween(Window.unboundedPreceding, -1)
    return (
        ranged.join(F.broadcast(offsets), "_range")
        .withColumn(out, (F.col("_offset") + F.coalesce(F.sum("_w").over(inner), F.lit(0))).cast("bigint"))
        .drop("_range", "_w", "_offset")
    )


def with_position(df: DataFrame, keys: OrderSpec, out: str = "rank", base: int = 1) -> DataFrame:
    """Add ``out``, the ``base``-based position of each row in the total order."""
    return prefix_sum(df, keys, None, "_pos").withColumn(out, (F.col("_pos") + F.lit(base)).cast("bigint")).drop("_pos")


def order_statistics(
    counted: DataFrame,
    value: str,
    weight: str,
    positions: dict[str, Column],
    group: Sequence[str] = (),
) -> DataFrame:
    """Pick order statistics from a table of (group..., value, weight) rows with
    distinct values per group.

    ``positions`` maps an output name to a 1-based position expression over
    the group's total weight ``_n`` (e.g. ``(F.col('_n') + 1) / 2``).  Returns one
    row per group with ``_n`` and one column per position: the value at that
    position of the ascending multiset, or null when the position is outside
    [1, _n].

    Within a group the work is a window over *distinct values* only, so a group
    holding a third of all rows costs no more than its number of distinct
    values.
    """
    g = list(group)
    keys = [(value, True)]
    if not g:
        ranked = prefix_sum(counted, keys, F.col(weight), "_lo")
        total = counted.agg(F.sum(weight).cast("bigint").alias("_n"))
        ranked = ranked.crossJoin(F.broadcast(total))
    else:
        w = Window.partitionBy(*g).orderBy(value).rowsBetween(Window.unboundedPreceding, -1)
        ranked = counted.withColumn("_lo", F.coalesce(F.sum(weight).over(w), F.lit(0))).withColumn(
            "_n", F.sum(weight).over(Window.partitionBy(*g))
        )
    ranked = ranked.withColumn("_hi", F.col("_lo") + F.col(weight))
    picks = [
        F.max(F.when((F.col("_lo") < pos) & (pos <= F.col("_hi")), F.col(value))).alias(name)
        for name, pos in positions.items()
    ]
    return ranked.groupBy(*g).agg(F.max("_n").alias("_n"), *picks)


def first_k_per_group(
    df: DataFrame, group: Sequence[str], keys: OrderSpec, k: int, salt_buckets: int = 64
) -> DataFrame:
    """Keep the first ``k`` rows of each group in the total order ``keys``.

    Rows are first reduced to the first ``k`` within (group, salt) buckets, so a
    group holding a third of all rows is sorted by ``salt_buckets`` tasks, then
    the at most ``salt_buckets * k`` survivors per group pick the final ``k``.
    Adds ``_nth`` (1-based position within the group).
    """
    g = list(group)
    order = _sort_cols(keys)
    salted = df.withColumn("_salt", F.pmod(F.xxhash64(*[F.col(c) for c, _ in keys]), F.lit(salt_buckets)))
    local = salted.withColumn("_nth", F.row_number().over(Window.partitionBy(*g, "_salt").orderBy(*order)))
    local = local.where(F.col("_nth") <= k).drop("_salt")
    final = local.withColumn("_nth", F.row_number().over(Window.partitionBy(*g).orderBy(*order)))
    return final.where(F.col("_nth") <= k)
