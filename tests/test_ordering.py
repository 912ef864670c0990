"""The range-split ordering helpers equal a plain single-window computation, including with a value shared by a third of
all rows."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from adloom.functions.ordering import first_k_per_group, order_statistics, prefix_sum, with_position


@pytest.fixture(scope="module")
def table(spark):
    n = 3000
    # a third of the rows share score 0.0 (a hot tie); the rest spread out
    return spark.range(n).select(
        F.col("id").alias("row_id"),
        F.when(F.col("id") % 3 == 0, F.lit(0.0)).otherwise((F.col("id") * 7919 % 1000) / 10.0).alias("score"),
        (F.col("id") % 5 + 1).alias("weight"),
        (F.col("id") % 7).cast("string").alias("grp"),
    ).repartition(7)


def test_position_equals_row_number(table):
    keys = [("score", False), ("row_id", True)]
    got = with_position(table, keys, "rank")
    want = table.withColumn("want", F.row_number().over(Window.orderBy(F.col("score").desc(), F.col("row_id"))))
    bad = got.join(want.select("row_id", "want"), "row_id").where(F.col("rank") != F.col("want")).count()
    assert bad == 0
    assert got.count() == table.count()


def test_prefix_sum_equals_running_sum(table):
    keys = [("score", True), ("row_id", True)]
    got = prefix_sum(table, keys, F.col("weight"), "before")
    frame = Window.orderBy("score", "row_id").rowsBetween(Window.unboundedPreceding, -1)
    want = table.withColumn("want", F.coalesce(F.sum("weight").over(frame), F.lit(0)))
    bad = got.join(want.select("row_id", "want"), "row_id").where(F.col("before") != F.col("want")).count()
    assert bad == 0


def test_global_order_statistics_give_exact_median(spark, table):
    counted = table.groupBy("score").agg(F.count("*").alias("c"))
    n = F.col("_n")
    stats = order_statistics(counted, "score", "c", {"a": F.floor((n + 1) / 2), "b": F.floor(n / 2) + 1})
    row = stats.first()
    values = sorted(r.score for r in table.select("score").collect())
    k = len(values)
    assert (row.a + row.b) / 2 == (values[(k - 1) // 2] + values[k // 2]) / 2


def test_first_k_per_group(table):
    got = first_k_per_group(table, ["grp"], [("row_id", True)], 5, salt_buckets=8)
    want = table.withColumn("n", F.row_number().over(Window.partitionBy("grp").orderBy("row_id"))).where("n <= 5")
    assert sorted((r.grp, r.row_id, r._nth) for r in got.collect()) == sorted((r.grp, r.row_id, r.n) for r in want.collect())
