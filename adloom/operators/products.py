"""Product segmentation into Star, Potential, Worker and Cull tiers.

The volume percentile is an average rank over *all* products.  It is computed
without a single-task window: products are first counted per distinct volume
score, the running count over distinct scores comes from the range-split
prefix sum in ``functions.ordering``, and the result is joined back by score.
A score shared by a third of all products is one row after the count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import exprs as X
from ..functions.ordering import prefix_sum, with_position
from ..settings import DEFAULT, Settings
from .metrics import with_product_metrics

TIERS = ["Star", "Potential", "Worker", "Cull"]


def _volume_score() -> Column:
    return F.col("revenue") + F.col("clicks") * 0.1


def with_volume_percentile(products: DataFrame) -> DataFrame:
    """Add ``volume_score`` and ``volume_percentile``: ascending rank of the
    score, ties sharing the average of their ranks, over n, times 100."""
    scored = products.withColumn("volume_score", _volume_score() + F.lit(0.0))
    counts = scored.groupBy("volume_score").agg(F.count("*").cast("bigint").alias("_ties"))
    below = prefix_sum(counts, [("volume_score", True)], F.col("_ties"), "_below")
    n = scored.agg(F.count("*").cast("double").alias("_n"))
    pct = below.crossJoin(F.broadcast(n)).select(
        "volume_score",
        ((F.col("_below") + (F.col("_ties") + 1) / 2.0) / F.col("_n") * 100.0).alias("volume_percentile"),
    )
    return scored.join(pct, "volume_score", "left")


def product_volume_percentile(products: DataFrame) -> DataFrame:
    return with_volume_percentile(products).select("row_id", "sku", "volume_score", "volume_percentile")


def approx_volume_percentile(products: DataFrame, resolution: int = 1000, accuracy: int = 100_000) -> DataFrame:
    """Volume percentile from a quantile sketch, for very large product tables.

    ``resolution - 1`` sketch quantiles (a bounded list, collected once) split
    the score range; each product is placed among them by binary search and
    gets the midpoint of the share of products below and at its score.  The
    error is about 100 / resolution + 100 / accuracy points, and a larger score
    never gets a smaller value.
    """
    from pyspark.ml.feature import Bucketizer

    scored = products.select("row_id", "sku", (_volume_score() + F.lit(0.0)).alias("volume_score"))
    probs = [k / resolution for k in range(1, resolution)]
    row = scored.agg(
        F.percentile_approx("volume_score", probs, accuracy).alias("q"), F.count("*").alias("n")
    ).first()
    n = row["n"]
    if not n:
        return scored.withColumn("approx_percentile", F.lit(None).cast("double"))
    qs = sorted(row["q"])
    distinct, last_index, mult = [], [], []
    for i, v in enumerate(qs):
        if distinct and distinct[-1] == v:
            last_index[-1] = i + 1
            mult[-1] += 1
        else:
            distinct.append(v)
            last_index.append(i + 1)
            mult.append(1)
    spark = products.sparkSession
    # bucket j (0-based) holds [distinct[j-1], distinct[j]); bucket 0 is below all quantiles
    table = spark.createDataFrame(
        [(0, None, 0, 0)] + [(j + 1, float(distinct[j]), last_index[j], mult[j]) for j in range(len(distinct))],
        "bucket int, start double, at_or_below bigint, mult bigint",
    )
    splits = [float("-inf")] + [float(v) for v in distinct] + [float("inf")]
    placed = Bucketizer(splits=splits, inputCol="volume_score", outputCol="_b").transform(scored)
    placed = placed.withColumn("bucket", F.col("_b").cast("int")).join(F.broadcast(table), "bucket", "left")
    below = F.when(F.col("volume_score") == F.col("start"), F.col("at_or_below") - F.col("mult")).otherwise(F.col("at_or_below"))
    at_or_below = F.col("at_or_below")
    share = (below + at_or_below) / (2.0 * resolution) + F.lit(0.5 / n)
    return placed.select("row_id", "sku", "volume_score", (share * 100.0).alias("approx_percentile"))


def with_product_scores(products: DataFrame, s: Settings = DEFAULT) -> DataFrame:
    """Add efficiency, scalability and growth-potential scores (needs metrics
    and ``volume_percentile``)."""
    inv = F.col("inventory_level")
    scal = F.when(inv.isNotNull(), inv / F.greatest(F.col("conversions"), F.lit(1))).otherwise(F.lit(100.0))
    products = products.withColumns({
        "efficiency_score": F.col("roas") * F.col("true_roas"),
        "scalability_score": scal.cast("double"),
    })
    return products.withColumn(
        "growth_potential",
        F.least(F.col("roas") / s.target_roas, F.lit(2.0)) * 30
        + (100 - F.col("volume_percentile")) * 0.3
        + F.least(F.col("scalability_score"), F.lit(100.0)) * 0.4,
    )


def with_tier(products: DataFrame, s: Settings = DEFAULT) -> DataFrame:
    T, p, roas = s.target_roas, F.col("volume_percentile"), F.col("roas")
    tier = (
        F.when((roas >= T) & (p >= s.star_percentile), "Star")
        .when((roas >= T) & (p < s.star_percentile) & (F.col("clicks") >= 10), "Potential")
        .when((roas >= s.worker_min_roas) & (roas < T) & (p >= s.star_percentile), "Worker")
        .otherwise("Cull")
    )
    return products.withColumn("tier", tier)


def product_frame(products: DataFrame, s: Settings = DEFAULT) -> DataFrame:
    """Repaired products with metrics, volume percentile, scores and tier."""
    return with_tier(with_product_scores(with_volume_percentile(with_product_metrics(products)), s), s)


def product_tier_metrics(frame: DataFrame) -> DataFrame:
    """Exactly one row per tier; empty tiers have zeros."""
    spark = frame.sparkSession
    tiers = spark.createDataFrame([(t, i) for i, t in enumerate(TIERS)], "tier string, _order int")
    agg = frame.groupBy("tier").agg(
        F.count("*").cast("bigint").alias("products"),
        X.money_sum("spend").alias("total_spend"),
        X.money_sum("revenue").alias("total_revenue"),
        F.avg("roas").alias("avg_roas"),
        F.avg("margin").alias("avg_margin"),
    )
    out = F.broadcast(tiers).join(agg, "tier", "left")
    return out.select(
        "tier",
        F.coalesce("products", F.lit(0)).cast("bigint").alias("products"),
        *[F.coalesce(c, F.lit(0.0)).alias(c) for c in ["total_spend", "total_revenue", "avg_roas", "avg_margin"]],
    )


REC_COLUMNS = [
    "rank", "row_id", "sku", "product_name", "current_tier", "recommended_action", "bid_multiplier",
    "budget_allocation_percentage", "priority",
]
IMPACT_COLUMNS = [
    "rank", "sku", "revenue_increase", "volume_increase", "market_share_gain", "tier_upgrade_probability",
    "efficiency_gain", "spend_reduction", "spend_savings", "efficiency_improvement", "rationale",
]


def product_plan(frame: DataFrame, s: Settings = DEFAULT) -> DataFrame:
    """One recommendation per product with impact and rationale, ranked by
    priority then row_id."""
    total = frame.agg(X.money_sum("spend").alias("_total"))
    f = frame.crossJoin(F.broadcast(total))
    share = F.when(F.col("_total") > 0, F.col("spend") / F.col("_total")).otherwise(F.lit(0.0))
    tier, roas = F.col("tier"), F.col("roas")
    low_stock = F.coalesce(F.col("inventory_level") < F.col("conversions") * 7, F.lit(False))
    pause = (tier == "Cull") & (F.col("conversions") == 0) & (F.col("clicks") > 50)
    reduce = (tier == "Cull") & ~pause & (roas < 1)
    star_mult = F.when(roas > 4, F.lit(1.2)).otherwise(F.lit(1.1))
    f = f.withColumns({
        "current_tier": tier,
        "_low_stock": (tier == "Star") & low_stock,
        "_share": share,
    })
    f = f.withColumns({
        "recommended_action": F.when(tier == "Star", "Scale aggressively with dedicated campaign")
        .when(tier == "Potential", "Increase exposure through higher bids and budget")
        .when(tier == "Worker", "Optimize for efficiency - reduce bids gradually")
        .when(pause, "Pause immediately").when(reduce, "Reduce bids by 50% or pause")
        .otherwise("Test with minimal budget"),
        "bid_multiplier": F.when(tier == "Star", F.when(F.col("_low_stock"), star_mult * 0.9).otherwise(star_mult))
        .when(tier == "Potential", F.lit(1.15)).when(tier == "Worker", F.lit(0.95))
        .when(pause, F.lit(0.0)).when(reduce, F.lit(0.5)).otherwise(F.lit(0.7)),
        "budget_allocation_percentage": F.when(tier == "Star", F.col("_share") * 1.5 * 100)
        .when(tier == "Potential", F.col("_share") * 2.0 * 100).when(tier == "Worker", F.col("_share") * 0.8 * 100)
        .when(pause, F.lit(0.0)).when(reduce, F.lit(0.5)).otherwise(F.lit(1.0)),
        "priority": F.when(tier == "Star", 1).when(tier == "Potential", 2).when(tier == "Worker", 3)
        .when(pause, 5).otherwise(4).cast("int"),
    })
    f = with_product_impact(f, s)
    return with_position(f, [("priority", True), ("row_id", True)], "rank")


def with_product_impact(f: DataFrame, s: Settings = DEFAULT) -> DataFrame:
    tier, T = F.col("tier"), s.target_roas
    roas_txt = X.fmt("roas", 1)
    star = F.concat(
        F.lit("Star performer: ROAS "), roas_txt, F.lit("x, #"),
        F.col("volume_percentile").cast("bigint").cast("string"), F.lit("th percentile volume"),
        F.when(F.col("_low_stock"), F.lit(" (Monitor inventory levels)")).otherwise(F.lit("")),
    )
    potential = F.concat(
        F.lit("High potential: ROAS "), roas_txt, F.lit("x but low volume (percentile: "),
        X.fmt("volume_percentile", 0), F.lit(")"),
    )
    worker = F.concat(F.lit("Volume driver but below target: ROAS "), roas_txt, F.lit(f"x vs target {float(T)}x"))
    cull = F.concat(F.lit("Poor performer: ROAS "), roas_txt, F.lit("x, low volume"))

    def only(t: str, value: Column) -> Column:
        return F.when(tier == t, value).cast("double")

    return f.withColumns({
        "revenue_increase": F.when(tier == "Star", F.col("revenue") * 0.3)
        .when(tier == "Potential", F.col("revenue") * 0.5).cast("double"),
        "volume_increase": F.when(tier == "Star", F.col("clicks") * 0.25)
        .when(tier == "Potential", F.col("clicks") * 0.6).cast("double"),
        "market_share_gain": only("Star", F.lit(5.0)),
        "tier_upgrade_probability": only("Potential", F.lit(0.7)),
        "efficiency_gain": only("Worker", (F.lit(T) - F.col("roas")) * F.col("spend")),
        "spend_reduction": only("Worker", F.col("spend") * 0.2),
        "spend_savings": only("Cull", F.col("spend") * 0.8),
        "efficiency_improvement": only("Cull", F.lit(10.0)),
        "rationale": F.when(tier == "Star", star).when(tier == "Potential", potential)
        .when(tier == "Worker", worker).otherwise(cull),
    })
