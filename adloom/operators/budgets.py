"""Campaign budget allocation.

Campaigns that return well and spend most of their budget get more, good but
unproven ones get a scale test, and poor ones are cut or paused.  Keyword
totals per campaign are pre-aggregated before they meet the campaign table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import exprs as X
from ..functions.ordering import with_position
from ..settings import DEFAULT, Settings
from .metrics import with_campaign_metrics


def with_budget_metrics(campaigns: DataFrame, keywords: DataFrame, s: Settings = DEFAULT) -> DataFrame:
    """Repaired campaigns with metrics, keyword totals, budget utilization ``u``,
    impression share and the efficiency and scalability scores."""
    kw = keywords.groupBy("campaign_id").agg(
        X.money_sum("spend").alias("kw_spend"),
        X.money_sum("revenue").alias("kw_revenue"),
        F.sum("clicks").cast("bigint").alias("kw_clicks"),
    )
    m = with_campaign_metrics(campaigns).join(kw, "campaign_id", "left")
    budget = F.col("daily_budget")
    m = m.withColumn("daily_spend", F.col("total_spend") / float(s.historical_days))
    u = (
        F.when(budget > 0, F.least(F.col("daily_spend") / budget, F.lit(1.0)))
        .when((budget == 0) & (F.col("total_spend") > 0), F.lit(1.0))
    )
    m = m.withColumn("budget_utilization", u)
    u = F.col("budget_utilization")
    m = m.withColumn(
        "impression_share", F.when((u > 0) & (F.col("impressions") > 0), u).otherwise(F.lit(0.0))
    ).withColumn("impression_share_lost", 100.0 - F.col("impression_share"))
    return m.withColumns({
        "efficiency_score": F.col("roas") * 0.4 + F.col("conversion_rate") * 0.3 + F.col("ctr") * 0.3,
        "scalability_score": F.col("impression_share_lost") * 0.5
        + F.least(F.col("roas") / s.target_roas, F.lit(2.0)) * 25,
    })


#: A total cap for tighter budgets, as a share of the recommended total.
CAP_SHARE = 0.8

BUDGET_METRIC_COLUMNS = [
    "row_id", "campaign_id", "kw_spend", "kw_revenue", "kw_clicks", "daily_spend", "budget_utilization",
    "impression_share", "impression_share_lost", "efficiency_score", "scalability_score",
]


def campaign_budget_metrics(campaigns: DataFrame, keywords: DataFrame, s: Settings = DEFAULT) -> DataFrame:
    return with_budget_metrics(campaigns, keywords, s).select(*BUDGET_METRIC_COLUMNS)


def _decide(m: DataFrame, s: Settings) -> DataFrame:
    """Add ``action``, ``priority`` and ``recommended_budget`` (null = no row)."""
    T = s.target_roas
    roas, u, budget = F.col("roas"), F.col("budget_utilization"), F.col("daily_budget")
    no_conv = F.col("conversions") == 0
    grow = (roas >= T) & (u >= 0.8)
    scale = (roas >= 1.5) & (roas < T) & (F.col("impression_share_lost") > 20)
    cut = roas < 1.5
    f_grow = F.when(u >= 0.95, F.lit(1.5)).when(u >= 0.85, F.lit(1.3)).otherwise(F.lit(1.2))
    f_grow = F.when(roas > T * 1.5, f_grow * 1.2).otherwise(f_grow)
    f_scale = 1.1 + (F.col("scalability_score") / 100) * 0.2
    f_cut = F.when(no_conv & (F.col("clicks") > 50), F.lit(0.3)).when(roas < 1.0, F.lit(0.5)).otherwise(F.lit(0.7))
    pause = cut & no_conv & (F.col("clicks") > 100)
    m = m.withColumn("_case", F.when(grow, "grow").when(scale, "scale").when(pause, "pause").when(cut, "cut"))
    new = (
        F.when(F.col("_case") == "grow", X.rnd(F.least(budget * f_grow, F.lit(s.max_budget)), 2))
        .when(F.col("_case") == "scale", X.rnd(F.least(budget * f_scale, F.lit(s.max_budget)), 2))
        .when(F.col("_case") == "pause", F.lit(0.0))
        .when(F.col("_case") == "cut", X.rnd(F.greatest(budget * f_cut, F.lit(s.min_budget)), 2))
    )
    m = m.withColumn("recommended_budget", new)
    keep = F.col("_case").isin("pause", "cut") | (
        F.col("_case").isin("grow", "scale") & (F.col("recommended_budget") > budget * 1.05)
    )
    return m.where(keep).withColumns({
        "action": F.when(F.col("_case") == "pause", "pause").when(F.col("_case") == "cut", "decrease").otherwise("increase"),
        "priority": F.when(F.col("_case") == "grow", F.when(roas > T * 1.5, 1).otherwise(2))
        .when(F.col("_case") == "scale", 3).when(F.col("_case") == "cut", 4).otherwise(5).cast("int"),
    })


def _with_change(df: DataFrame) -> DataFrame:
    budget = F.col("current_budget")
    df = df.withColumn("budget_change", F.col("recommended_budget") - budget)
    return df.withColumn(
        "budget_change_percentage", F.when(budget > 0, X.rnd(F.col("budget_change") / budget * 100.0, 1))
    )


def with_budget_impact(recs: DataFrame, s: Settings = DEFAULT) -> DataFrame:
    """Projected daily/monthly spend, traffic and revenue change and rationale."""
    budget, new, u = F.col("current_budget"), F.col("recommended_budget"), F.col("budget_utilization")
    ratio = F.when(budget > 0, new / budget).otherwise(F.lit(0.0))
    recs = recs.withColumn("_a", F.when(u > 0, F.least(ratio, 1 / u)).otherwise(ratio))
    recs = recs.withColumn("daily_spend_change", F.coalesce(new * u - budget * u, F.lit(0.0)))
    recs = recs.withColumns({
        "impression_change": F.col("impressions") * (F.col("_a") - 1),
        "click_change": F.col("clicks") * (F.col("_a") - 1),
        "revenue_change": F.col("revenue") * (F.col("_a") - 1),
    })
    recs = recs.withColumns({
        "monthly_spend_change": F.col("daily_spend_change") * 30,
        "monthly_revenue_change": F.col("revenue_change") * 30,
        "roas_impact": F.col("roas"),
    }).drop("_a")
    return recs.withColumn("rationale", budget_rationale(s))


def budget_rationale(s: Settings = DEFAULT) -> Column:
    roas_txt = X.fmt("roas", 1)
    lost = F.col("impression_share_lost")
    u = F.col("budget_utilization")
    grow = X.join_parts(
        "; ",
        F.concat(F.lit("Strong ROAS "), roas_txt, F.lit("x")),
        F.when(u >= 0.9, F.concat(F.lit("Hitting budget cap ("), X.fmt_percent(u), F.lit(" utilization)"))),
        F.when(lost > 30, F.concat(X.fmt(lost, 0), F.lit("% impression share opportunity"))),
        F.when(F.col("conversion_rate") > 2, F.concat(F.lit("High conversion rate "), X.fmt("conversion_rate", 1), F.lit("%"))),
    )
    scale = F.concat(F.lit("Testing scale: ROAS "), roas_txt, F.lit("x, "), X.fmt(lost, 0), F.lit("% impression share opportunity"))
    cut = X.join_parts(
        "; ",
        F.concat(F.lit("Low ROAS "), roas_txt, F.lit("x")),
        F.when(F.col("conversions") == 0, F.concat(F.lit("No conversions from "), F.col("clicks").cast("string"), F.lit(" clicks"))),
        F.when(u < 0.5, F.concat(F.lit("Low budget utilization "), X.fmt_percent(u))),
        F.when(F.col("ctr") < 0.5, F.concat(F.lit("Poor CTR "), X.fmt("ctr", 2), F.lit("%"))),
    )
    p = F.col("priority")
    return F.when(p <= 2, grow).when(p == 3, scale).otherwise(cut)


REC_COLUMNS = [
    "rank", "row_id", "campaign_id", "campaign_name", "current_budget", "recommended_budget", "budget_change",
    "budget_change_percentage", "action", "priority",
]
IMPACT_COLUMNS = [
    "rank", "campaign_id", "daily_spend_change", "impression_change", "click_change", "revenue_change",
    "monthly_spend_change", "monthly_revenue_change", "roas_impact", "rationale",
]


def budget_plan(
    campaigns: DataFrame, keywords: DataFrame, s: Settings = DEFAULT
) -> DataFrame:
    """Every budget recommendation with its metrics, impact and rationale,
    ranked by priority then row_id."""
    m = with_budget_metrics(campaigns, keywords, s)
    recs = _with_change(_decide(m, s).withColumn("current_budget", F.col("daily_budget")))
    recs = with_budget_impact(recs, s)
    return with_position(recs, [("priority", True), ("row_id", True)], "rank")


def budget_recommendations(plan: DataFrame) -> DataFrame:
    return plan.select(*REC_COLUMNS)


def budget_impact(plan: DataFrame) -> DataFrame:
    return plan.select(*IMPACT_COLUMNS)


def apply_budget_constraint(recs: DataFrame, cap: Column | float | None) -> DataFrame:
    """Scale every increase toward its current budget by cap / (sum of all
    recommended budgets) when that sum exceeds a non-zero cap.  The cap is soft:
    the new total can still exceed it."""
    if cap is None:
        return recs
    total = recs.agg(X.money_sum("recommended_budget").alias("_N"))
    capped = recs.crossJoin(F.broadcast(total)).withColumn("_cap", F.lit(cap) if not isinstance(cap, Column) else cap)
    scale = (F.col("_cap") != 0) & (F.col("_cap") < F.col("_N")) & (F.col("action") == "increase")
    budget = F.col("current_budget")
    new = X.rnd(budget + (F.col("recommended_budget") - budget) * (F.col("_cap") / F.col("_N")), 2)
    capped = capped.withColumn("recommended_budget", F.when(scale, new).otherwise(F.col("recommended_budget")))
    return _with_change(capped).drop("_N", "_cap")


def cap_total(recs: DataFrame, share: float = CAP_SHARE) -> DataFrame:
    """Apply a total cap of ``share`` x the recommended total."""
    total = recs.agg((X.money_sum("recommended_budget") * share).alias("_capv"))
    return apply_budget_constraint(recs.crossJoin(F.broadcast(total)), F.col("_capv")).drop("_capv")


def capped_budget_recommendations(plan: DataFrame, cap_share: float = CAP_SHARE) -> DataFrame:
    """Budget recommendations under a total cap of ``cap_share`` x the
    recommended total."""
    capped = cap_total(plan.select(*REC_COLUMNS), cap_share)
    return capped.select(*[c for c in REC_COLUMNS if c != "campaign_name"])
