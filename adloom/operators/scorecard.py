"""Weekly results of campaigns against the targets for their kind."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import exprs as X
from ..settings import DEFAULT, Settings
from ..sources.reports import parse_report_date

#: What each metric is a share of.
DIVISORS = {"conversion_rate": "clicks", "ctr": "impressions", "roas": "spend"}


def weekly_scorecard(terms: DataFrame, campaigns: DataFrame, s: Settings = DEFAULT) -> DataFrame:
    """One row per campaign and week (Monday to Sunday) with lines that have a date.

    A campaign's kind is the first one that its name holds.  ``alerts`` names the metrics
    that are off target by ``alert_deviation`` percent or more, either way; weeks with
    few clicks raise none.
    """
    lines = terms.withColumn("report_day", parse_report_date("report_date")).where(F.col("report_day").isNotNull())
    weeks = lines.groupBy(F.trunc("report_day", "week").alias("week_start"), "campaign_id").agg(
        X.money_sum("spend").alias("spend"), X.money_sum("revenue").alias("revenue"),
        *[F.sum(c).alias(c) for c in ("impressions", "clicks", "conversions")],
    ).withColumns({
        "roas": X.ratio("revenue", "spend"), "ctr": X.ratio("clicks", "impressions") * 100.0,
        "conversion_rate": X.ratio("conversions", "clicks") * 100.0,
    })
    name = F.lower("campaign_name")
    named = [F.when(name.contains(kind), F.lit(kind)) for kind in s.campaign_targets if kind != "other"]
    kinds = campaigns.select("campaign_id", F.coalesce(*named).alias("kind"))
    scored = weeks.join(kinds, "campaign_id", "left").withColumn("kind", F.coalesce("kind", F.lit("other")))

    def alert(metric: str):
        target = F.coalesce(*[F.when(F.col("kind") == kind, F.lit(goals.get(metric)).cast("double")) for kind, goals in s.campaign_targets.items()])
        off = F.abs(F.round((F.col(metric) - target) / target * 100.0, 6)) >= s.alert_deviation
        return F.when(off & (F.col(DIVISORS[metric]) > 0) & (F.col("clicks") >= s.alert_min_clicks), F.lit(metric))

    alerts = F.array_compact(F.array(*map(alert, sorted(DIVISORS))))
    return scored.select("week_start", "campaign_id", "kind", "spend", "revenue", "roas", "ctr", "conversion_rate", alerts.alias("alerts"))
