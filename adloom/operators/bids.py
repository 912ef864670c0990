"""Keyword bid optimization.

For every keyword: a target cost per click from its order value, conversion
rate and return; an action (pause, increase, decrease or none); new bids bounded
to a 30% move; and the projected effect of the new bid on traffic, spend and
revenue.

The competitive reference (``peer_median_bid``) is the median bid of other
high-impression keywords whose text contains this keyword's first word.  Asked
naively it is a self-join of every keyword with every other keyword; here it is
an equi-join on short substrings of the distinct vocabulary, reduced to counts
per (first word, bid) before the median is read off running counts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import exprs as X
from ..functions.ordering import with_position
from ..settings import DEFAULT, Settings
from .metrics import with_keyword_metrics


def _aov() -> Column:
    return F.when(F.col("conversions") > 0, F.col("revenue") / F.col("conversions")).otherwise(F.lit(100.0))


def with_target_cpc(kw: DataFrame, s: Settings = DEFAULT) -> DataFrame:
    """Add ``target_cpc`` (keywords with metrics)."""
    T = s.target_roas
    cr = F.when(F.col("conversions") > 0, F.col("conversion_rate") / 100.0).otherwise(F.lit(0.01))
    t = _aov() * cr / F.lit(T)
    t = F.when(F.col("roas") > T * 1.5, t * 1.2).when(F.col("roas") < T * 0.5, t * 0.7).otherwise(t)
    return kw.withColumn("target_cpc", X.clamp(t, s.min_bid, s.max_bid))


def with_bid_actions(kw: DataFrame) -> DataFrame:
    """Add ``current_cpc``, ``action`` and ``reason`` (keywords with target_cpc)."""
    cpc = F.when(F.col("clicks") > 0, F.col("spend") / F.col("clicks")).otherwise(F.col("current_bid"))
    kw = kw.withColumn("current_cpc", cpc)
    q = F.when(F.col("current_cpc") > 0, F.col("target_cpc") / F.col("current_cpc")).otherwise(F.lit(1.0))
    no_conv = (F.col("clicks") >= 100) & (F.col("conversions") == 0)
    low_ctr = (F.col("ctr") < 0.1) & (F.col("impressions") > 1000)
    action = (
        F.when(F.col("impressions") < 10, "none")
        .when(no_conv, "pause")
        .when(low_ctr, "pause")
        .when(q > 1.1, "increase")
        .when(q < 0.9, "decrease")
        .otherwise("none")
    )
    reason = F.when(F.col("impressions") < 10, None).when(no_conv, "No conversions").when(low_ctr, "CTR too low")
    return kw.withColumn("action", action).withColumn("reason", reason)


def with_ad_position(kw: DataFrame) -> DataFrame:
    """Add ``position``: estimated ad rank from CTR (null without impressions)."""
    ctr = F.col("ctr")
    pos = (
        F.when(F.col("impressions") == 0, F.lit(None))
        .when(ctr > 5, 1).when(ctr > 3, 2).when(ctr > 1.5, 3).when(ctr > 0.8, 4).otherwise(5)
    )
    return kw.withColumn("position", pos.cast("int"))


def _first_word(text: Column) -> Column:
    return F.lower(F.try_element_at(X.words(text), F.lit(1)))


def _grams(word: Column) -> Column:
    """Every substring of length 1-3 of ``word`` (distinct)."""
    starts = F.sequence(F.lit(1), F.greatest(F.length(word), F.lit(1)))
    return F.array_distinct(
        F.flatten(F.transform(starts, lambda i: F.array(
            F.substring(word, i, 1), F.substring(word, i, 2), F.substring(word, i, 3)
        )))
    )


def peer_bid_counts(keywords: DataFrame, s: Settings = DEFAULT) -> DataFrame:
    """(w, current_bid, peers): per distinct lower-cased first word w, how many
    high-impression keywords with each bid contain w (case-insensitively)."""
    # how many keywords have each text and bid; only distinct texts are split and matched
    held = keywords.where(F.col("impressions") > s.peer_min_impressions).groupBy(F.lower("keyword_text").alias("_text"), "current_bid").agg(F.count("*").alias("_held"))
    text_words = held.select("_text").distinct().select("_text", F.explode(F.array_distinct(X.words("_text"))).alias("x"))
    firsts = keywords.select(_first_word(F.col("keyword_text")).alias("w")).where(F.col("w").isNotNull()).distinct()
    vocab = text_words.select("x").distinct()
    # w is free of white space, so it occurs in a text exactly when it occurs in
    # one of the text's words; match first words to vocabulary words through
    # their leading three characters.
    word_grams = vocab.select("x", F.explode(_grams(F.col("x"))).alias("g"))
    first_keys = firsts.select("w", F.substring("w", 1, 3).alias("g"))
    contains = (
        first_keys.join(word_grams, "g")
        .where(F.col("x").contains(F.col("w")))
        .select("w", "x")
        .distinct()
    )
    pairs = contains.join(text_words, "x").select("w", "_text").distinct()
    return pairs.join(held, "_text").groupBy("w", "current_bid").agg(F.sum("_held").cast("bigint").alias("peers"))


def peer_median_bid(keywords: DataFrame, s: Settings = DEFAULT) -> DataFrame:
    """``row_id, keyword_id, peer_median_bid``: exact median bid of the other
    keywords with more than ``peer_min_impressions`` impressions whose text
    contains this keyword's first word; null without peers."""
    counts = peer_bid_counts(keywords, s)
    n = F.col("_n")
    half, half_up = F.floor(n / 2), F.floor((n + 1) / 2)
    from ..functions.ordering import order_statistics

    stats = order_statistics(
        counts, "current_bid", "peers",
        {"v_k1": half, "v_k1n": half + 1, "v_k2": half_up, "v_k2n": half_up + 1},
        group=["w"],
    )
    kw = keywords.select(
        "row_id", "keyword_id", "current_bid",
        (F.col("impressions") > s.peer_min_impressions).alias("_self"),
        _first_word(F.col("keyword_text")).alias("w"),
    )
    joined = kw.join(stats, "w", "left")
    b = F.col("current_bid")

    def skip_self(v: str, vn: str) -> Column:
        # k-th value once this keyword's own bid is taken out of the multiset
        return F.when(F.col(v) < b, F.col(v)).otherwise(F.col(vn))

    full = (F.col("v_k2") + F.col("v_k1n")) / 2.0
    without_self = (skip_self("v_k1", "v_k1n") + skip_self("v_k2", "v_k2n")) / 2.0
    med = (
        F.when(F.col("w").isNull() | F.col("_n").isNull(), F.lit(None))
        .when(F.col("_self"), F.when(F.col("_n") > 1, without_self))
        .otherwise(full)
    )
    return joined.select("row_id", "keyword_id", med.cast("double").alias("peer_median_bid"))


def keyword_bid_frame(keywords: DataFrame, s: Settings = DEFAULT) -> DataFrame:
    """Keywords with metrics, target CPC, action and estimated position."""
    return with_ad_position(with_bid_actions(with_target_cpc(with_keyword_metrics(keywords), s)))


def _pct(new: Column) -> Column:
    bid = F.col("current_bid")
    return F.when(bid > 0, X.rnd((new - bid) / bid * 100.0, 1))


def bid_increases(frame: DataFrame, peers: DataFrame, s: Settings = DEFAULT) -> DataFrame:
    """New bids for 'increase' keywords: at most +30%, lifted toward 90% of the
    peer median when the new bid is below 80% of it (the percentage keeps the
    value before the lift)."""
    inc = frame.where(F.col("action") == "increase").join(
        peers.select("row_id", F.col("peer_median_bid").alias("P")), "row_id", "left"
    )
    bid, P = F.col("current_bid"), F.col("P")
    inc = inc.withColumn("_cap", bid * (1 + s.max_bid_increase))
    inc = inc.withColumn("_new", X.rnd(F.least(F.col("target_cpc"), F.col("_cap")), 2))
    lift = P.isNotNull() & (P != 0) & (F.col("_new") < P * 0.8)
    rec = F.when(lift, X.rnd(F.least(P * 0.9, F.col("_cap")), 2)).otherwise(F.col("_new"))
    T = s.target_roas
    rationale = X.join_parts(
        "; ",
        F.when(F.col("roas") > T, F.concat(F.lit("ROAS "), X.fmt("roas", 1), F.lit("x exceeds target"))),
        F.when(F.col("conversion_rate") > 2, F.concat(F.lit("High conversion rate "), X.fmt("conversion_rate", 1), F.lit("%"))),
        F.when(F.col("position") > 3, F.concat(F.lit("Low ad position (est. #"), F.col("position").cast("string"), F.lit(")"))),
        F.when(P.isNotNull() & (P != 0) & (bid < P * 0.8), F.concat(F.lit("Below competitor avg $"), X.fmt(P, 2))),
    )
    rationale = F.when(rationale == "", F.lit("Opportunity to capture more profitable traffic")).otherwise(rationale)
    return inc.withColumns({
        "recommended_bid": rec,
        "bid_change_percentage": _pct(F.col("_new")),
        "rationale": rationale,
    }).drop("_cap", "_new")


def bid_decreases(frame: DataFrame, s: Settings = DEFAULT) -> DataFrame:
    """New bids for 'decrease' keywords: at most -30% and never below 0.50."""
    dec = frame.where(F.col("action") == "decrease")
    bid = F.col("current_bid")
    rec = X.rnd(F.greatest(F.col("target_cpc"), bid * (1 - s.max_bid_decrease), F.lit(s.min_bid)), 2)
    acos = F.when(F.col("revenue") == 0, F.lit(100.0)).otherwise(F.col("spend") / F.col("revenue") * 100.0)
    rationale = X.join_parts(
        "; ",
        F.when(F.col("roas") < s.target_roas, F.concat(F.lit("ROAS "), X.fmt("roas", 1), F.lit("x below target"))),
        F.when(F.col("conversion_rate") < 0.5, F.concat(F.lit("Low conversion rate "), X.fmt("conversion_rate", 1), F.lit("%"))),
        F.when(acos > s.target_acos, F.concat(F.lit("ACoS "), X.fmt(acos, 1), F.lit("% exceeds target"))),
    )
    rationale = F.when(rationale == "", F.lit("Reducing spend to improve efficiency")).otherwise(rationale)
    return dec.withColumns({"recommended_bid": rec, "bid_change_percentage": _pct(rec), "rationale": rationale})


def bid_pauses(frame: DataFrame, s: Settings = DEFAULT) -> DataFrame:
    """Keywords to pause and the spend they would save per day."""
    p = frame.where(F.col("action") == "pause")
    return p.withColumns({
        "recommended_bid": F.lit(0.0),
        "bid_change_percentage": F.lit(-100.0),
        "spend_savings": F.col("spend") / float(s.historical_days),
        "rationale": F.concat(
            F.col("reason"), F.lit(". "), F.col("clicks").cast("string"), F.lit(" clicks, $"), X.fmt("spend", 2), F.lit(" spent")
        ),
    })


def with_bid_impact(changes: DataFrame) -> DataFrame:
    """Projected change of impressions, clicks, spend, revenue and ROAS for a
    new ``recommended_bid`` (unrounded)."""
    bid, new = F.col("current_bid"), F.col("recommended_bid")
    r = F.when(bid > 0, new / bid).otherwise(F.lit(1.0))
    staged = changes.withColumn("_im", 1 + (r - 1) * 0.5).withColumn("_r", r)
    staged = staged.withColumn("_clicks2", F.col("clicks") * (F.col("_im") * (1 + (F.col("_r") - 1) * 0.2)))
    staged = staged.withColumns({
        "_spend2": F.col("_clicks2") * new,
        "_revenue2": F.col("_clicks2") * (F.col("conversion_rate") / 100.0) * _aov(),
    })
    return staged.withColumns({
        "impression_change": F.col("impressions") * F.col("_im") - F.col("impressions"),
        "click_change": F.col("_clicks2") - F.col("clicks"),
        "spend_change": F.col("_spend2") - F.col("spend"),
        "revenue_change": F.col("_revenue2") - F.col("revenue"),
        "roas_change": F.when(F.col("_spend2") > 0, F.col("_revenue2") / F.col("_spend2")).otherwise(F.lit(0.0))
        - F.col("roas"),
    }).drop("_im", "_r", "_clicks2", "_spend2", "_revenue2")


IMPACT_CHANGES = {
    "impression_change": "impressions", "click_change": "clicks", "spend_change": "spend",
    "revenue_change": "revenue", "roas_change": "roas",
}


def bid_impact(frame: DataFrame, peers: DataFrame, s: Settings = DEFAULT) -> DataFrame:
    """The projected changes of every bid change, and what pauses save in a day.
    Differences below a billionth of the present value are rounding and count as 0."""
    moved = bid_increases(frame, peers, s).unionByName(bid_decreases(frame, s), allowMissingColumns=True)
    moved = with_bid_impact(moved)
    changes = [
        F.when(F.abs(c) < F.abs(F.col(now)) * 1e-9, F.lit(0.0)).otherwise(F.col(c)).alias(c) for c, now in IMPACT_CHANGES.items()
    ]
    none = [F.lit(None).cast("double").alias(c) for c in IMPACT_CHANGES]
    keys = ["row_id", "keyword_id", "action"]
    paused = bid_pauses(frame, s).select(*keys, *none, "spend_savings")
    return moved.select(*keys, *changes, F.lit(None).cast("double").alias("spend_savings")).unionByName(paused)


REC_COLUMNS = [
    "rank", "row_id", "keyword_id", "keyword_text", "campaign_name", "action", "current_bid", "recommended_bid",
    "bid_change_percentage", "impression_change", "click_change", "spend_change", "revenue_change",
    "roas_change", "spend_savings", "rationale",
]


def bid_recommendations(
    keywords: DataFrame, campaigns: DataFrame, s: Settings = DEFAULT
) -> DataFrame:
    """All bid changes with projected impact, ranked by |revenue change|
    (pauses count 0), then row_id."""
    frame = keyword_bid_frame(keywords, s)
    peers = peer_median_bid(keywords, s)
    impact_cols = ["impression_change", "click_change", "spend_change", "revenue_change", "roas_change"]
    changes = with_bid_impact(bid_increases(frame, peers, s).unionByName(bid_decreases(frame, s), allowMissingColumns=True))
    changes = changes.withColumn("spend_savings", F.lit(None).cast("double"))
    pauses = bid_pauses(frame, s)
    for c in impact_cols:
        pauses = pauses.withColumn(c, F.lit(None).cast("double"))
    cols = ["row_id", "keyword_id", "keyword_text", "campaign_id", "action", "current_bid", "recommended_bid",
            "bid_change_percentage", *impact_cols, "spend_savings", "rationale"]
    recs = changes.select(*cols).unionByName(pauses.select(*cols))
    names = campaigns.groupBy("campaign_id").agg(F.min_by("campaign_name", "row_id").alias("campaign_name"))
    recs = recs.join(names, "campaign_id", "left").withColumn(
        "_impact", F.abs(F.coalesce(F.col("revenue_change"), F.lit(0.0)))
    )
    ranked = with_position(recs, [("_impact", False), ("row_id", True)], "rank")
    return ranked.select(*REC_COLUMNS)
