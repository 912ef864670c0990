"""Negative-keyword mining from search terms.

Five detectors find wasted spend: non-converting terms, generic low-CTR terms,
irrelevant intent (cheap, free, used, ...), competitor names, and words that
recur in non-converting terms.  ``negative_recommendations`` merges their
findings per (lower-cased keyword, match type).

Patterns and words are looked for once per distinct term, and one
table of totals per finding and campaign serves all three detectors that share
them.  Sample term lists ("first five lines") are cut per group with a salted
two-level top-k before anything is collected, so a word or pattern matching a
large share of all lines never gathers its lines in one task.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import exprs as X
from ..functions.ordering import first_k_per_group, with_position
from ..session import saved
from ..settings import DEFAULT, Settings

OUT_COLUMNS = [
    "negative_keyword", "match_type", "application_level", "affected_campaigns", "wasted_spend",
    "wasted_clicks", "search_terms_blocked", "rationale", "confidence_score",
]


def whole_word_pattern(words: list[str]) -> str:
    """Case-insensitive whole-word alternation (Unicode word boundaries)."""
    return r"(?iU)\b(?:" + "|".join(re.escape(w).replace(r"\ ", " ") for w in words) + r")\b"


def _sorted_campaigns(col: str = "campaign_id") -> Column:
    return F.array_sort(F.collect_set(col))


def zero_conversion_negatives(terms: DataFrame, s: Settings = DEFAULT) -> DataFrame:
    """Exact negatives for terms (as written) with clicks >= 50 and spend >= 10
    on lines without conversions."""
    lines = terms.where((F.col("conversions") == 0) & (F.col("clicks") >= 50) & (F.col("spend") >= 10))
    g = lines.groupBy("search_term").agg(
        X.money_sum("spend").alias("wasted_spend"),
        F.sum("clicks").cast("bigint").alias("wasted_clicks"),
        _sorted_campaigns().alias("affected_campaigns"),
    )
    return g.select(
        F.col("search_term").alias("negative_keyword"),
        F.lit("exact").alias("match_type"),
        F.lit("account").alias("application_level"),
        "affected_campaigns", "wasted_spend", "wasted_clicks",
        F.array(F.col("search_term")).alias("search_terms_blocked"),
        F.concat(F.lit("No conversions from "), F.col("wasted_clicks").cast("string"), F.lit(" clicks, $"),
                 X.fmt("wasted_spend", 2), F.lit(" spent")).alias("rationale"),
        F.lit(0.95).alias("confidence_score"),
    )


def is_generic(term: Column, s: Settings = DEFAULT) -> Column:
    """One generic category word, or at most two words that are each a stop
    word or at most 3 characters (after lower-casing)."""
    ws = X.words(F.lower(term))
    stop = F.array(*[F.lit(w) for w in s.stop_words])
    single = (F.size(ws) == 1) & F.try_element_at(ws, F.lit(1)).isin(*s.generic_terms)
    short = (F.size(ws) <= 2) & F.forall(ws, lambda w: F.array_contains(stop, w) | (F.length(w) <= 3))
    return F.coalesce(single, F.lit(False)) | short


def low_quality_negatives(terms: DataFrame, s: Settings = DEFAULT) -> DataFrame:
    """Phrase negatives, one per line, for generic terms with CTR < 0.5%,
    1000+ impressions and no conversions (``terms`` carry ``ctr``)."""
    lines = terms.where(
        (F.col("ctr") < 0.5) & (F.col("impressions") >= 1000) & (F.col("conversions") == 0)
        & is_generic(F.col("search_term"), s)
    )
    return lines.select(
        "row_id",
        F.col("search_term").alias("negative_keyword"),
        F.lit("phrase").alias("match_type"),
        F.lit("campaign").alias("application_level"),
        F.array(F.col("campaign_id")).alias("affected_campaigns"),
        F.col("spend").alias("wasted_spend"),
        F.col("clicks").cast("bigint").alias("wasted_clicks"),
        F.array(F.col("search_term")).alias("search_terms_blocked"),
        F.concat(F.lit("Very low CTR "), X.fmt("ctr", 2), F.lit("% with "), F.col("impressions").cast("string"),
                 F.lit(" impressions")).alias("rationale"),
        F.lit(0.8).alias("confidence_score"),
    )


def search_term_tokens(terms: DataFrame, s: Settings = DEFAULT, keep: tuple = ()) -> DataFrame:
    """One row per meaningful word occurrence: Unicode word runs of the
    lower-cased term, longer than 3 characters, not all digits, not stop words.
    ``keep`` names line columns carried along with each occurrence."""
    return terms.select("row_id", *keep, F.posexplode(_meaningful_words(s)).alias("pos", "token")).select(
        "row_id", F.col("pos").cast("int").alias("pos"), "token", *keep
    )


def _meaningful_words(s: Settings) -> Column:
    stop = F.array(*[F.lit(w) for w in s.stop_words])
    return F.filter(
        X.word_tokens(F.lower("search_term")),
        lambda t: (F.length(t) > 3) & ~t.rlike(r"(?U)^\d+$") & ~F.array_contains(stop, t),
    )


#: What ``shared_negatives`` looks for in a term, with the label and confidence of its findings.
KINDS = {
    "irrelevant": ("Irrelevant term pattern", 0.9),
    "competitor": ("Competitor brand term", 1.0),
    "word": ("Common word in non-converting terms", 0.7),
}


def _marks(kind: str, s: Settings) -> Column:
    """What a term with its ``words`` holds of one kind: an array of key, matched text, position and number of occurrences."""
    if kind == "word":
        found = F.col("words")
        return F.transform(F.array_distinct(found), lambda t: F.struct(
            F.lit(kind).alias("kind"), t.alias("key"), t.alias("matched"),
            (F.array_position(found, t) - 1).cast("int").alias("pos"), F.size(F.filter(found, lambda x: x == t)).alias("times"),
        ))
    groups = s.irrelevant_groups if kind == "irrelevant" else s.competitor_groups
    patterns = enumerate(map(whole_word_pattern, groups), 1)
    return F.array_compact(F.array(*[
        F.when(F.col("search_term").rlike(p), F.struct(
            F.lit(kind).alias("kind"), F.lit(str(n)).alias("key"), F.regexp_extract("search_term", p, 0).alias("matched"),
            F.lit(0).alias("pos"), F.lit(1).alias("times"),
        )) for n, p in patterns
    ]))


def shared_negatives(terms: DataFrame, s: Settings = DEFAULT, kinds: tuple = tuple(KINDS)) -> DataFrame:
    """Phrase negatives for what many terms have in common: intent groups, competitors and words.

    Each distinct term is searched once, however many lines and campaigns have it, and
    lines are summed per term and campaign first.
    Groups count all their lines (irrelevant ones spending 10 in total), words those
    without conversions that spend 10 each (30 and 50 clicks in total).

    The first lines of a finding lie in the terms that appear first, so the samples are
    taken from the lines of these terms alone.
    """
    idle = (F.col("spend") >= 10) & (F.col("conversions") == 0)
    # written first, or else the search would move ahead of this and be done for every line
    tasks = int(terms.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    texts = saved(terms.select("search_term").distinct().repartition(tasks, "search_term").withColumn("words", _meaningful_words(s)))
    marked = saved(texts.select("search_term", F.concat(*[_marks(kind, s) for kind in kinds]).alias("marks")).where(F.size("marks") > 0))
    # most lines have neither a group nor waste, and nothing below would count them
    grouped = saved(marked.where(F.exists("marks", lambda m: m["kind"] != "word")).select("search_term", F.lit(True).alias("grouped")))
    sums = terms.join(grouped, "search_term", "left").where(F.col("grouped") | idle).groupBy("search_term", "campaign_id").agg(
        *[F.struct(
            F.min(F.when(rows, F.col("row_id"))).alias("first"), X.money_sum(F.when(rows, F.col("spend"))).alias("spend"),
            F.sum(F.when(rows, F.col("clicks"))).alias("clicks"),
        ).alias(name) for name, rows in (("all", F.lit(True)), ("idle", idle))],
    )
    by_term = saved(sums.join(marked, "search_term"))
    is_word = F.col("kind") == "word"
    held = by_term.select("search_term", "campaign_id", "all", "idle", F.explode("marks").alias("m")).select("*", "m.*")
    held = held.withColumn("lines", F.when(is_word, F.col("idle")).otherwise(F.col("all"))).where("lines.first is not null")
    key = ["kind", "key"]
    sums = lambda spend, clicks, first: [X.money_sum(spend).alias("wasted_spend"), F.sum(clicks).cast("bigint").alias("wasted_clicks"), F.min(first).alias("lead")]
    first = F.struct(F.col("lines.first").alias("row_id"), "pos", "matched")
    by_campaign = held.groupBy(*key, "campaign_id").agg(*sums(F.col("lines.spend") * F.col("times"), F.col("lines.clicks") * F.col("times"), first))
    totals = by_campaign.groupBy(*key).agg(*sums("wasted_spend", "wasted_clicks", "lead"), F.array_sort(F.collect_list("campaign_id")).alias("affected_campaigns"))
    enough = F.when(is_word, (F.col("wasted_spend") >= 30) & (F.col("wasted_clicks") >= 50)).when(F.col("kind") == "irrelevant", F.col("wasted_spend") >= 10)
    totals = saved(totals.where(F.coalesce(enough, F.lit(True))))

    # few, so written to be found in the lines where these lie
    earliest = saved(first_k_per_group(
        held.join(totals.select(*key), key, "left_semi").select(*key, "search_term", "campaign_id", "times", F.col("lines.first").alias("row_id")),
        key, [("row_id", True)], s.sample_terms,
    ).drop("row_id", "_nth"))
    lines = terms.select("row_id", "search_term", "campaign_id", idle.alias("idle")).join(earliest, ["search_term", "campaign_id"])
    lines = lines.where(~is_word | F.col("idle")).select(*key, "row_id", "search_term", F.explode(F.sequence(F.lit(1), F.col("times"))).alias("n"))
    samples = first_k_per_group(lines, key, [("row_id", True), ("n", True)], s.sample_terms).groupBy(*key).agg(
        F.transform(F.array_sort(F.collect_list(F.struct("row_id", "n", "search_term"))), lambda x: x["search_term"]).alias("search_terms_blocked")
    )
    of_kind = lambda n: F.coalesce(*[F.when(F.col("kind") == kind, F.lit(KINDS[kind][n])) for kind in kinds])
    return totals.join(samples, key).select(
        "kind",
        F.when(~is_word, F.col("key")).cast("int").alias("group_no"),
        F.col("lead.matched").alias("negative_keyword"),
        F.lit("phrase").alias("match_type"),
        F.when(is_word & (F.size("affected_campaigns") == 1), "campaign").otherwise("account").alias("application_level"),
        "affected_campaigns", "wasted_spend", "wasted_clicks", "search_terms_blocked",
        F.concat(of_kind(0), F.lit(": '"), F.col("lead.matched"), F.lit("'")).alias("rationale"),
        of_kind(1).alias("confidence_score"),
        F.col("lead.row_id").alias("_first_row"), F.col("lead.pos").cast("long").alias("_first_pos"),
    )


def irrelevant_negatives(terms: DataFrame, s: Settings = DEFAULT) -> DataFrame:
    """Account-level phrase negatives per irrelevant-intent group spending >= 10."""
    return shared_negatives(terms, s, ("irrelevant",)).select("group_no", *OUT_COLUMNS)


def competitor_negatives(terms: DataFrame, s: Settings = DEFAULT) -> DataFrame:
    """Account-level phrase negatives per competitor group with any match."""
    return shared_negatives(terms, s, ("competitor",)).select("group_no", *OUT_COLUMNS)


def wasted_word_negatives(terms: DataFrame, s: Settings = DEFAULT) -> DataFrame:
    """Phrase negatives for words whose non-converting lines (spend >= 10)
    total spend >= 30 and clicks >= 50."""
    return shared_negatives(terms, s, ("word",)).select(*OUT_COLUMNS)


def _emitted(df: DataFrame, source: Column, k1: Column, k2: Column, k3: Column) -> DataFrame:
    return df.select(
        *OUT_COLUMNS,
        source.alias("_e0"), k1.cast("string").alias("_e1"), k2.cast("long").alias("_e2"), k3.cast("long").alias("_e3"),
    )


def merge_negatives(findings: DataFrame, s: Settings = DEFAULT) -> DataFrame:
    """Merge findings per (lower-cased keyword, match type).

    The most confident, earliest emitted row leads (text, level, rationale,
    confidence); spend and clicks are summed; campaigns are the sorted union;
    blocked terms are the lead's list for a single row, else the first
    ``merged_terms`` of the sorted distinct union.
    """
    f = findings.withColumn("_key", F.lower("negative_keyword")).withColumn("_neg_conf", -F.col("confidence_score"))
    keys = ["_key", "match_type"]
    order = F.struct("_neg_conf", "_e0", "_e1", "_e2", "_e3")
    lead = F.struct(
        "negative_keyword", "application_level", "rationale", "confidence_score", "search_terms_blocked",
        "_e0", "_e1", "_e2", "_e3",
    )
    g = f.groupBy(*keys).agg(
        F.min_by(lead, order).alias("_lead"),
        X.money_sum("wasted_spend").alias("wasted_spend"),
        F.sum("wasted_clicks").cast("bigint").alias("wasted_clicks"),
        F.count("*").alias("_rows"),
    )
    camps = (
        f.select(*keys, F.explode("affected_campaigns").alias("c")).distinct()
        .groupBy(*keys).agg(F.array_sort(F.collect_list("c")).alias("affected_campaigns"))
    )
    terms = f.select(*keys, F.explode("search_terms_blocked").alias("t")).distinct()
    first_terms = first_k_per_group(terms, keys, [("t", True)], s.merged_terms)
    union_terms = first_terms.groupBy(*keys).agg(F.array_sort(F.collect_list("t")).alias("_union"))
    out = g.join(camps, keys, "left").join(union_terms, keys, "left")
    return out.select(
        F.col("_lead.negative_keyword").alias("negative_keyword"),
        "match_type",
        F.col("_lead.application_level").alias("application_level"),
        F.coalesce("affected_campaigns", F.array().cast("array<string>")).alias("affected_campaigns"),
        "wasted_spend", "wasted_clicks",
        F.when(F.col("_rows") == 1, F.col("_lead.search_terms_blocked"))
        .otherwise(F.coalesce("_union", F.array().cast("array<string>"))).alias("search_terms_blocked"),
        F.col("_lead.rationale").alias("rationale"),
        F.col("_lead.confidence_score").alias("confidence_score"),
        F.col("_lead._e0").alias("_e0"), F.col("_lead._e1").alias("_e1"),
        F.col("_lead._e2").alias("_e2"), F.col("_lead._e3").alias("_e3"),
    )


def negative_findings(terms: DataFrame, s: Settings = DEFAULT) -> DataFrame:
    """All detector rows with their emission order (``_e0.._e3``)."""
    zero = zero_conversion_negatives(terms, s)
    low = low_quality_negatives(terms, s)
    shared = shared_negatives(terms, s)
    none = F.lit(None)
    source = F.coalesce(*[F.when(F.col("kind") == kind, F.lit(n)) for n, kind in enumerate(KINDS, 3)])
    return (
        _emitted(zero, F.lit(1), F.col("negative_keyword"), none, none)
        .unionByName(_emitted(low, F.lit(2), F.lit(""), F.col("row_id"), none))
        .unionByName(_emitted(shared, source, F.lit(""), F.coalesce("group_no", "_first_row"), F.when(F.col("group_no").isNull(), F.col("_first_pos"))))
        .fillna({"_e1": "", "_e2": -1, "_e3": -1})
    )


def negative_recommendations(terms: DataFrame, s: Settings = DEFAULT) -> DataFrame:
    """Merged negatives ranked by wasted spend, confidence, then emission order."""
    # written, since merging reads them three times
    merged = merge_negatives(saved(negative_findings(terms, s)), s)
    ranked = with_position(
        merged,
        [("wasted_spend", False), ("confidence_score", False), ("_e0", True), ("_e1", True), ("_e2", True), ("_e3", True)],
        "rank",
    )
    return ranked.select("rank", *OUT_COLUMNS)
