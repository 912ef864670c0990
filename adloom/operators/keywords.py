"""New-keyword mining from untargeted search terms.

Seeds are untargeted search terms that converted or returned well (value
pass) or that drew volume at a low impression share (volume pass).  Each seed
yields an exact candidate (its lower-cased text), two-word phrase variants and
one- or two-word broad variants; candidates that are already keywords are
dropped, and the rest are scored and the best ``keyword_limit`` kept.

Volume seeds are accepted in file order, skipping a seed whose text an earlier
recommendation already covers.  Read literally that is a sequential walk; it is
computed here with four rounds of joins instead.  A candidate text has at most
two words unless it is a seed's own exact text, so a seed can only be covered
by (a) an earlier seed with the same text, (b) for a two-word seed, an accepted
seed of three or more words, and (c) for a one-word seed, any accepted longer
seed.  Deciding long seeds first, then two-word, then one-word seeds gives the
exact sequential answer with a fixed number of shuffles.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import exprs as X
from ..functions.ordering import order_statistics
from ..settings import DEFAULT, Settings

MATCH_ORDER = {"exact": 0, "phrase": 1, "broad": 2}


def _eligible(s: Settings) -> Column:
    """Which lines can be seeds."""
    return F.col("keyword_id").isNull() & ((F.col("impressions") >= s.seed_min_impressions) | (F.col("conversions") > 0))


def expansion_seeds(terms: DataFrame, s: Settings = DEFAULT) -> DataFrame:
    """``row_id, pass, search_term`` for each (eligible untargeted line, pass)
    (``terms`` are repaired and carry ``roas``)."""
    eligible = terms.where(_eligible(s))
    value = (F.col("roas") >= s.target_roas) | (F.col("conversions") > 0)
    volume = (F.col("impressions") >= s.volume_min_impressions) & (F.col("supplier_share") <= s.volume_max_share)
    passes = F.array_compact(F.array(F.when(value, F.lit(1)), F.when(volume, F.lit(2))))
    exploded = eligible.select("row_id", F.explode(passes).alias("pass"), "search_term")
    return exploded.select("row_id", F.col("pass").cast("int").alias("pass"), "search_term")


def _core(ws: Column, skip: tuple) -> Column:
    return F.filter(ws, lambda w: (F.length(w) > 3) & ~w.isin(*skip))


def _phrase_array(term: Column) -> Column:
    ws = X.words(term)
    n = F.size(ws)
    pairs = F.zip_with(
        F.slice(ws, 1, F.greatest(n - 1, F.lit(0))),
        F.slice(ws, F.least(F.lit(2), F.greatest(n, F.lit(1))), F.greatest(n - 1, F.lit(0))),
        lambda a, b: F.concat(a, F.lit(" "), b),
    )
    core = _core(ws, ("with",))
    first_two = F.when(F.size(core) >= 2, F.array(F.concat(core[0], F.lit(" "), core[1])))
    return F.array_distinct(F.concat(
        F.when(n > 2, pairs).otherwise(F.array().cast("array<string>")),
        F.coalesce(first_two, F.array().cast("array<string>")),
    ))


def _broad_array(term: Column, s: Settings) -> Column:
    ws = X.words(term)
    core = _core(ws, ("with", "inch", "feet"))
    empty = F.array().cast("array<string>")
    first = F.when(F.size(core) >= 1, F.array(core[0])).otherwise(empty)
    first_two = F.when(F.size(core) >= 2, F.array(F.concat(core[0], F.lit(" "), core[1]))).otherwise(empty)
    nouns = F.regexp_extract_all(
        F.lower(term), F.lit(r"(?U)\b(?:" + "|".join(s.category_nouns) + r")\b"), 0
    )
    return F.array_distinct(F.concat(first, first_two, nouns))


def _seed_rows(seeds: DataFrame) -> DataFrame:
    return seeds.groupBy("row_id").agg(F.first("search_term").alias("search_term"))


def phrase_variants(seeds: DataFrame) -> DataFrame:
    return _seed_rows(seeds).select("row_id", F.explode(_phrase_array(F.col("search_term"))).alias("variant"))


def broad_variants(seeds: DataFrame, s: Settings = DEFAULT) -> DataFrame:
    return _seed_rows(seeds).select("row_id", F.explode(_broad_array(F.col("search_term"), s)).alias("variant"))


def keyword_candidates(seeds: DataFrame, keywords: DataFrame, s: Settings = DEFAULT, stage=None) -> DataFrame:
    """``row_id, keyword_text, match_type`` per seed row, without texts that are
    existing keywords (any match type or campaign, compared lower-cased).

    Variants are derived once per distinct text.  ``stage`` may materialize these
    texts, or else the work on them can move ahead to every seed row."""
    texts = seeds.select("search_term").distinct()
    if stage is not None:
        texts = stage("seed_texts", texts)
    t = F.col("search_term")
    cands = F.concat(
        F.array(F.struct(F.lower(t).alias("keyword_text"), F.lit("exact").alias("match_type"))),
        F.transform(_phrase_array(t), lambda v: F.struct(v.alias("keyword_text"), F.lit("phrase").alias("match_type"))),
        F.transform(_broad_array(t, s), lambda v: F.struct(v.alias("keyword_text"), F.lit("broad").alias("match_type"))),
    )
    exploded = texts.select("search_term", F.explode(F.array_distinct(cands)).alias("c")).select("search_term", "c.*")
    existing = keywords.select(F.lower("keyword_text").alias("_l")).distinct()
    new = exploded.withColumn("_l", F.lower("keyword_text")).join(existing, "_l", "left_anti").drop("_l")
    return _seed_rows(seeds).join(new, "search_term").select("row_id", "keyword_text", "match_type")


def uncovered_volume_seeds(seeds: DataFrame, candidates: DataFrame, keywords: DataFrame, stage=None, s: Settings = DEFAULT) -> DataFrame:
    """Volume-pass seeds accepted in file order (see the module notes).
    ``stage`` may materialize the classified volume seeds, read by every level."""
    cand_l = candidates.select("row_id", F.lower("keyword_text").alias("c")).distinct()
    value_rows = seeds.where(F.col("pass") == 1).select("row_id").distinct()
    covered0 = cand_l.join(value_rows, "row_id", "left_semi").select("c").distinct()
    existing = keywords.select(F.lower("keyword_text").alias("L")).distinct().withColumn("_existing", F.lit(True))

    vol = seeds.where(F.col("pass") == 2).select("row_id", "search_term", F.lower("search_term").alias("L"))
    ws = X.words(F.col("L"))
    regular = F.array_join(ws, " ") == F.col("L")
    # a single word such as "table-top" can cover the plain noun in it, so plain nouns come last
    noun = F.when(F.col("L").isin(*s.category_nouns), 3).otherwise(2)
    vol = vol.withColumn("_level", F.when(regular & (F.size(ws) == 2), 1).when(regular & (F.size(ws) == 1), noun).otherwise(0))
    vol = (
        vol.join(existing, "L", "left")
        .join(covered0.withColumnRenamed("c", "L").withColumn("_in_r0", F.lit(True)), "L", "left")
        .withColumn("_existing", F.coalesce("_existing", F.lit(False)))
        .withColumn("_in_r0", F.coalesce("_in_r0", F.lit(False)))
    )
    firsts = vol.groupBy("L").agg(F.min("row_id").alias("_first_same"))
    vol = vol.join(firsts, "L")
    if stage is not None:
        vol = stage("volume_seeds", vol)

    accepted = None
    for level in (0, 1, 2, 3):
        lv = vol.where(F.col("_level") == level)
        if accepted is not None:
            prev = cand_l.join(accepted.select("row_id"), "row_id", "left_semi").groupBy("c").agg(
                F.min("row_id").alias("_first_prev")
            )
            lv = lv.join(prev.withColumnRenamed("c", "L"), "L", "left")
        else:
            lv = lv.withColumn("_first_prev", F.lit(None).cast("bigint"))
        ok = F.col("_existing") | (
            ~F.col("_in_r0")
            & (F.col("row_id") == F.col("_first_same"))
            & (F.col("_first_prev").isNull() | (F.col("row_id") < F.col("_first_prev")))
        )
        got = lv.where(ok).select("row_id", "search_term")
        accepted = got if accepted is None else accepted.unionByName(got)
    return accepted


def median_keyword_cpc(keywords: DataFrame, s: Settings = DEFAULT) -> DataFrame:
    """One row: exact median of spend / clicks over keywords with clicks
    (``default_cpc`` when there are none)."""
    cpc = keywords.where(F.col("clicks") > 0).select((F.col("spend") / F.col("clicks") + F.lit(0.0)).alias("cpc"))
    counted = cpc.groupBy("cpc").agg(F.count("*").cast("bigint").alias("_c"))
    n = F.col("_n")
    stats = order_statistics(
        counted, "cpc", "_c", {"_a": F.floor((n + 1) / 2), "_b": F.floor(n / 2) + 1}
    )
    one = keywords.sparkSession.range(1).select(F.lit(1).alias("_k"))
    med = one.join(stats.withColumn("_k", F.lit(1)), "_k", "left")
    return med.select(F.coalesce((F.col("_a") + F.col("_b")) / 2.0, F.lit(s.default_cpc)).alias("median_cpc"))


def approx_median_keyword_cpc(keywords: DataFrame, s: Settings = DEFAULT, accuracy: int = 10_000) -> DataFrame:
    """One row: a sketch median of spend / clicks (rank within about 1/accuracy
    of n of the middle) and the exact number of keywords with clicks."""
    cpc = keywords.where(F.col("clicks") > 0).select((F.col("spend") / F.col("clicks")).alias("cpc"))
    agg = cpc.agg(F.percentile_approx("cpc", 0.5, accuracy).alias("m"), F.count("*").alias("n"))
    return agg.select(
        F.when(F.col("n") > 0, F.col("m")).otherwise(F.lit(s.default_cpc)).alias("approx_median_cpc"),
        F.col("n").cast("bigint").alias("keywords_with_clicks"),
    )


def score_candidates(cands: DataFrame, seed_lines: DataFrame, median_cpc: DataFrame, s: Settings = DEFAULT) -> DataFrame:
    """Bid, expected volume and return, opportunity score and rationale for
    candidates of the given seed lines (repaired lines with ``roas``)."""
    T = s.target_roas
    lines = seed_lines.select("row_id", "search_term", "impressions", "clicks", "conversions", "spend", "roas", "supplier_share")
    f = cands.join(lines, "row_id").crossJoin(F.broadcast(median_cpc))
    mt = F.col("match_type")
    m = F.when(mt == "exact", 1.2).when(mt == "phrase", 1.0).otherwise(0.8)
    i = F.when(mt == "exact", 0.3).when(mt == "phrase", 0.6).otherwise(1.5)
    base = F.when(F.col("clicks") > 0, F.col("spend") / F.col("clicks")).otherwise(F.col("median_cpc"))
    bid = base * m
    bid = F.when(F.col("roas") > T, bid * 1.15).otherwise(bid)
    f = f.withColumns({
        "suggested_bid": X.rnd(X.clamp(bid, s.min_new_bid, s.max_new_bid), 2),
        "expected_impressions": (F.col("impressions") * i).cast("bigint"),
        "_e": F.when(mt == "broad", F.col("roas") * 0.9).otherwise(F.col("roas") * 1.0),
    })
    score = (
        F.least(F.col("expected_impressions") / 1000.0, F.lit(10.0)) * 20
        + F.least(F.col("_e") / T, F.lit(2.0)) * 40
        + (100 - F.col("supplier_share")) / 100 * 40
    )
    reasons = X.join_parts(
        ", ",
        F.when(F.col("roas") >= T, F.concat(F.lit("High ROAS of "), X.fmt("roas", 1), F.lit("x"))),
        F.when(F.col("conversions") > 0, F.concat(F.col("conversions").cast("string"), F.lit(" conversions"))),
        F.when(F.col("impressions") >= 1000, F.concat(F.col("impressions").cast("string"), F.lit(" impressions"))),
        F.when(F.col("supplier_share") < 20, F.concat(F.lit("Low market share ("), X.fmt("supplier_share", 1), F.lit("%)"))),
    )
    label = F.concat(F.upper(F.substring(mt, 1, 1)), F.substring(mt, 2, 100))
    return f.withColumns({
        "expected_roas": X.rnd("_e", 2),
        "opportunity_score": X.rnd(score, 2),
        "rationale": F.concat(label, F.lit(" match: "), reasons),
    }).drop("_e")


SCORED_COLUMNS = [
    "row_id", "keyword_text", "match_type", "suggested_bid", "expected_impressions", "expected_roas",
    "opportunity_score", "rationale",
]


def _as_is(name: str, df: DataFrame) -> DataFrame:
    return df


class Expansion:
    """The keyword-expansion steps over one set of repaired search terms
    (with ``roas``) and keywords.

    ``stage(name, df)`` may materialize intermediate tables (seeds, candidates,
    accepted volume seeds); each is read several times downstream, so writing
    it once keeps later plans small and cuts their lineage.
    """

    def __init__(
        self, terms: DataFrame, keywords: DataFrame, s: Settings = DEFAULT, stage=_as_is
    ):
        self.terms, self.keywords, self.s = terms, keywords, s
        self.seeds = stage("expansion_seeds", expansion_seeds(terms, s))
        self.candidates = stage("keyword_candidates", keyword_candidates(self.seeds, keywords, s, stage))
        self.accepted = stage(
            "uncovered_volume_seeds", uncovered_volume_seeds(self.seeds, self.candidates, keywords, stage)
        )
        self.median = median_keyword_cpc(keywords, s)
        self.seed_lines = terms.where(_eligible(s))

    def passed(self) -> DataFrame:
        """(row_id, pass) of pass-1 seeds and accepted pass-2 seeds."""
        p1 = self.seeds.where(F.col("pass") == 1).select("row_id", "pass")
        p2 = self.accepted.select("row_id", F.lit(2).alias("pass"))
        return p1.unionByName(p2)

    def scored(self) -> DataFrame:
        rows = self.passed().select("row_id").distinct()
        cands = self.candidates.join(rows, "row_id", "left_semi")
        return score_candidates(cands, self.seed_lines, self.median, self.s).select(*SCORED_COLUMNS)

    def recommendations(self) -> DataFrame:
        """Top ``keyword_limit`` candidates by rounded score, then pass, row_id,
        match type (exact, phrase, broad) and text."""
        scored = score_candidates(self.candidates.join(self.passed(), "row_id"), self.seed_lines, self.median, self.s)
        scored = scored.withColumn("_mt", F.when(F.col("match_type") == "exact", 0).when(F.col("match_type") == "phrase", 1).otherwise(2))
        order = [F.col("opportunity_score").desc(), F.col("pass").asc(), F.col("row_id").asc(), F.col("_mt").asc(), F.col("keyword_text").asc()]
        top = scored.orderBy(*order).limit(self.s.keyword_limit)
        from pyspark.sql import Window

        ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("bigint"))
        return ranked.select(
            "rank", "pass", "row_id", "keyword_text", "match_type", "suggested_bid", "expected_impressions",
            "expected_roas", "opportunity_score", "rationale", F.array(F.col("search_term")).alias("source_search_terms"),
        )
