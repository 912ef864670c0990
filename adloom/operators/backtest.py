"""Whether recommendations would have paid off on lines that came after them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import exprs as X
from ..session import saved
from ..settings import DEFAULT, Settings
from .blocking import NEGATIVE, blocked, matches, spelt


def _holding_all_words(texts: DataFrame, items: DataFrame) -> DataFrame:
    """Which ``texts`` (words) hold all words of which broad keyword, in any order.

    They meet on the keyword's longest word, which few other texts have.
    """
    seq = F.split(spelt("negative_keyword"), " ")
    longest = F.array_max(F.transform(seq, lambda w: F.struct(F.length(w).alias("length"), w.alias("word"))))["word"]
    broad = items.where(F.col("match_type") == "broad").select(*NEGATIVE, seq.alias("_seq"), longest.alias("_word")).where(F.col("_word") != "")
    words = texts.select("words", F.explode(F.array_distinct(F.split("words", " "))).alias("_word"))
    return words.join(broad, "_word").where(F.size(F.array_except("_seq", F.split("words", " "))) == 0).select("words", *NEGATIVE)


def backtest(negatives: DataFrame, keywords: DataFrame, later: DataFrame, s: Settings = DEFAULT) -> DataFrame:
    """Spend and revenue of the ``later`` lines that each recommendation matches, and whether it held up.

    A negative holds up if what it would have blocked returned little, a keyword if its
    searches reached the target return.  A line counts in full for each that matches it.
    """
    totals = saved(later.groupBy(spelt("search_term").alias("words"), "campaign_id").agg(
        F.count("*").alias("later_lines"), X.money_sum("spend").alias("later_spend"), X.money_sum("revenue").alias("later_revenue")
    ))
    sums = [F.sum("later_lines").alias("later_lines"), *[X.money_sum(c).alias(c) for c in ("later_spend", "later_revenue")]]
    stopped = blocked(totals, negatives).groupBy(*NEGATIVE).agg(*sums)

    items = keywords.select(F.col("keyword_text").alias("negative_keyword"), "match_type", F.lit("account").alias("application_level")).distinct()
    texts = totals.groupBy("words").agg(*sums)
    words = texts.select("words")
    found = matches(words, items).select("words", *NEGATIVE).unionByName(_holding_all_words(words, items))
    reached = texts.join(found, "words").groupBy(*NEGATIVE).agg(*sums)

    wanted = keywords.select("rank", F.col("keyword_text").alias("negative_keyword"), "match_type")
    both = [
        rows.select("rank", *NEGATIVE).join(hits, NEGATIVE, "left").withColumn("kind", F.lit(kind))
        for kind, rows, hits in (("negative", negatives, stopped), ("keyword", wanted, reached))
    ]
    out = both[0].unionByName(both[1]).fillna({"later_lines": 0, "later_spend": 0.0, "later_revenue": 0.0})
    earned = F.round(X.ratio("later_revenue", "later_spend", None), 6)
    held_up = F.when(F.col("kind") == "negative", earned < s.poor_roas).otherwise(earned >= s.target_roas)
    return out.select(
        "kind", "rank", F.col("negative_keyword").alias("item"), "match_type", "later_lines", "later_spend", "later_revenue", held_up.alias("held_up")
    )
