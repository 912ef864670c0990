"""Thresholds and word lists used by the analyses.

Only ``target_roas`` and ``target_acos`` are account settings; every other
value is a rule constant exposed so a team can tune it without code changes.
"""

from __future__ import annotations

from dataclasses import dataclass, field

# Lower-cased stop words ignored when mining search-term words.
STOP_WORDS = (
    "the a an and or but in on at to for of with by from about as into through"
).split()

# Single-word search terms that are too generic to be worth paying for.
GENERIC_TERMS = ["furniture", "decor", "home", "office", "bedroom", "living", "kitchen"]

# Irrelevant-intent word groups; each group is one whole-word alternation.
IRRELEVANT_GROUPS = [
    ["cheap", "budget", "discount", "clearance", "wholesale"],
    ["free", "gratis", "no cost"],
    ["used", "second hand", "refurbished", "pre-owned"],
    ["diy", "homemade", "make your own"],
    ["repair", "fix", "broken", "parts"],
    ["vs", "versus", "compare", "comparison"],
    ["review", "complaint", "problem", "issue"],
]

# Competing retailers; each group is one whole-word alternation.
COMPETITOR_GROUPS = [
    ["amazon", "ikea", "target", "walmart", "costco"],
    ["home depot", "lowes", "overstock"],
]

# Product-category nouns turned into broad keywords when they appear in a term.
CATEGORY_NOUNS = ["table", "chair", "lamp", "rug", "sofa", "bed", "desk", "cabinet", "shelf", "mirror"]

# Targets (return, click-through and conversion rate) by the kind of campaign; its name tells the kind.
CAMPAIGN_TARGETS = {
    "brand": {"roas": 5.0, "ctr": 5.0, "conversion_rate": 4.0},
    "category": {"roas": 3.0, "ctr": 2.0, "conversion_rate": 2.0},
    "competitor": {"roas": 2.0, "ctr": 1.0, "conversion_rate": 1.0},
    "generic": {"roas": 2.5, "ctr": 1.5, "conversion_rate": 1.5},
    "other": {"roas": 3.0},
}

# Words that never count as the "core" of a search term.
PHRASE_SKIP_WORDS = ["with"]
BROAD_SKIP_WORDS = ["with", "inch", "feet"]


@dataclass(frozen=True)
class Settings:
    target_roas: float = 3.0
    target_acos: float = 33.3
    historical_days: int = 30

    # keyword expansion
    keyword_limit: int = 100
    seed_min_impressions: int = 50
    volume_min_impressions: int = 500
    volume_max_share: float = 20.0
    default_cpc: float = 1.50
    min_new_bid: float = 0.50
    max_new_bid: float = 5.00

    # bids
    max_bid_increase: float = 0.30
    max_bid_decrease: float = 0.30
    min_bid: float = 0.50
    max_bid: float = 10.00
    peer_min_impressions: int = 100

    # budgets
    min_budget: float = 10.0
    max_budget: float = 1000.0

    # negatives
    stop_words: tuple = tuple(STOP_WORDS)
    generic_terms: tuple = tuple(GENERIC_TERMS)
    irrelevant_groups: tuple = tuple(tuple(g) for g in IRRELEVANT_GROUPS)
    competitor_groups: tuple = tuple(tuple(g) for g in COMPETITOR_GROUPS)
    category_nouns: tuple = tuple(CATEGORY_NOUNS)
    sample_terms: int = 5
    merged_terms: int = 10

    # products
    star_percentile: float = 70.0
    worker_min_roas: float = 2.0

    # weekly scorecard
    campaign_targets: dict = field(default_factory=lambda: CAMPAIGN_TARGETS)
    alert_deviation: float = 20.0
    alert_min_clicks: int = 10

    # where terms sell, and whether recommendations paid off
    poor_roas: float = 1.5
    routing_min_clicks: int = 10

    # comparison of the days before and after a change
    change_window_days: int = 14
    change_min_base: int = 1000
    change_max_p: float = 0.05

    extra: dict = field(default_factory=dict)


DEFAULT = Settings()
