"""Builders for small raw report tables written inside tests."""

from __future__ import annotations

from adloom.sources.reports import RAW_COLUMNS, RAW_SCHEMAS


def raw_table(spark, kind: str, rows: list[dict]):
    """A raw report (all measures as text) from dicts; missing keys are null."""
    cols = ["row_id"] + RAW_COLUMNS[kind]
    data = [tuple(r.get(c, i if c == "row_id" else None) for c in cols) for i, r in enumerate(rows)]
    return spark.createDataFrame(data, RAW_SCHEMAS[kind])


def reports(spark, **tables):
    """A Reports context over in-memory raw tables (missing kinds are empty)."""
    from adloom.plans.context import Reports

    raw = {kind: raw_table(spark, kind, tables.get(kind, [])) for kind in
           ["campaign_report", "keyword_report", "search_term_report", "product_report"]}
    return Reports(spark, None, raw=raw, stage="none")
