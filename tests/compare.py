"""Order-insensitive comparison of a Spark result with DuckDB reference SQL."""

from __future__ import annotations

import math
import os

import duckdb

REPORTS = ["campaign_report", "keyword_report", "search_term_report", "product_report", "keyword_targeting"]


def duck(report_dir: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in REPORTS:
        path = os.path.join(report_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return v + 0.0
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tzinfo") and v.tzinfo is not None:
        return v.replace(tzinfo=None)
    return v


def _key(row):
    return tuple((x is None, repr(type(x)), str(x)) for x in row)


def _same(a, b, rel: float) -> bool:
    if isinstance(a, float) and isinstance(b, (float, int)) or isinstance(b, float) and isinstance(a, (float, int)):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_same(x, y, rel) for x, y in zip(a, b))
    return a == b


def compare(spark_df, con, sql: str, rel: float = 1e-9) -> list[str]:
    """Differences between the two results (empty when they agree)."""
    got_cols = spark_df.columns
    exp = con.execute(sql)
    exp_cols = [d[0] for d in exp.description]
    problems = []
    if got_cols != exp_cols:
        problems.append(f"columns {got_cols} != {exp_cols}")
        return problems
    got = sorted((tuple(_norm(v) for v in r) for r in spark_df.collect()), key=_key)
    want = sorted((tuple(_norm(v) for v in r) for r in exp.fetchall()), key=_key)
    if len(got) != len(want):
        problems.append(f"row count {len(got)} != {len(want)}")
    mismatched = 0
    for g, w in zip(got, want):
        if not all(_same(x, y, rel) for x, y in zip(g, w)):
            mismatched += 1
            if mismatched <= 3:
                problems.append(f"spark {g}\n      duck  {w}")
    if mismatched:
        problems.append(f"{mismatched} rows differ")
    return problems
