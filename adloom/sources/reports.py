"""Reading and typing the advertising performance reports.

Reports arrive as exports whose every measure is text ("$1,234.50", "N/A",
"12.5%").  Reading happens in two steps:

* ``read_report`` scans a stored report with a fixed all-text schema (no
  inference, so a bad file cannot change a column's type), and
  ``read_report_csv`` + ``resolve_columns`` map a headed CSV export with any of
  the known header layouts onto the same text layout.
* ``load_*`` types the text: money, counts and percents are cleaned, lines that
  cannot identify their entity are dropped, and every non-missing measure cell
  that does not parse yields one warning finding.

``row_id`` is the line's position in the export; rules that say "first" or
"earlier" use it.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions import exprs as X
from ..session import ensure_checkpoint_dir

TEXT = T.StringType()
Stage = Callable[[DataFrame], DataFrame]


def _schema(cols: list[str], extra: dict | None = None) -> T.StructType:
    fields = [T.StructField("row_id", T.LongType())]
    for c in cols:
        fields.append(T.StructField(c, (extra or {}).get(c, TEXT)))
    return T.StructType(fields)


# Raw text layout of each report, in export column order.
RAW_COLUMNS = {
    "campaign_report": [
        "campaign_id", "campaign_name", "status", "daily_budget", "impressions", "clicks",
        "conversions", "spend", "revenue", "roas", "start_date", "end_date",
    ],
    "keyword_report": [
        "keyword_id", "keyword_text", "match_type", "campaign_id", "current_bid", "impressions",
        "clicks", "conversions", "spend", "revenue",
    ],
    "search_term_report": [
        "search_term", "keyword_id", "campaign_id", "impressions", "clicks", "conversions", "spend",
        "revenue", "supplier_share", "report_date", "loaded_at",
    ],
    "product_report": [
        "sku", "product_name", "wholesale_cost", "retail_price", "impressions", "clicks",
        "conversions", "spend", "revenue", "inventory_level",
    ],
    "keyword_targeting": [
        "campaign_id", "ad_group_name", "targeting_type", "targeting", "state", "bid",
        "impressions", "clicks", "spend",
    ],
}

RAW_SCHEMAS = {
    name: _schema(cols, {"loaded_at": T.TimestampType()}) for name, cols in RAW_COLUMNS.items()
}

# Header aliases per raw column, tried left to right: the first alias that is a
# column of the export wins, whatever its cell values.  Columns without any
# alias take the default (a text cell) or, for ``None``, stay empty.
ALIASES = {
    "campaign_report": {
        "campaign_id": (["campaign_id", "id", "campaign"], None),
        "campaign_name": (["campaign_name", "name", "campaign"], None),
        "status": (["status", "state"], "active"),
        "daily_budget": (["daily_budget", "budget"], "100"),
        "impressions": (["impressions"], "0"),
        "clicks": (["clicks"], "0"),
        "conversions": (["conversions", "orders"], "0"),
        "spend": (["spend", "cost", "total_cost"], "0"),
        "revenue": (["revenue", "sales", "gmv"], "0"),
        "roas": (["roas", "return_on_ad_spend"], "0"),
        "start_date": (["start_date"], None),
        "end_date": (["end_date"], None),
    },
    "keyword_report": {
        "keyword_id": (["keyword_id", "id"], None),
        "keyword_text": (["keyword", "keyword_text", "search_term"], None),
        "match_type": (["match_type", "type"], "broad"),
        "campaign_id": (["campaign_id", "campaign"], None),
        "current_bid": (["bid", "max_cpc", "cpc", "current_bid"], "1.0"),
        "impressions": (["impressions"], "0"),
        "clicks": (["clicks"], "0"),
        "conversions": (["conversions", "orders"], "0"),
        "spend": (["spend", "cost"], "0"),
        "revenue": (["revenue", "sales"], "0"),
    },
    "search_term_report": {
        "search_term": (["search_term", "query", "search_query"], None),
        "keyword_id": (["keyword_id"], None),
        "campaign_id": (["campaign_id", "campaign"], None),
        "impressions": (["impressions"], "0"),
        "clicks": (["clicks"], "0"),
        "conversions": (["conversions", "orders"], "0"),
        "spend": (["spend", "cost"], "0"),
        "revenue": (["revenue", "sales"], "0"),
        "supplier_share": (["supplier_share", "share", "impression_share"], "0"),
        "report_date": (["report_date", "date"], None),
        "loaded_at": (["loaded_at"], None),
    },
    "product_report": {
        "sku": (["sku", "product_id"], None),
        "product_name": (["product_name", "name"], None),
        "wholesale_cost": (["wholesale_cost", "cost"], "0"),
        "retail_price": (["retail_price", "price"], "0"),
        "impressions": (["impressions"], "0"),
        "clicks": (["clicks"], "0"),
        "conversions": (["conversions", "orders"], "0"),
        "spend": (["spend", "ad_spend"], "0"),
        "revenue": (["revenue", "sales"], "0"),
        "inventory_level": (["inventory_level", "inventory"], None),
    },
    "keyword_targeting": {c: ([c], None) for c in RAW_COLUMNS["keyword_targeting"]},
}

FINDING_SCHEMA = "entity string, row_id bigint, key string, severity string, rule string, message string"


# ---------------------------------------------------------------- reading


def read_report(spark: SparkSession, path: str, kind: str) -> DataFrame:
    """Scan a stored report (Parquet) with its fixed raw schema."""
    return spark.read.schema(RAW_SCHEMAS[kind]).parquet(path)


def report_path(report_dir: str, kind: str) -> str:
    return f"{report_dir.rstrip('/')}/{kind}.parquet"


def read_reports(spark: SparkSession, report_dir: str, kinds: list[str] | None = None) -> dict:
    """Raw text tables of a report folder holding ``<kind>.parquet`` files."""
    kinds = kinds or ["campaign_report", "keyword_report", "search_term_report", "product_report"]
    return {k: read_report(spark, report_path(report_dir, k), k) for k in kinds}


def normalize_header(name: str) -> str:
    """Lower-case a header and turn spaces and hyphens into '_'."""
    return name.strip().lower().replace(" ", "_").replace("-", "_")


def read_report_csv(spark: SparkSession, path: str, multi_line: bool = False) -> DataFrame:
    """Read headed CSV exports as text with normalized headers and ``row_id``.

    ``row_id`` is the 0-based line position over the files in path order:
    rows are numbered within each file split and offset by the sizes of the
    splits before it, so no line is moved or sorted.  The lines are written once
    with their splits, which another reading could cut differently.  ``multi_line`` allows quoted line breaks (it stops files
    from being split across tasks).
    """
    raw = (
        spark.read.option("header", True)
        .option("escape", '"')
        .option("multiLine", multi_line)
        .option("inferSchema", False)
        .csv(path)
    )
    raw = raw.toDF(*[normalize_header(c) for c in raw.columns])
    names = raw.columns
    lines = raw.select("*", "_metadata.file_path", "_metadata.file_block_start", F.monotonically_increasing_id())
    # headers may be alike, which a table's columns can't be
    folder = f"{ensure_checkpoint_dir(spark)}/adloom-lines/{uuid.uuid4().hex}"
    lines.toDF(*[f"c{n}" for n in range(len(names))], "file", "block", "line").write.parquet(folder)
    lines = spark.read.parquet(folder)

    before = Window.orderBy("file", "block").rowsBetween(Window.unboundedPreceding, -1)
    splits = lines.groupBy("file", "block").agg(F.min("line").alias("first"), F.count("*").alias("size"))
    starts = splits.select("file", "block", (F.coalesce(F.sum("size").over(before), F.lit(0)) - F.col("first")).alias("shift"))
    numbered = lines.join(F.broadcast(starts), ["file", "block"])
    row_id = F.col("line") + F.col("shift")
    return numbered.select(*[f"c{n}" for n in range(len(names))], row_id.alias("_row_id")).toDF(*names, "_row_id").withColumn("row_id", F.col("_row_id")).drop("_row_id")


def resolve_columns(raw: DataFrame, kind: str) -> DataFrame:
    """Map an export with any known header layout onto the raw text layout."""
    present = set(raw.columns)
    out = [F.col("row_id").cast("bigint").alias("row_id")]
    spec = ALIASES[kind]
    for name in RAW_COLUMNS[kind]:
        aliases, default = spec[name]
        hit = next((a for a in aliases if a in present), None)
        typ = RAW_SCHEMAS[kind][name].dataType
        if hit is not None:
            out.append(F.col(hit).cast(typ).alias(name))
        elif kind == "keyword_report" and name == "keyword_id":
            out.append(F.concat(F.lit("kw_"), F.col("row_id").cast("string")).alias(name))
        elif kind == "campaign_report" and name == "campaign_id" and "campaign_name" not in present:
            out.append(F.lit(None).cast(typ).alias(name))
        else:
            out.append(F.lit(default).cast(typ).alias(name))
    return raw.select(*out)


def read_csv_reports(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """The four reports from headed exports ``<kind>.csv``, with any known header layout and quoted line breaks."""
    kinds = ["campaign_report", "keyword_report", "search_term_report", "product_report"]
    return {k: resolve_columns(read_report_csv(spark, f"{folder.rstrip('/')}/{k}.csv", multi_line=True), k) for k in kinds}


def read_keyword_targeting(spark: SparkSession, path: str) -> DataFrame | None:
    """The optional targeting report, or ``None`` when it is absent."""
    try:
        return spark.read.parquet(path)
    except Exception as err:  # an absent optional report is not an error
        if "PATH_NOT_FOUND" in str(err) or "Path does not exist" in str(err):
            return None
        raise


# ---------------------------------------------------------------- findings


def _finding(entity: str, key: Column, severity: str, rule: str, message: Column, cond: Column) -> Column:
    return F.when(
        cond,
        F.struct(
            F.lit(entity).alias("entity"),
            F.col("row_id").alias("row_id"),
            key.cast("string").alias("key"),
            F.lit(severity).alias("severity"),
            F.lit(rule).alias("rule"),
            message.alias("message"),
        ),
    )


def findings_from(df: DataFrame, checks: list[Column]) -> DataFrame:
    """One finding row per check that holds on a row (checks are ``_finding``s)."""
    return df.select(F.explode(F.array_compact(F.array(*checks))).alias("f")).select("f.*")


def _with_numbers(lines: DataFrame, cells: dict[str, str]) -> DataFrame:
    """Add the number in each measure cell as ``_<name>``, so that its value and its finding share one reading."""
    return lines.withColumns({f"_{name}": X.number(name, chars) for name, chars in cells.items()})


def _money(name: str) -> Column:
    return F.coalesce(f"_{name}", F.lit(0.0)).alias(name)


def _count(name: str) -> Column:
    return F.coalesce(_money(name).try_cast("bigint"), F.lit(0).cast("bigint")).alias(name)


def _unread(cells: dict[str, str]) -> Column:
    """The cells of a line ``_with_numbers`` that do not parse: name and text of each, null for the others; null as a whole if all do."""
    junk = {name: F.col(f"_{name}").isNull() & ~X.is_missing(name) for name in cells}
    found = [F.when(is_junk, F.struct(F.lit(name).alias("name"), F.col(name).alias("text"))) for name, is_junk in junk.items()]
    # few lines have any, so the others are spared the list; it keeps its nulls and has no messages yet,
    # so that Spark can compile the whole typing step as one
    return F.when(reduce(Column.__or__, junk.values()), F.array(*found)).alias("unread")


def _as_is(df: DataFrame) -> DataFrame:
    return df


def _with_findings(loaded: DataFrame, stage: Stage, entity: str, key: str) -> tuple[DataFrame, DataFrame]:
    """Split a typed report from the findings on the cells that its lines carry in ``unread``.

    ``stage`` may write the report first, so that its cells are parsed once for both.
    """
    loaded = stage(loaded)
    cells = loaded.select("row_id", F.col(key).alias("key"), F.explode("unread").alias("cell")).where("cell is not null")
    name, text = F.col("cell.name"), F.col("cell.text")
    message = F.concat(F.lit("Unparseable "), name, F.lit(" value '"), text, F.lit("' read as 0"))
    return loaded.drop("unread"), cells.select(
        F.lit(entity).alias("entity"), "row_id", "key", F.lit("warning").alias("severity"),
        F.concat(F.lit("unparseable_"), name).alias("rule"), message.alias("message"),
    )


MONEY = "$,"
PERCENT = "%,"

# ---------------------------------------------------------------- loaders


def load_campaigns(raw: DataFrame, stage: Stage = _as_is) -> tuple[DataFrame, DataFrame]:
    """Typed campaigns and their unparseable-cell findings.

    A line needs an id or a name (each stands in for the other).  A stored
    ROAS of 0 is back-filled from spend and revenue when both are positive.
    """
    cid, cname = X.text_or_empty("campaign_id"), X.text_or_empty("campaign_name")
    usable = raw.where((cid != "") | (cname != ""))
    cells = {c: MONEY for c in ["daily_budget", "spend", "impressions", "clicks", "conversions", "revenue", "roas"]}
    typed = _with_numbers(usable, cells).select(
        "row_id",
        F.when(cid != "", cid).otherwise(cname).alias("campaign_id"),
        F.when(cname != "", cname).otherwise(cid).alias("campaign_name"),
        X.text_or_empty("status").alias("status"),
        _money("daily_budget"),
        _money("spend").alias("total_spend"),
        _count("impressions"),
        _count("clicks"),
        _count("conversions"),
        _money("revenue"),
        _money("roas").alias("_roas"),
        _unread(cells),
    )
    typed = typed.withColumn(
        "roas",
        F.when(
            (F.col("_roas") == 0) & (F.col("total_spend") > 0) & (F.col("revenue") > 0),
            F.col("revenue") / F.col("total_spend"),
        ).otherwise(F.col("_roas")),
    ).drop("_roas")
    return _with_findings(typed, stage, "campaign", "campaign_id")


def load_keywords(raw: DataFrame, stage: Stage = _as_is) -> tuple[DataFrame, DataFrame]:
    """Typed keywords; lines whose text is missing, 'nan' or 'none' are dropped."""
    text = F.col("keyword_text")
    usable = raw.where(~X.is_missing(text) & ~F.lower(text).isin("", "nan", "none"))
    cells = {c: MONEY for c in ["current_bid", "impressions", "clicks", "conversions", "spend", "revenue"]}
    typed = _with_numbers(usable, cells).select(
        "row_id",
        F.col("keyword_id"),
        F.col("keyword_text"),
        F.lower(X.text_or_empty("match_type")).alias("match_type"),
        X.text_or_empty("campaign_id").alias("campaign_id"),
        _money("current_bid"),
        _count("impressions"),
        _count("clicks"),
        _count("conversions"),
        _money("spend"),
        _money("revenue"),
        _unread(cells),
    )
    return _with_findings(typed, stage, "keyword", "keyword_id")


def distinct_deliveries(raw_terms: DataFrame) -> DataFrame:
    """Lines delivered more than once (same ``row_id``) count once: each with no copy before it.

    A filter on the row number would do the same, but for it Spark sorts all lines twice, also before they are brought together.
    """
    copies = Window.partitionBy("row_id").orderBy("row_id")
    return raw_terms.withColumn("_copy", F.lag(F.lit(True)).over(copies)).where("_copy is null").drop("_copy")


def load_search_terms(raw: DataFrame, stage: Stage = _as_is) -> tuple[DataFrame, DataFrame]:
    """Typed search terms from raw lines (replayed deliveries are dropped).

    A blank or white-space ``keyword_id`` means the term was not targeted.
    """
    return type_search_terms(distinct_deliveries(raw), stage)


def type_search_terms(lines: DataFrame, stage: Stage = _as_is) -> tuple[DataFrame, DataFrame]:
    """Typing of distinct search-term lines (shared by batch and stream)."""
    term = F.col("search_term")
    usable = lines.where(~X.is_missing(term) & ~F.lower(term).isin("", "nan", "none", "null"))
    kid = F.col("keyword_id")
    cells = {c: MONEY for c in ["impressions", "clicks", "conversions", "spend", "revenue"]}
    cells["supplier_share"] = PERCENT
    typed = _with_numbers(usable, cells).select(
        "row_id",
        F.col("search_term"),
        F.when(X.is_missing(kid) | kid.rlike(r"(?U)^\s*$"), F.lit(None).cast("string")).otherwise(kid).alias("keyword_id"),
        X.text_or_empty("campaign_id").alias("campaign_id"),
        _count("impressions"),
        _count("clicks"),
        _count("conversions"),
        _money("spend"),
        _money("revenue"),
        _money("supplier_share"),
        F.col("report_date"),
        F.col("loaded_at"),
        _unread(cells),
    )
    return _with_findings(typed, stage, "search_term", "search_term")


def load_products(raw: DataFrame, stage: Stage = _as_is) -> tuple[DataFrame, DataFrame]:
    """Typed products; every line is kept and inventory stays nullable."""
    cells = {c: MONEY for c in ["wholesale_cost", "retail_price", "impressions", "clicks", "conversions", "spend", "revenue", "inventory_level"]}
    typed = _with_numbers(raw, cells).select(
        "row_id",
        X.text_or_empty("sku").alias("sku"),
        X.text_or_empty("product_name").alias("product_name"),
        _money("wholesale_cost"),
        _money("retail_price"),
        _count("impressions"),
        _count("clicks"),
        _count("conversions"),
        _money("spend"),
        _money("revenue"),
        F.col("_inventory_level").try_cast("bigint").alias("inventory_level"),
        _unread(cells),
    )
    return _with_findings(typed, stage, "product", "sku")


def load_keyword_targeting(raw: DataFrame) -> DataFrame:
    """Typed measures of the optional targeting report; other columns pass through as text."""
    measures = {"bid": X.money, "impressions": X.count, "clicks": X.count, "spend": X.money}
    fixed = ["row_id", "campaign_id", "ad_group_name", "targeting_type", "targeting", "state"]
    cols = [F.col("row_id").cast("bigint").alias("row_id")]
    cols += [F.col(c).cast("string").alias(c) for c in fixed[1:]]
    cols += [fn(F.col(c).cast("string")).alias(c) for c, fn in measures.items()]
    cols += [F.col(c).cast("string").alias(c) for c in raw.columns if c not in fixed and c not in measures]
    return raw.select(*cols)


# ---------------------------------------------------------------- dates

# Accepted date layouts, tried in this order: (shape, Spark datetime pattern).
DATE_LAYOUTS = [
    (r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$", "yyyy-M-d"),
    (r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$", "M/d/yyyy"),
    (r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$", "d/M/yyyy"),
    (r"^[0-9]{4}/[0-9]{1,2}/[0-9]{1,2}$", "yyyy/M/d"),
]


def parse_report_date(c: Column | str) -> Column:
    """Free-form date text to a date: trimmed, first layout that gives a real
    calendar date wins; anything else is null."""
    s = F.regexp_replace(X.col_(c), r"(?U)^\s+|\s+\z", "")
    return F.coalesce(
        *[F.when(s.rlike(shape), F.try_to_date(s, pattern)) for shape, pattern in DATE_LAYOUTS]
    )


def normalize_report_dates(lines: DataFrame, col: str = "report_date") -> DataFrame:
    """``row_id``, the date text and its calendar day."""
    return lines.select("row_id", F.col(col).alias("report_date"), parse_report_date(col).alias("report_day"))
