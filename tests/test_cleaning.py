"""Cell cleaning, repairs and findings on dirty report lines built here."""

import datetime

from adloom.sources import reports as src
from adloom.sources.reports import parse_report_date
from rows import raw_table, reports


def test_money_counts_and_junk(spark):
    # made-up export cells: thousands separators, currency signs and spreadsheet junk
    raw = raw_table(spark, "product_report", [
        {"sku": "A", "spend": "$1,234.50", "clicks": "1,234", "inventory_level": "1,250"},
        {"sku": "B", "spend": "abc", "clicks": "(5)", "inventory_level": "N/A"},
        {"sku": "C", "spend": "1d", "clicks": "12.9", "inventory_level": "0"},
        {"sku": "D", "spend": None, "clicks": "", "inventory_level": None},
    ])
    typed, findings = src.load_products(raw)
    got = {r.sku: (r.spend, r.clicks, r.inventory_level) for r in typed.collect()}
    assert got == {"A": (1234.5, 1234, 1250), "B": (0.0, 0, None), "C": (0.0, 12, 0), "D": (0.0, 0, None)}
    rules = sorted((r.key, r.rule) for r in findings.collect())
    assert rules == [("B", "unparseable_clicks"), ("B", "unparseable_spend"), ("C", "unparseable_spend")]


def test_line_breaks_in_cells(spark):
    raw = raw_table(spark, "product_report", [{"sku": "A", "spend": "12\n"}])
    assert src.load_products(raw)[0].first().spend == 0
    days = spark.createDataFrame([("\t2026-10-05\n",), ("\u00a010/5/2026 ",)], "d string").select(parse_report_date("d").alias("d"))
    assert {r.d for r in days.collect()} == {datetime.date(2026, 10, 5)}


def test_campaign_fallbacks_and_roas_backfill(spark):
    raw = raw_table(spark, "campaign_report", [
        {"campaign_id": None, "campaign_name": "Sofas", "roas": "0", "spend": "10", "revenue": "40"},
        {"campaign_id": "X1", "campaign_name": "", "roas": "2.5", "spend": "10", "revenue": "40"},
        {"campaign_id": "", "campaign_name": "N/A"},
    ])
    typed, _ = src.load_campaigns(raw)
    got = sorted((r.campaign_id, r.campaign_name, r.roas) for r in typed.collect())
    assert got == [("Sofas", "Sofas", 4.0), ("X1", "X1", 2.5)]


def test_campaign_repairs(spark):
    r = reports(spark, campaign_report=[
        {"campaign_id": "A", "impressions": "10", "clicks": "20", "conversions": "15"},
        {"campaign_id": "B"},
        {"campaign_id": "A"},
    ])
    got = sorted((x.row_id, x.campaign_id, x.clicks, x.conversions) for x in r.campaigns.collect())
    assert got == [(0, "A", 10, 10), (1, "B", 0, 0), (2, "A_2", 0, 0)]
    rules = sorted((x.row_id, x.rule) for x in r.campaign_findings.collect())
    assert rules == [(0, "clicks_exceed_impressions"), (0, "conversions_exceed_clicks"), (2, "duplicate_id")]


def test_search_term_repairs_and_replays(spark):
    raw = raw_table(spark, "search_term_report", [
        {"row_id": 1, "search_term": "rug", "supplier_share": "130%", "clicks": "4", "impressions": "0", "keyword_id": " "},
        {"row_id": 1, "search_term": "rug", "supplier_share": "130%", "clicks": "4", "impressions": "0", "keyword_id": " "},
        {"row_id": 2, "search_term": "None"},
    ])
    typed, _ = src.load_search_terms(raw)
    from adloom.operators.quality import validate_search_terms

    repaired, findings = validate_search_terms(typed)
    rows = repaired.collect()
    assert [(x.row_id, x.impressions, x.supplier_share, x.keyword_id) for x in rows] == [(1, 40, 100.0, None)]
    assert sorted(x.rule for x in findings.collect()) == ["clicks_without_impressions", "share_over_100"]


def test_report_dates(spark):
    df = spark.createDataFrame([("01/02/2024",), ("13/02/2024",), ("2024-1-5",), ("soon",), (" 2026-10-5 ",), ("31/02/2026",)], "d string")
    got = [x.day for x in df.select(parse_report_date("d").alias("day")).collect()]
    assert got == [datetime.date(2024, 1, 2), datetime.date(2024, 2, 13), datetime.date(2024, 1, 5), None,
                   datetime.date(2026, 10, 5), None]


def test_csv_export_layout(spark, tmp_path):
    path = tmp_path / "campaigns.csv"
    # made-up export using alternative header names and a quoted comma
    path.write_text('Campaign,Daily-Budget,Cost,Sales\n"24"" lamp, red",50,10,40\nSofas,,5,0\n')
    raw = src.read_report_csv(spark, str(path))
    resolved = src.resolve_columns(raw, "campaign_report")
    typed, _ = src.load_campaigns(resolved)
    got = sorted((r.row_id, r.campaign_id, r.daily_budget, r.total_spend, r.revenue) for r in typed.collect())
    assert got == [(0, '24" lamp, red', 50.0, 10.0, 40.0), (1, "Sofas", 0.0, 5.0, 0.0)]


def test_export_lines_are_numbered_where_they_lie(spark, tmp_path):
    """Numbers run on over the files in order of their names, and no line is moved for that."""
    for name, size in (("b", 3), ("a", 40), ("c", 1)):
        (tmp_path / f"{name}.csv").write_text("Name,name\n" + "".join(f"{name}{n},x\n" for n in range(size)))
    numbered = src.read_report_csv(spark, str(tmp_path))
    first = numbered.toDF("text", "other", "row_id")
    assert [r.text for r in first.orderBy("row_id").collect()] == [f"{name}{n}" for name, size in (("a", 40), ("b", 3), ("c", 1)) for n in range(size)]
    assert sorted(r.row_id for r in first.collect()) == list(range(44))
    assert numbered.inputFiles()
