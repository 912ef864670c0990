"""One report set, loaded and validated once, shared by the analyses of a run.

``Reports`` wires the readers, loaders and validators together lazily: asking
for ``reports.campaigns`` reads the raw campaign report with its fixed schema,
types it and applies the campaign repairs; nothing runs until an action.

With ``stage="none"`` each table is a plain plan over the report as it is now, so
a job reads only the columns it needs.  With ``stage="write"`` typed tables are
written as Parquet under the session's checkpoint folder when first used, so that a
run with several analyses parses each report once.
"""

from __future__ import annotations

import uuid
from functools import cached_property, partial, reduce

from pyspark.sql import DataFrame, SparkSession

from ..operators import quality
from ..session import ensure_checkpoint_dir, tune_session
from ..settings import DEFAULT, Settings
from ..sources import reports as src


class Reports:
    def __init__(
        self,
        spark: SparkSession,
        report_dir: str | None,
        settings: Settings = DEFAULT,
        raw: dict | None = None,
        stage_dir: str | None = None,
        stage: str = "none",
        repaired: dict | None = None,
    ):
        self.spark = tune_session(spark)
        self.report_dir = report_dir
        self.settings = settings
        self._raw = dict(raw or {})
        self.stage = stage
        self._stage_dir = stage_dir
        # already repaired tables (campaigns, keywords, search_terms, products), e.g. read back from a run's output
        self._repaired = dict(repaired or {})

    @property
    def stage_dir(self) -> str:
        if self._stage_dir is None:
            base = ensure_checkpoint_dir(self.spark).rstrip("/")
            self._stage_dir = f"{base}/adloom-stage/{uuid.uuid4().hex}"
        return self._stage_dir

    def staged(self, name: str, df: DataFrame) -> DataFrame:
        """Materialize ``df`` once for all later readers (see the module notes)."""
        if self.stage == "write":
            path = f"{self.stage_dir}/{name}"
            df.write.parquet(path)
            return self.spark.read.parquet(path)
        return df

    # ---- raw tables
    def raw(self, kind: str) -> DataFrame:
        if kind not in self._raw:
            self._raw[kind] = src.read_report(self.spark, src.report_path(self.report_dir, kind), kind)
        return self._raw[kind]

    # ---- typed tables and their parse findings
    @cached_property
    def _campaigns_loaded(self):
        return src.load_campaigns(self.raw("campaign_report"), partial(self.staged, "campaigns_typed"))

    @cached_property
    def _keywords_loaded(self):
        return src.load_keywords(self.raw("keyword_report"), partial(self.staged, "keywords_typed"))

    @cached_property
    def _terms_loaded(self):
        return src.load_search_terms(self.raw("search_term_report"), partial(self.staged, "search_terms_typed"))

    @cached_property
    def _products_loaded(self):
        return src.load_products(self.raw("product_report"), partial(self.staged, "products_typed"))

    @cached_property
    def loaded_campaigns(self) -> DataFrame:
        return self._campaigns_loaded[0]

    @cached_property
    def keywords(self) -> DataFrame:
        if "keywords" in self._repaired:
            return self._repaired["keywords"]
        return self._keywords_loaded[0]

    @cached_property
    def loaded_search_terms(self) -> DataFrame:
        return self._terms_loaded[0]

    @cached_property
    def loaded_products(self) -> DataFrame:
        return self._products_loaded[0]

    @property
    def load_findings(self) -> list[DataFrame]:
        return [self._campaigns_loaded[1], self._keywords_loaded[1], self._terms_loaded[1], self._products_loaded[1]]

    # ---- repaired tables and validation findings
    @cached_property
    def _campaigns_checked(self):
        return quality.validate_campaigns(self.loaded_campaigns)

    @cached_property
    def _terms_checked(self):
        return quality.validate_search_terms(self.loaded_search_terms)

    @cached_property
    def _products_checked(self):
        return quality.validate_products(self.loaded_products)

    @property
    def campaigns(self) -> DataFrame:
        if "campaigns" in self._repaired:
            return self._repaired["campaigns"]
        return self._campaigns_checked[0]

    @property
    def search_terms(self) -> DataFrame:
        if "search_terms" in self._repaired:
            return self._repaired["search_terms"]
        return self._terms_checked[0]

    @property
    def products(self) -> DataFrame:
        if "products" in self._repaired:
            return self._repaired["products"]
        return self._products_checked[0]

    @property
    def campaign_findings(self) -> DataFrame:
        return self._campaigns_checked[1]

    @property
    def keyword_findings(self) -> DataFrame:
        return quality.validate_keywords(self.keywords)

    @property
    def search_term_findings(self) -> DataFrame:
        return self._terms_checked[1]

    @property
    def product_findings(self) -> DataFrame:
        return self._products_checked[1]

    @property
    def cross_reference_findings(self) -> DataFrame:
        return quality.validate_cross_references(self.campaigns, self.keywords, self.search_terms)

    @property
    def validation_findings(self) -> list[DataFrame]:
        return [
            self.campaign_findings, self.keyword_findings, self.search_term_findings,
            self.product_findings, self.cross_reference_findings,
        ]

    def findings(self, *tables: str) -> DataFrame:
        """What was found while loading and validating ``campaigns``, ``keywords``, ``search_terms`` or ``products``."""
        parts = {
            "campaigns": lambda: [self._campaigns_loaded[1], self.campaign_findings],
            "keywords": lambda: [self._keywords_loaded[1], self.keyword_findings],
            "search_terms": lambda: [self._terms_loaded[1], self.search_term_findings],
            "products": lambda: [self._products_loaded[1], self.product_findings],
        }
        return reduce(DataFrame.unionByName, [found for table in tables for found in parts[table]()])

    def all_findings(self) -> DataFrame:
        return self.findings("campaigns", "keywords", "search_terms", "products").unionByName(self.cross_reference_findings)
