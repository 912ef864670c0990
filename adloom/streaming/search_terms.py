"""Search-term lines as an arriving stream.

Report lines arrive in ``loaded_at`` order, some of them delivered twice, and
the job may be stopped and restarted at any point.  Every job here:

* reads Parquet files as they land in a folder, with the fixed raw schema;
* drops repeated deliveries by ``row_id``, which Spark's state store remembers
  without a limit, so files may come in any order and as late as they like;
* writes each micro-batch to its own ``batch=<id>`` folder in overwrite mode,
  so a batch replayed after a restart replaces its earlier attempt and the
  checkpoint makes the whole pipeline exactly-once.

Aggregating jobs run Spark's streaming aggregation in update mode; each batch
writes the groups it changed.  Every few batches their latest values are merged
into one table, so ``latest`` reads this table and the few batches since, however
long the stream has run.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..functions import exprs as X
from ..operators.quality import validate_search_terms
from ..sources.reports import RAW_SCHEMAS, parse_report_date, type_search_terms


def read_line_stream(
    spark: SparkSession, source: str, max_files: int | None = None
) -> DataFrame:
    """Raw search-term lines from Parquet files arriving under ``source``."""
    reader = spark.readStream.schema(RAW_SCHEMAS["search_term_report"])
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(source)


def distinct_lines(lines: DataFrame) -> DataFrame:
    """Each ``row_id`` once, however late it is delivered again."""
    return lines.dropDuplicates(["row_id"])


def typed_lines(lines: DataFrame) -> DataFrame:
    """Distinct, typed search-term lines (the batch loader's typing)."""
    return type_search_terms(distinct_lines(lines))[0]


def repaired_lines(lines: DataFrame) -> DataFrame:
    """Typed lines with the row-level search-term repairs applied."""
    return validate_search_terms(typed_lines(lines))[0]


def _batch_writer(out_dir: str):
    base = out_dir.rstrip("/")

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{base}/batch={batch_id}")

    return write


def start_ingest(
    spark: SparkSession, source: str, table_dir: str, checkpoint: str,
    max_files: int | None = None, available_now: bool = True,
) -> StreamingQuery:
    """Append typed lines to ``table_dir`` exactly once."""
    typed = typed_lines(read_line_stream(spark, source, max_files))
    writer = typed.writeStream.foreachBatch(_batch_writer(table_dir)).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def read_batches(spark: SparkSession, table_dir: str, schema: str | None = None) -> DataFrame:
    reader = spark.read
    if schema:
        reader = reader.schema(schema)
    return reader.option("basePath", table_dir).parquet(f"{table_dir.rstrip('/')}/batch=*")


#: Batches after which their changes are merged.
MERGE_EVERY = 20


def _finished(spark: SparkSession, table_dir: str, kind: str) -> list[int]:
    """The numbers of the completely written ``<kind>=<number>`` folders."""
    pattern = spark._jvm.org.apache.hadoop.fs.Path(f"{table_dir.rstrip('/')}/{kind}=*/_SUCCESS")
    found = pattern.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()).globStatus(pattern)
    return sorted(int(f.getPath().getParent().getName().split("=")[1]) for f in found)


def _merging_writer(changes_dir: str, keys: list[str]):
    base, write_batch = changes_dir.rstrip("/"), _batch_writer(changes_dir)

    def write(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, batch_id)
        if (batch_id + 1) % MERGE_EVERY == 0:
            latest(batch.sparkSession, base, keys, batch_id).write.mode("overwrite").parquet(f"{base}/merged={batch_id}")

    return write


TOTAL_COLUMNS = ["lines", "impressions", "clicks", "conversions", "spend", "revenue"]


def totals_aggs() -> dict[str, Column]:
    """Line count and measure sums (money summed exactly as decimals)."""
    return {
    "lines": F.count("*"),
    "impressions": F.sum("impressions"),
    "clicks": F.sum("clicks"),
    "conversions": F.sum("conversions"),
    "spend": F.sum(F.round("spend", 6).cast("decimal(38,6)")),
    "revenue": F.sum(F.round("revenue", 6).cast("decimal(38,6)")),
    }


def start_totals(
    spark: SparkSession, source: str, changes_dir: str, checkpoint: str, keys: list[str],
    aggs: dict[str, Column] | None = None, where: Column | None = None,
    max_files: int | None = None, available_now: bool = True,
) -> StreamingQuery:
    """Running aggregates per key over repaired distinct lines; each batch
    writes the groups it changed."""
    lines = repaired_lines(read_line_stream(spark, source, max_files))
    lines = lines.withColumn("report_day", parse_report_date("report_date"))
    if where is not None:
        lines = lines.where(where)
    aggs = aggs or totals_aggs()
    agg = lines.groupBy(*keys).agg(*[c.alias(n) for n, c in aggs.items()])
    writer = (
        agg.writeStream.outputMode("update").foreachBatch(_merging_writer(changes_dir, keys)).option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def latest(spark: SparkSession, changes_dir: str, keys: list[str], until: int | None = None) -> DataFrame:
    """Current value of every group, or that after batch ``until``: its row from the newest batch or merged table."""
    base = changes_dir.rstrip("/")
    merged = max((n for n in _finished(spark, base, "merged") if until is None or n < until), default=-1)
    batches = [n for n in _finished(spark, base, "batch") if n > merged and (until is None or n <= until)]
    tables = [spark.read.parquet(f"{base}/batch={n}").withColumn("batch", F.lit(n)) for n in batches]
    if merged >= 0:
        tables.append(spark.read.parquet(f"{base}/merged={merged}").withColumn("batch", F.lit(merged)))
    changes = reduce(DataFrame.unionByName, tables)
    values = [c for c in changes.columns if c not in keys and c != "batch"]
    newest = changes.groupBy(*keys).agg(F.max_by(F.struct(*values), "batch").alias("_v"))
    return newest.select(*keys, *[F.col(f"_v.{c}").alias(c) for c in values])


def finish_totals(totals: DataFrame) -> DataFrame:
    """Cast running totals to their report types and add ROAS."""
    return totals.select(
        *[c for c in totals.columns if c not in TOTAL_COLUMNS],
        F.col("lines").cast("bigint"), F.col("impressions").cast("bigint"), F.col("clicks").cast("bigint"),
        F.col("conversions").cast("bigint"), F.col("spend").cast("double"), F.col("revenue").cast("double"),
    ).withColumn("roas", X.ratio("revenue", "spend"))


def zero_conversion_aggs() -> dict[str, Column]:
    return {
        "wasted_spend": F.sum(F.round("spend", 6).cast("decimal(38,6)")),
        "wasted_clicks": F.sum("clicks"),
        "affected_campaigns": F.collect_set("campaign_id"),
    }


def zero_conversion_filter() -> Column:
    return (F.col("conversions") == 0) & (F.col("clicks") >= 50) & (F.col("spend") >= 10)


def finish_zero_conversion(totals: DataFrame) -> DataFrame:
    """Turn per-term running totals into exact negative-keyword rows."""
    t = totals.withColumns({
        "wasted_spend": F.col("wasted_spend").cast("double"),
        "wasted_clicks": F.col("wasted_clicks").cast("bigint"),
    })
    return t.select(
        F.col("search_term").alias("negative_keyword"),
        F.lit("exact").alias("match_type"),
        F.lit("account").alias("application_level"),
        F.array_sort("affected_campaigns").alias("affected_campaigns"),
        "wasted_spend", "wasted_clicks",
        F.array(F.col("search_term")).alias("search_terms_blocked"),
        F.concat(F.lit("No conversions from "), F.col("wasted_clicks").cast("string"), F.lit(" clicks, $"),
                 X.fmt("wasted_spend", 2), F.lit(" spent")).alias("rationale"),
        F.lit(0.95).alias("confidence_score"),
    )
