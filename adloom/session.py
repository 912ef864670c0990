"""Spark session settings suited to the report analyses."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every run wants: adaptive execution (coalescing and skew splitting),
# UTC timestamps, and no web UI.
BASE_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

# Session settings applied to any session a job is handed: report arrival
# times are UTC, and Java's own case mapping is used for lower/upper (the ICU
# mappings cost many seconds to load on first use and give the same results
# here).
RUNTIME_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.icu.caseMappings.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # streams remember the lines they have seen; RocksDB keeps that on disk
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def tune_session(spark: SparkSession) -> SparkSession:
    for k, v in RUNTIME_CONF.items():
        try:
            spark.conf.set(k, v)
        except Exception:
            pass
    return spark


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app: str = "adloom", **conf) -> SparkSession:
    builder = SparkSession.builder.master(master).appName(app)
    settings = dict(BASE_CONF)
    settings.update(RUNTIME_CONF)
    settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update({k.replace("__", "."): str(v) for k, v in conf.items()})
    for k, v in settings.items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(spark)
    return spark


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder, set up on first use.

    It lies in the shared folder that ``spark.checkpoint.dir`` names.  Only a
    session on one machine may go without that setting; it gets a new scratch
    folder.
    """
    context = spark.sparkContext
    if not context.getCheckpointDir():
        shared = spark.conf.get("spark.checkpoint.dir", None)
        if not shared and not context.master.split("[")[0] == "local":
            raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
        context.setCheckpointDir(shared or tempfile.mkdtemp(prefix="adloom-"))
    return context.getCheckpointDir()


def saved(df: DataFrame) -> DataFrame:
    """Write ``df`` as Parquet to the shared checkpoint folder and go on from there.

    Later steps read only the columns they need, and Spark knows how small the table is: a small
    one is sent to the rows it is joined with, so that these stay in place.
    """
    folder = f"{ensure_checkpoint_dir(df.sparkSession).rstrip('/')}/adloom-saved/{uuid.uuid4().hex}"
    df.write.parquet(folder)
    return df.sparkSession.read.parquet(folder)
