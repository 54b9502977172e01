"""Session settings the jobs assume.

Dates and durations are computed on TIMESTAMP_NTZ columns, but a few Spark
functions (parsing, formatting) still pass through the session time zone, so
jobs run with ``spark.sql.session.timeZone=UTC``. Adaptive execution stays on:
it coalesces small shuffle partitions and splits skewed join partitions at run
time.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

# Settings every crema job expects, whatever the cluster.
JOB_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply ``JOB_SETTINGS`` to an existing session."""
    for k, v in JOB_SETTINGS.items():
        spark.conf.set(k, v)
    return spark


def local_session(cores: str | int = "*", shuffle_partitions: int = 8, app: str = "crema", **conf) -> SparkSession:
    """A local session for development and tests (no web UI)."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    )
    for k, v in {**JOB_SETTINGS, **conf}.items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return configure(spark)
