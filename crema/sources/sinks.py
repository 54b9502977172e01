"""Writers and readers for everything the jobs produce.

All writers overwrite their target, so rerunning a job on the same input leaves
the same output (no duplicates on retry or rerun).
"""

from __future__ import annotations

import hashlib
import tempfile

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from crema.operators.schemas import PROFILE_SCHEMA


def output_root(spark: SparkSession) -> str:
    """Shared folder for job outputs and lineage cuts.

    Uses the cluster's ``spark.checkpoint.dir``. Only a local-mode session
    without one gets a fresh private folder, which is then also made the
    checkpoint folder; a cluster session without it is an error, since a
    machine-local folder is not visible to other executors.
    """
    conf = spark.sparkContext.getConf()
    root = conf.get("spark.checkpoint.dir", None) or spark.conf.get(
        "spark.checkpoint.dir", None
    )
    if root:
        return root.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if spark.sparkContext.master.startswith("local"):
        root = tempfile.mkdtemp(prefix="crema-")
        spark.sparkContext.setCheckpointDir(root)
        return root
    raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")


def job_folder(spark: SparkSession, job: str, source: str, out: str | None = None, request: str = "") -> str:
    """Output folder of a job: ``out`` if given, else one per job and source folder.

    Jobs on different source folders never share an output, and neither do
    different ``request`` texts of one job.
    """
    if out:
        return out.rstrip("/")
    tag = hashlib.sha1(f"{source.rstrip('/')}{request}".encode()).hexdigest()[:10]
    return f"{output_root(spark)}/crema/{job}-{tag}"


def write_table(
    df: DataFrame,
    path: str,
    *,
    fmt: str = "parquet",
    partition_by: list[str] | None = None,
    options: dict[str, str] | None = None,
) -> None:
    """Overwrite ``path`` with ``df``."""
    writer = df.write.mode("overwrite").format(fmt)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    for k, v in (options or {}).items():
        writer = writer.option(k, v)
    writer.save(path)


def write_profiles(profiles: DataFrame, target: str, *, fmt: str = "parquet") -> None:
    """Store profiles for later selection. JSON lines are for document loaders."""
    write_table(profiles, target, fmt=fmt)


def read_profiles(spark: SparkSession, target: str, *, fmt: str = "parquet") -> DataFrame:
    """Read a stored profile table with the profile schema."""
    return spark.read.schema(PROFILE_SCHEMA).format(fmt).load(target)


def write_json_lines(df: DataFrame, path: str) -> None:
    """One JSON object per row; NULL fields are left out."""
    df.write.mode("overwrite").option("ignoreNullFields", "true").json(path)


def to_json_rows(df: DataFrame) -> DataFrame:
    """The JSON text of each row (NULL fields left out), as column ``json``."""
    return df.select(F.to_json(F.struct(*[F.col(c) for c in df.columns])).alias("json"))


def audience_line() -> Column:
    """``[member_id,phone]`` text of a member; a NULL value prints ``null``."""
    return F.format_string(
        "[%s,%s]",
        F.coalesce(F.col("member_id").cast("string"), F.lit("null")),
        F.coalesce(F.col("phone"), F.lit("null")),
    ).alias("line")


def export_audience(audience: DataFrame, path: str) -> None:
    """Write an audience as UTF-8 lines ``[member_id,phone]`` ending in CR LF.

    Rows are written in ascending member_id: the sort is range-partitioned, so
    part files follow one another in key order and no single task holds the
    whole audience.
    """
    lines = audience.select("member_id", audience_line()).orderBy("member_id").select("line")
    (
        lines.write.mode("overwrite")
        .option("lineSep", "\r\n")
        .option("encoding", "UTF-8")
        .text(path)
    )


def export_campaigns(members: DataFrame, campaigns: list[str], path: str) -> None:
    """Write ``(campaign, member_id, phone)`` rows as one text file per campaign.

    Lines are as in ``export_audience``, in ascending member_id. Each campaign
    has the folder ``path/campaign=<name>``, which holds an empty file if nobody
    was selected. All files come from one pass over ``members``.
    """
    if not campaigns:
        return
    sizes = Observation()
    counts = [F.count_if(F.col("campaign") == name).alias(f"n{i}") for i, name in enumerate(campaigns)]
    lines = members.select("campaign", "member_id", audience_line()).orderBy("campaign", "member_id")
    text = {"lineSep": "\r\n", "encoding": "UTF-8"}
    lines.observe(sizes, *counts).select("campaign", "line").write.partitionBy("campaign").options(**text).text(path)
    nobody = members.sparkSession.createDataFrame([], "line string")
    for i, name in enumerate(campaigns):
        if not sizes.get[f"n{i}"]:
            nobody.write.text(f"{path}/campaign={name}")


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read back an exported text file, one row per CR LF line."""
    return spark.read.option("lineSep", "\r\n").text(path)
