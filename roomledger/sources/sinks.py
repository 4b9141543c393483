"""Sinks: published reports, kept tables and the shared work folder.

Tables that must outlive a job, and intermediate results whose lineage is cut,
go under the cluster's shared checkpoint folder (``spark.checkpoint.dir``),
never a machine-local temporary folder.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

VERSIONS = "version long, path string"


def shared_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``; fails when unset.

    Reads the setting from the session (conf or the context's checkpoint
    folder). Callers that run outside a cluster, such as tests, set it first.
    """
    configured = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder all executors share"
        )
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(configured)
    return configured.rstrip("/")


def new_run_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique folder under the shared folder for one run of a job."""
    return f"{shared_dir(spark)}/roomledger/{purpose}/{uuid.uuid4().hex}"


def publish_report(df: DataFrame, name: str) -> DataFrame:
    """Create or replace the named report and return it as read back by name."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(name)


def drop_report(spark: SparkSession, name: str) -> bool:
    """Drop a published report; False when none existed."""
    return spark.catalog.dropTempView(name)


def write_table(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
) -> None:
    """Write a kept table as Parquet at a new path.

    Writing to a new path (mode ``errorifexists``) means a failed run never
    damages an earlier output: readers keep using the earlier path until the
    caller switches to the new one.

    Rows of one partition of the table are gathered before writing, so its
    files number by its size, not by the tasks that meet it; adaptive execution
    splits a partition that is too large for one task.
    """
    if partition_by:
        df = df.hint("rebalance", *map(F.col, partition_by))
    writer = df.write.mode("errorifexists").format("parquet")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)


def keep_table(df: DataFrame, name: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write a kept table to a fresh shared folder and return it as read back.

    Later jobs of the session find the newest version as view ``name``; a run
    that fails leaves the version before it in place.
    """
    path = new_run_dir(df.sparkSession, name)
    write_table(df, path, partition_by)
    return publish_report(df.sparkSession.read.schema(df.schema).parquet(path).select(df.columns), name)


def write_version(df: DataFrame, folder: str) -> None:
    """Write a kept table whole as its next version under ``folder``.

    A version counts once its row in the list of versions is written, so a
    run that stops half-way leaves the version before it in place.
    """
    spark = df.sparkSession
    newest = _newest_version(spark, folder)
    path = f"{folder}/tables/{uuid.uuid4().hex}"
    write_table(df, path)
    row = spark.createDataFrame([(newest[0] + 1 if newest else 0, path)], VERSIONS)
    row.coalesce(1).write.mode("append").parquet(f"{folder}/versions")


def read_version(spark: SparkSession, folder: str) -> DataFrame | None:
    """The newest version of the kept table under ``folder``; None before the first."""
    newest = _newest_version(spark, folder)
    return spark.read.parquet(newest[1]) if newest else None


def _newest_version(spark: SparkSession, folder: str) -> tuple[int, str] | None:
    try:
        versions = spark.read.schema(VERSIONS).parquet(f"{folder}/versions")
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            return None
        raise
    newest = versions.orderBy(F.desc("version"), "path").first()
    return tuple(newest) if newest else None


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise a frame in the shared checkpoint folder and cut its lineage.

    Used by iterative jobs so plans do not grow with each round and a lost
    executor does not force recomputation from the raw feeds.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)
