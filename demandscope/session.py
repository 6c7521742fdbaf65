"""Spark session defaults and the shared work folder for written tables."""

from __future__ import annotations

import os
import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings this library relies on: UTC wall-clock timestamps, adaptive query
# execution (coalesces small shuffles, splits skewed join partitions at run
# time) and Arrow for the few grouped pandas steps.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app_name: str = "demandscope", conf: dict | None = None) -> SparkSession:
    """Create or reuse a session with the library's defaults (explicit `conf` wins)."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for k, v in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written tables.

    Read from `spark.checkpoint.dir` (what a cluster sets to a shared file
    system).  A local session without one gets a fresh temporary folder; on a
    cluster that is an error, since each machine would see a folder of its own.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise ValueError("set spark.checkpoint.dir to a folder that all machines share")
    root = tempfile.mkdtemp(prefix="demandscope-")
    spark.conf.set("spark.checkpoint.dir", root)
    sc.setCheckpointDir(root)
    return root


def computed_once(df: DataFrame) -> DataFrame:
    """`df` as a checkpoint in the shared folder, so that several results built on it do not compute it again."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


def stored_once(df: DataFrame) -> DataFrame:
    """`df` as a parquet table in the shared folder: `computed_once` for large tables.

    Columns are compressed, and each later read takes only those that it needs.
    """
    path = work_path(df.sparkSession, "stored", uuid.uuid4().hex)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def work_path(spark: SparkSession, *parts: str) -> str:
    """A path under the shared work folder, e.g. `work_path(spark, "tables", "actuals_current")`."""
    return os.path.join(checkpoint_root(spark), "demandscope", *parts)


def ship_by_value(module) -> None:
    """Serialise the Python functions of `module` by value when Spark sends them to workers.

    Grouped pandas steps run in Python worker processes; shipping their code
    with the task means workers need no installed copy of this library.
    """
    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(module)


def job_output(spark: SparkSession, job: str, tables_dir: str) -> str:
    """The default output folder of a job run over the tables in `tables_dir`.

    One folder per (job, input folder): rerunning a job on the same tables
    replaces or merges into its own earlier output, and runs over different
    tables never share a keyed table.
    """
    import hashlib

    tag = hashlib.sha1(tables_dir.rstrip("/").encode("utf-8")).hexdigest()[:12]
    return work_path(spark, job, tag)
