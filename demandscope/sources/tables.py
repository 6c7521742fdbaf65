"""Readers for the project's parquet tables.

Each table lives in one parquet file or folder named after it
(`<tables_dir>/<name>.parquet`).  Reading goes through `spark.read.parquet`
so projections and filters of the callers reach the scan (column pruning and
predicate pushdown happen in Catalyst, not here).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TABLES = (
    "forecasts",
    "actuals",
    "runs",
    "attempts",
    "lineage_log",
    "action_lines",
    "chat_messages",
    "review_requests",
    "reviewers",
    "run_logs",
    "repo_files",
    "phase_events",
)


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


class Tables:
    """Lazy access to the tables of one folder: `Tables(spark, d).forecasts`."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.tables_dir = tables_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.tables_dir, name)
