"""Ingestion jobs: raw forecast and actual tables into clean, typed, partitioned tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandscope.functions import sqltext
from demandscope.functions.parsing import parse_day, strict_number, strip_ws
from demandscope.operators import actuals as act
from demandscope.session import job_output
from demandscope.sources.sinks import merge_by_key, write_partitioned
from demandscope.sources.tables import Tables

CLEAN_FORECAST_COLUMNS = ["run_id", "split", "sku", "store", "day", "prediction", "written_at"]


def clean_forecasts(forecasts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(clean rows, quarantined rows with reason) from raw forecast rows; exact repeats kept once."""
    # Dealt first: else each task would hold all different rows of its part of the input to look for repeats.
    rows = forecasts.repartition(*forecasts.columns).distinct()
    typed = rows.withColumns(
        {"_pred": strict_number(F.col("prediction"), allow_infinity=False), "_day": parse_day(F.col("ds"))}
    )
    ok = F.col("_pred").isNotNull() & F.col("_day").isNotNull()
    clean = typed.where(ok).select(
        "run_id",
        F.lower(strip_ws("split")).alias("split"),
        strip_ws("sku").alias("sku"),
        strip_ws("store").alias("store"),
        F.col("_day").alias("day"),
        F.col("_pred").alias("prediction"),
        "written_at",
    )
    reason = (
        F.when(F.col("_pred").isNull() & F.col("_day").isNull(), "unparseable prediction and ds")
        .when(F.col("_pred").isNull(), "unparseable prediction")
        .otherwise("unparseable ds")
    )
    quarantine = typed.where(~ok).select(*forecasts.columns, reason.alias("reason"))
    return clean, quarantine


def ingest_forecasts(spark: SparkSession, tables_dir: str, output_path: str | None = None) -> DataFrame:
    """Write the clean forecast table partitioned by run and split, and a quarantine of rejected rows.

    Both tables are replaced as a whole, so rerunning after a stop gives
    the same tables.
    """
    clean, quarantine = clean_forecasts(Tables(spark, tables_dir).forecasts)
    out = output_path or job_output(spark, "ingest_forecasts", tables_dir)
    write_partitioned(clean, f"{out}/clean", ["run_id", "split"])
    write_partitioned(quarantine, f"{out}/quarantine", ["run_id"])
    return spark.read.schema(clean.schema).parquet(f"{out}/clean").select(*CLEAN_FORECAST_COLUMNS)


def merge_actuals(typed_rows: DataFrame, path: str) -> DataFrame:
    """Merge typed actual rows into the current table at `path`: per key the latest load wins.

    All versions of a key compete on (loaded_at, actual non-NULL, actual),
    so merging the same batch twice, or batches in any order, gives the
    same table.
    """
    latest = act.latest_per_key(typed_rows)
    order = [
        F.col("loaded_at").desc_nulls_last(),
        F.col("actual").isNotNull().desc(),
        F.col("actual").desc_nulls_last(),
        F.col("is_holiday").desc(),
        F.col("is_peak_day").desc(),
        F.col("is_long_tail").desc(),
        F.col("history_days").desc_nulls_last(),
    ]
    return merge_by_key(latest.select(*act.COLUMNS), path, act.KEY, order_by=order)


def ingest_actuals(spark: SparkSession, tables_dir: str, output_path: str | None = None) -> DataFrame:
    """Upsert loaded actuals into the current actuals table; rows with an unparseable day are quarantined."""
    raw = Tables(spark, tables_dir).actuals
    out = output_path or job_output(spark, "ingest_actuals", tables_dir)
    act.quarantined(raw).write.mode("overwrite").parquet(f"{out}/quarantine")
    typed = act.typed_actuals(raw).where(F.col("day").isNotNull())
    return merge_actuals(typed, f"{out}/current")


# ---------------------------------------------------------------- reference SQL (DuckDB)

INGEST_ACTUALS_SQL = f"SELECT * FROM {sqltext.base_actuals()} b"

INGEST_FORECASTS_SQL = f"""
SELECT run_id, lower({sqltext.strip('split')}) AS split, {sqltext.strip('sku')} AS sku, {sqltext.strip('store')} AS store,
  day, prediction, written_at
FROM (SELECT run_id, split, sku, store, written_at, {sqltext.strict_num('prediction', infinity=False)} AS prediction,
  {sqltext.parse_day('ds')} AS day FROM (SELECT DISTINCT * FROM forecasts) d) x
WHERE prediction IS NOT NULL AND day IS NOT NULL
"""
