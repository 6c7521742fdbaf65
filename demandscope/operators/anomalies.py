"""Anomaly rules per run: high WAPE, strong bias, a bad worst scene, log errors and warnings.

Each rule is a filtered projection of a per-run aggregate; the rule rows are
unioned, so the result has at most five rows per run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from demandscope.functions.parsing import is_nan_safe

HIGH_WAPE = 0.3
STRONG_BIAS = 0.1
BAD_SCENE_WAPE = 0.3

ANOMALY_SCHEMA = ["run_id", "type", "direction", "value", "detail"]


def _rows(df: DataFrame, type_: str, value, direction=None, detail=None) -> DataFrame:
    return df.select(
        "run_id",
        F.lit(type_).alias("type"),
        (direction if direction is not None else F.lit(None).cast("string")).alias("direction"),
        value.cast("double").alias("value"),
        (detail if detail is not None else F.lit(None).cast("string")).alias("detail"),
    )


def worst_scenes(scene_totals: DataFrame) -> DataFrame:
    """Per run the scene with the largest WAPE, NULL / 0.0 / NaN WAPE counting as -1 (ties: label)."""
    key = F.when(F.col("wape").isNull() | (F.col("wape") == 0) | is_nan_safe(F.col("wape")), F.lit(-1.0)).otherwise(
        F.col("wape")
    )
    w = Window.partitionBy("run_id").orderBy(key.desc(), F.col("scene").asc())
    return scene_totals.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).withColumn("_key", key)


def anomaly_rows(metrics: DataFrame, scene_totals: DataFrame, log_counts: DataFrame) -> DataFrame:
    """Rule rows from per-run metrics (wape, bias), scene totals and log line counts."""
    high = _rows(metrics.where(F.col("wape") >= HIGH_WAPE), "high_wape", F.col("wape"))
    bias = _rows(
        metrics.where(F.abs(F.col("bias")) >= STRONG_BIAS),
        "bias",
        F.col("bias"),
        direction=F.when(F.col("bias") > 0, "overestimate").otherwise("underestimate"),
    )
    worst = worst_scenes(scene_totals)
    scene = _rows(worst.where(F.col("_key") >= BAD_SCENE_WAPE), "worst_scene", F.col("wape"), detail=F.col("scene"))
    errors = _rows(log_counts.where(F.col("error_lines") > 0), "log_errors", F.col("error_lines"))
    warnings = _rows(log_counts.where(F.col("warning_lines") > 0), "log_warnings", F.col("warning_lines"))
    return high.unionByName(bias).unionByName(scene).unionByName(errors).unionByName(warnings)
