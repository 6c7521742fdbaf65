"""Post-hoc prediction adjustments: per-store calibration and top-down reconciliation."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demandscope.functions.parsing import strict_number

CALIBRATION_MIN_ROWS = 30
CALIBRATION_MIN_FACTOR = 0.5
CALIBRATION_MAX_FACTOR = 2.0


def calibration_factors(
    pairs: DataFrame,
    fit_split: str = "valid",
    min_rows: int = CALIBRATION_MIN_ROWS,
    lo: float = CALIBRATION_MIN_FACTOR,
    hi: float = CALIBRATION_MAX_FACTOR,
) -> DataFrame:
    """Per run and store: sum(actual) / sum(prediction) on the fitting split, with guards.

    The factor is 1 when the store has fewer than `min_rows` fitting pairs or
    its predictions sum to 0, and is clipped to `[lo, hi]` otherwise.
    """
    fit = pairs.where(F.col("split") == fit_split).groupBy("run_id", "store").agg(
        F.count(F.lit(1)).alias("n_valid"), F.sum("actual").alias("_a"), F.sum("prediction").alias("_p")
    )
    raw = F.col("_a") / F.col("_p")
    factor = (
        F.when((F.col("n_valid") < min_rows) | (F.col("_p") == 0), F.lit(1.0))
        .otherwise(F.least(F.lit(hi), F.greatest(F.lit(lo), raw)))
    )
    return fit.select("run_id", "store", "n_valid", factor.alias("factor"))


def apply_calibration(pairs: DataFrame, factors: DataFrame, apply_split: str = "test") -> DataFrame:
    test = pairs.where(F.col("split") == apply_split)
    x = test.join(factors.select("run_id", "store", "factor"), ["run_id", "store"], "left")
    f = F.coalesce(F.col("factor"), F.lit(1.0))
    return x.select(
        "run_id", "sku", "store", "ds", "actual", "prediction", f.alias("factor"), (F.col("prediction") * f).alias("calibrated")
    )


def reconcile_topdown(forecasts: DataFrame, runs: DataFrame) -> DataFrame:
    """Scale each candidate run's predictions so store-day totals match its baseline run's."""
    # Dealt once: dropping repeats, totals and the join with these all find their rows in one partition.
    rows = forecasts.repartition("run_id", "store", "ds").distinct().withColumn("prediction", strict_number(F.col("prediction"))).where(
        F.col("prediction").isNotNull()
    )
    totals = rows.groupBy("run_id", "store", "ds").agg(F.sum("prediction").alias("run_total"))
    pairs = runs.where(F.col("baseline_run_id").isNotNull()).select("run_id", "baseline_run_id")
    base = totals.withColumnsRenamed({"run_id": "baseline_run_id", "run_total": "base_total"})
    both = totals.join(pairs, "run_id").join(base, ["baseline_run_id", "store", "ds"], "left").drop("baseline_run_id")
    cand = rows.join(pairs.select("run_id"), "run_id", "left_semi").join(both, ["run_id", "store", "ds"], "left")
    scaled = F.col("run_total").isNotNull() & F.col("base_total").isNotNull() & (F.col("run_total") > 0)
    return cand.select(
        "run_id",
        "sku",
        "store",
        "ds",
        "prediction",
        F.when(scaled, F.col("prediction") * F.col("base_total") / F.col("run_total")).otherwise(F.col("prediction")).alias(
            "reconciled"
        ),
        scaled.alias("scaled"),
    )
