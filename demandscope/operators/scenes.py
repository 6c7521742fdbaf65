"""Scene tagging: slice forecast error by the situation a pair falls into.

A scene label joins seven parts with `;` in a fixed order:

    weekday|weekend ; high_target|low_target|normal_target ;
    overestimate|underestimate|exact ; holiday|not_holiday ;
    peak_day|not_peak_day ; long_tail|not_long_tail ;
    short_history|enough_history

The target tier compares the actual with the run's nearest-rank quartiles,
so each run's quartiles are computed once (a small aggregate) and joined back
by run id.  Pairs without a day, a flag or a history column have no such part in their labels.  Scene roll-ups are grouped sums; the number of scenes per run is
bounded (at most 288 labels), so ranking scenes inside a run is cheap.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from demandscope.functions.parsing import is_nan_safe, is_weekend, lenient_number, safe_ratio, truthy
from demandscope.operators.quantiles import nearest_rank_quantiles
from demandscope.operators.scoring import lenient_pairs
from demandscope.session import computed_once

HISTORY_SHORT_DAYS = 30
FLAGS = {"is_holiday": "holiday", "is_peak_day": "peak_day", "is_long_tail": "long_tail"}


def _day_kind(pairs: DataFrame) -> F.Column:
    if "ds" not in pairs.columns:
        return F.lit(None).cast("string")
    weekend = F.col("is_weekend") if "is_weekend" in pairs.columns else is_weekend("ds")
    return F.when(weekend, "weekend").otherwise("weekday")


def _target_tier() -> F.Column:
    # NaN never compares true, as in plain float arithmetic (Spark would order NaN highest).
    a, q25, q75 = F.col("actual"), F.col("_q25"), F.col("_q75")
    a_ok = ~is_nan_safe(a)
    return (
        F.when(a_ok & ~is_nan_safe(q75) & (a >= q75), "high_target")
        .when(a_ok & ~is_nan_safe(q25) & (a <= q25), "low_target")
        .otherwise("normal_target")
    )


def _circumstances(pairs: DataFrame) -> F.Column:
    """The parts of a label after the target tier; flags and history only where there is a column for them, as text or already typed."""
    kinds = dict(pairs.dtypes)
    e = F.col("prediction") - F.col("actual")
    direction = (
        F.when(is_nan_safe(e), "exact").when(e > 0, "overestimate").when(e < 0, "underestimate").otherwise("exact")
    )
    h = F.col("history_days") if kinds.get("history_days") == "double" else lenient_number("history_days")
    history = F.when(~is_nan_safe(h) & (h < HISTORY_SHORT_DAYS), "short_history").otherwise("enough_history")
    flags = {yes: F.col(c) if kinds[c] == "boolean" else truthy(c) for c, yes in FLAGS.items() if c in kinds}
    parts = [F.when(flag, yes).otherwise(f"not_{yes}") for yes, flag in flags.items()]
    return F.concat_ws(";", direction, *parts, *([history] if "history_days" in kinds else []))


def _quartiles(pairs: DataFrame, rows: str | None = None) -> DataFrame:
    return nearest_rank_quantiles(pairs, ["run_id"], "actual", {"_q25": 0.25, "_q75": 0.75}, count_name="_n", rows=rows)


def scene_rows(pairs: DataFrame) -> DataFrame:
    """Every one of the `run_pairs` with its scene label; they are used twice, so compute them once before."""
    pairs = lenient_pairs(pairs)
    label = F.concat_ws(";", _day_kind(pairs), _target_tier(), _circumstances(pairs))
    return pairs.join(_quartiles(pairs), "run_id").select(
        "run_id", "split", "sku", "store", "ds", "actual", "prediction", label.alias("scene")
    )


def scene_totals(pairs: DataFrame) -> DataFrame:
    """Per run and scene of `run_pairs`: rows, actual_sum, abs_error_sum, bias_sum, wape, bias.

    The target tier needs the run's quartiles, which need all its pairs.  Pairs are therefore summed
    once per actual value and rest of the label; quartiles and tiers come from those sums.
    """
    e = F.col("prediction") - F.col("actual")
    sums = computed_once(
        lenient_pairs(pairs)
        .groupBy("run_id", "actual", _day_kind(pairs).alias("_day"), _circumstances(pairs).alias("_rest"))
        .agg(F.count(F.lit(1)).alias("rows"), F.sum(F.abs(e)).alias("abs_error_sum"), F.sum(e).alias("bias_sum"))
    )
    label = F.concat_ws(";", "_day", _target_tier(), "_rest")
    totals = sums.join(_quartiles(sums, "rows"), "run_id").groupBy("run_id", label.alias("scene")).agg(
        F.sum("rows").alias("rows"),
        F.sum(F.col("actual") * F.col("rows")).alias("actual_sum"),
        F.sum("abs_error_sum").alias("abs_error_sum"),
        F.sum("bias_sum").alias("bias_sum"),
    )
    return totals.withColumns(
        {
            "wape": safe_ratio(F.col("abs_error_sum"), F.col("actual_sum")),
            "bias": safe_ratio(F.col("bias_sum"), F.col("actual_sum")),
        }
    )


def ranked_scenes(totals: DataFrame) -> DataFrame:
    """Scenes ranked within a run by WAPE descending (NULL as -1, NaN first), then label."""
    w = Window.partitionBy("run_id").orderBy(F.coalesce(F.col("wape"), F.lit(-1.0)).desc(), F.col("scene").asc())
    return totals.withColumn("rank", F.row_number().over(w))


def with_share(totals: DataFrame) -> DataFrame:
    """Share of the run's total absolute error carried by each scene."""
    run_total = totals.groupBy("run_id").agg(F.sum("abs_error_sum").alias("_total"))
    return totals.join(run_total, "run_id").withColumn("share", safe_ratio(F.col("abs_error_sum"), F.col("_total"))).drop(
        "_total"
    )


def top_contributors(totals: DataFrame, n: int = 3) -> DataFrame:
    """The `n` scenes per run with the largest known absolute error (ties: WAPE desc with NULL and NaN as -1, label).

    A NaN error is unknown: such a scene comes after all others, has no share and isn't part of the run's total.
    """
    no_value = F.lit(None).cast("double")
    known, wape = (F.nanvl(F.col(c), no_value) for c in ("abs_error_sum", "wape"))
    run_total = totals.groupBy("run_id").agg(F.sum(known).alias("_total"))
    shared = totals.join(run_total, "run_id").withColumn("share", safe_ratio(known, F.col("_total"))).drop("_total")
    w = Window.partitionBy("run_id").orderBy(known.desc_nulls_last(), F.coalesce(wape, F.lit(-1.0)).desc(), F.col("scene").asc())
    return shared.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n)
