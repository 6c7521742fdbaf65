"""Pairing predictions with actual sales and scoring them.

Predictions (`forecasts`) and observations (`actuals`) meet on the raw text of
`sku`, `store` and `ds`.  Every match counts: a forecast row written twice, or
an actual restated by a later load, multiplies the pairs, which is how the
evaluation has always counted them.

Scale notes
-----------
* The join is one shuffle of both sides on the three key columns.  Numbers
  are parsed and unusable rows filtered *before* the join, so only scorable
  rows are shuffled.  Keys are item-store-day, so a hot store (one store can
  hold a tenth of all rows) spreads over many join partitions; adaptive
  execution splits any remaining skewed partition.
* Metrics are plain sums and counts, so Spark aggregates partially on the map
  side and shuffles one row per run and partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from demandscope.functions.parsing import is_weekend, lenient_number, number_or_nan, safe_ratio, strict_number, truthy, with_fenced_columns

JOIN_KEYS = ["sku", "store", "ds"]
ACTUAL_CARRIED = ["is_holiday", "is_peak_day", "is_long_tail", "history_days", "loaded_at"]
METRIC_NAMES = ["wape", "mape", "bias", "mae", "rmse", "rows"]


def forecast_pairs(
    forecasts: DataFrame,
    actuals: DataFrame,
    *,
    number=strict_number,
    drop_null: bool = True,
    forecast_cols: tuple[str, ...] = ("run_id", "split", "written_at"),
    actual_cols: tuple[str, ...] = (),
) -> DataFrame:
    """Join forecast rows to actual rows on exact `sku, store, ds` text.

    `prediction` and `actual` are parsed with `number` on each side before the
    join.  With `drop_null`, rows whose value is NULL are removed before the
    shuffle (a pair needs both values).
    """
    # Parsed values are produced behind a generator so the NULL filter below
    # does not evaluate the parsing expression a second time.
    f = with_fenced_columns(forecasts.select(*forecast_cols, *JOIN_KEYS, F.col("prediction").alias("_raw")), {
        "prediction": number(F.col("_raw"))
    }).drop("_raw")
    a = with_fenced_columns(actuals.select(*JOIN_KEYS, F.col("actual").alias("_raw"), *actual_cols), {
        "actual": number(F.col("_raw"))
    }).drop("_raw")
    a = a.select(*JOIN_KEYS, "actual", *actual_cols)
    if drop_null:
        f = f.where(F.col("prediction").isNotNull())
        a = a.where(F.col("actual").isNotNull())
    return f.join(a, JOIN_KEYS, "inner")


def scored_pairs(forecasts: DataFrame, actuals: DataFrame) -> DataFrame:
    """Pairs whose prediction and actual are both numbers, with the actual's descriptive columns."""
    p = forecast_pairs(forecasts, actuals, actual_cols=tuple(ACTUAL_CARRIED))
    return p.select(
        "run_id",
        "split",
        "sku",
        "store",
        "ds",
        "actual",
        "prediction",
        "is_holiday",
        "is_peak_day",
        "is_long_tail",
        "history_days",
        "written_at",
        "loaded_at",
    )


def with_errors(pairs: DataFrame, actual: str = "actual", prediction: str = "prediction") -> DataFrame:
    """Add `error = prediction - actual`, `abs_error` and `ape = abs_error / |actual|` (NULL for actual 0)."""
    a, p = F.col(actual), F.col(prediction)
    return pairs.withColumns(
        {
            "error": p - a,
            "abs_error": F.abs(p - a),
            "ape": F.when(a != 0, F.abs(p - a) / F.abs(a)),
        }
    )


def error_rows(forecasts: DataFrame, actuals: DataFrame, key_columns=("run_id", "split", "sku", "store", "ds")) -> DataFrame:
    pairs = forecast_pairs(forecasts, actuals, forecast_cols=("run_id", "split"))
    return with_errors(pairs).select(
        "run_id",
        "split",
        "sku",
        "store",
        "ds",
        "actual",
        "prediction",
        "error",
        "abs_error",
        "ape",
        F.lit(",".join(key_columns)).alias("key_columns"),
    )


def metric_aggregates(actual: Column, prediction: Column) -> list[Column]:
    """The six metric expressions over pairs: wape, mape, bias, mae, rmse, rows."""
    e = prediction - actual
    sum_a = F.sum(actual)
    return [
        safe_ratio(F.sum(F.abs(e)), sum_a).alias("wape"),
        F.avg(F.when(actual != 0, F.abs(e) / F.abs(actual))).alias("mape"),
        safe_ratio(F.sum(e), sum_a).alias("bias"),
        F.avg(F.abs(e)).alias("mae"),
        F.sqrt(F.avg(e * e)).alias("rmse"),
        F.count(F.lit(1)).alias("rows"),
    ]


def run_metrics(pairs: DataFrame, by: tuple[str, ...] = ("run_id",)) -> DataFrame:
    """One wide metric row per group of scored pairs."""
    return pairs.groupBy(*by).agg(*metric_aggregates(F.col("actual"), F.col("prediction")))


def metrics_long(wide: DataFrame, by: tuple[str, ...] = ("run_id",)) -> DataFrame:
    """Unpivot a wide metric table to `(…by, metric, value)`."""
    w = wide.withColumn("rows", F.col("rows").cast("double"))
    return w.unpivot(list(by), METRIC_NAMES, "metric", "value")


def level_metrics(pairs: DataFrame) -> DataFrame:
    """WAPE and bias per run at item-store-day detail and at store-day totals, side by side.

    One pass: pairs are first summed per (run, store, day) (which Spark
    aggregates partially before its shuffle), keeping the pair-level absolute
    error sum beside the totals; both grains are then read off that table.
    """
    e = F.col("prediction") - F.col("actual")
    sd = pairs.groupBy("run_id", "store", "ds").agg(
        F.sum("actual").alias("_a"),
        F.sum("prediction").alias("_p"),
        F.sum(F.abs(e)).alias("_abs"),
        F.count(F.lit(1)).alias("_n"),
    )
    per_run = sd.groupBy("run_id").agg(
        F.sum("_a").alias("_a"),
        F.sum("_abs").alias("_abs"),
        F.sum(F.col("_p") - F.col("_a")).alias("_e"),
        F.sum(F.abs(F.col("_p") - F.col("_a"))).alias("_sd_abs"),
        F.sum("_n").alias("_n"),
        F.count(F.lit(1)).alias("_sd_n"),
    )
    levels = F.explode(
        F.array(
            F.struct(
                F.lit("detail").alias("level"),
                safe_ratio(F.col("_abs"), F.col("_a")).alias("wape"),
                safe_ratio(F.col("_e"), F.col("_a")).alias("bias"),
                F.col("_n").alias("units"),
            ),
            F.struct(
                F.lit("store_day").alias("level"),
                safe_ratio(F.col("_sd_abs"), F.col("_a")).alias("wape"),
                safe_ratio(F.col("_e"), F.col("_a")).alias("bias"),
                F.col("_sd_n").alias("units"),
            ),
        )
    )
    return per_run.select("run_id", levels.alias("_l")).select("run_id", "_l.level", "_l.wape", "_l.bias", "_l.units")


def contract_split_metrics(pairs_with_nulls: DataFrame, by: tuple[str, ...] = ("run_id", "split")) -> DataFrame:
    """WAPE / bias the way the run-output contract scores a split.

    Error sums use pairs where both values exist, while the denominator keeps
    every non-NULL actual (also beside a NULL prediction) and `rows` counts
    all pairs.  Without any such pair the error sums are 0.  This differs from `run_metrics` on purpose.
    """
    a, p = F.col("actual"), F.col("prediction")
    both = a.isNotNull() & p.isNotNull()
    actual_sum = F.sum(a)
    return pairs_with_nulls.groupBy(*by).agg(
        safe_ratio(F.sum(F.when(both, F.abs(p - a)).otherwise(0.0)), actual_sum).alias("wape"),
        safe_ratio(F.sum(F.when(both, p - a).otherwise(0.0)), actual_sum).alias("bias"),
        actual_sum.alias("actual_sum"),
        F.count(F.lit(1)).alias("rows"),
    )


def legacy_detail(pairs: DataFrame) -> DataFrame:
    """The legacy store-day detail shape with precomputed error columns."""
    return (
        pairs.where(F.col("split").isNotNull())
        .groupBy("run_id", "split", "store", "ds")
        .agg(F.sum("actual").alias("true_pos_cnt"), F.sum("prediction").alias("pred_pos_cnt"))
        .withColumn("error_pos_cnt", F.col("pred_pos_cnt") - F.col("true_pos_cnt"))
        .withColumn("abs_error_pos_cnt", F.abs("error_pos_cnt"))
    )


def metrics_from_error_columns(detail: DataFrame, by=("run_id", "split")) -> DataFrame:
    """WAPE and bias from precomputed `true_pos_cnt`, `error_pos_cnt`, `abs_error_pos_cnt` columns."""
    t = F.sum("true_pos_cnt")
    return detail.groupBy(*by).agg(
        safe_ratio(F.sum("abs_error_pos_cnt"), t).alias("wape"),
        safe_ratio(F.sum("error_pos_cnt"), t).alias("bias"),
        F.count(F.lit(1)).alias("rows"),
    )


def run_pairs(forecasts: DataFrame, actuals: DataFrame) -> DataFrame:
    """All matches with the actual's flags, for jobs that score runs in more than one way.

    Text without a number is NULL and `nan` is NaN, so that each of the views below can be taken from one join.
    Day, flags and history are read from their text before the join, once for all runs that predict the same day.
    """
    flags = {c: truthy(c) for c in ("is_holiday", "is_peak_day", "is_long_tail")}
    typed = actuals.withColumns({**flags, "history_days": lenient_number("history_days"), "is_weekend": is_weekend("ds")})
    return forecast_pairs(
        forecasts,
        typed,
        number=number_or_nan,
        drop_null=False,
        forecast_cols=("run_id", "split"),
        actual_cols=(*flags, "history_days", "is_weekend"),
    )


def numeric_or_null(pairs: DataFrame) -> DataFrame:
    """`run_pairs` with NULL for NaN: what the run-output contract scores."""
    return pairs.withColumns({c: F.nanvl(F.col(c), F.lit(None).cast("double")) for c in ("actual", "prediction")})


def numeric_pairs(pairs: DataFrame) -> DataFrame:
    """The rows of `run_pairs` with two numbers."""
    return numeric_or_null(pairs).where(F.col("actual").isNotNull() & F.col("prediction").isNotNull())


def lenient_pairs(pairs: DataFrame) -> DataFrame:
    """`run_pairs` with 0 for NULL; `nan` stays NaN (scene tagging rule)."""
    return pairs.withColumns({c: F.coalesce(c, F.lit(0.0)) for c in ("actual", "prediction")})
