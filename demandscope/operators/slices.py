"""Slices of scored pairs in which a candidate run got better or worse than its baseline.

A pair is in several slices at once: in `all` and in one slice each of day, target size, every flag and history.
Pairs are first summed once per run, actual value and circumstances.  Everything else works on these sums, also
the baseline's slices by target size, which follow the quartiles of each candidate that is compared with it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demandscope.functions.parsing import parse_day, safe_ratio, strict_number, truthy
from demandscope.operators.quantiles import nearest_rank_quantiles
from demandscope.operators.scenes import FLAGS, HISTORY_SHORT_DAYS
from demandscope.session import computed_once

SUMS = ["rows", "actual_sum", "error_sum", "abs_error_sum"]


def circumstance_sums(pairs: DataFrame) -> DataFrame:
    """Per run, actual value and list of slices: the sums that metrics need.  All values must be numbers."""
    history = F.coalesce(strict_number("history_days", allow_infinity=False), F.lit(0.0))
    slices = F.array(
        F.lit("all"),
        F.when(F.dayofweek(parse_day("ds")).isin(1, 7), "weekend").otherwise("weekday"),
        *[F.when(truthy(flag), yes).otherwise(f"not_{yes}") for flag, yes in FLAGS.items()],
        F.when(history < HISTORY_SHORT_DAYS, "short_history").otherwise("enough_history"),
    )
    error = F.col("prediction") - F.col("actual")
    return pairs.groupBy("run_id", "actual", slices.alias("slices")).agg(
        F.count(F.lit(1)).alias("rows"), F.sum("actual").alias("actual_sum"), F.sum(error).alias("error_sum"), F.sum(F.abs(error)).alias("abs_error_sum")
    )


def slice_changes(pairs: DataFrame, runs: DataFrame) -> DataFrame:
    """One row per candidate run and slice that holds one of its pairs, with the baseline's (`old_`) and its own (`new_`) metrics.

    `runs` with a baseline are candidates.  Positive deltas of WAPE and negative ones of bias are gains.
    """
    sums = computed_once(circumstance_sums(pairs))
    candidates = runs.where("baseline_run_id is not null").select(F.col("run_id").alias("candidate"), "baseline_run_id")
    quartiles = nearest_rank_quantiles(sums, ["run_id"], "actual", {"q25": 0.25, "q75": 0.75}, rows="rows").withColumnRenamed("run_id", "candidate")
    sides = F.explode(F.array(F.struct(F.lit("new").alias("side"), F.col("candidate").alias("run_id")), F.struct(F.lit("old").alias("side"), F.col("baseline_run_id").alias("run_id"))))
    asked = candidates.join(quartiles, "candidate").select("candidate", "q25", "q75", sides.alias("_s")).select("candidate", "q25", "q75", "_s.*")
    tier = F.when(F.col("actual") >= F.col("q75"), "high_target").when(F.col("actual") <= F.col("q25"), "low_target").otherwise("normal_target")
    each = sums.join(asked, "run_id").select("candidate", "side", F.explode(F.concat("slices", F.array(tier))).alias("slice"), *SUMS)
    of = {side: [F.sum(F.when(F.col("side") == side, F.col(c))) for c in SUMS] for side in ("old", "new")}
    metrics = []
    for side, (rows, actual, error, abs_error) in of.items():
        metrics += [F.coalesce(rows, F.lit(0)).alias(f"{side}_rows"), safe_ratio(abs_error, actual).alias(f"{side}_wape"), safe_ratio(error, actual).alias(f"{side}_bias")]
    return each.groupBy("candidate", "slice").agg(*metrics).where("new_rows > 0").select(
        F.col("candidate").alias("run_id"),
        "slice",
        *[f"{side}_{m}" for m in ("rows", "wape", "bias") for side in ("old", "new")],
        F.round(F.col("old_wape") - F.col("new_wape"), 6).alias("wape_delta"),
        F.round(F.abs("new_bias") - F.abs("old_bias"), 6).alias("bias_delta"),
    )
