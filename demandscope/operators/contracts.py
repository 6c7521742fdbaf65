"""Scoring of run outputs by the output contract that holds for each run.

A contract says which rows of a run's output count and which columns hold the values.  It is
put together from layers, such as defaults, a table by model and a table by run, in which a later value
replaces an earlier one.  Layers are data: another one needs no change here.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from demandscope.functions.parsing import safe_ratio

# Error columns are only needed for outputs that hold errors in place of predictions.
FIELDS = ("split_column", "split_filter", "actual_column", "prediction_column", "error_column", "abs_error_column")
OPTIONAL = ("error_column", "abs_error_column")


def layered_contracts(runs: DataFrame, layers: Sequence[Mapping[str, str] | DataFrame]) -> DataFrame:
    """Each run's `run_id` with its value of every contract field.

    A mapping applies to all runs.  A table applies to the runs that agree with it in its other columns, which `runs`
    must have, and has one row for each of their values.  Nulls change nothing.
    """
    found = runs.withColumns({f: F.lit(None).cast("string") for f in FIELDS})
    for layer in layers:
        if isinstance(layer, Mapping):
            unknown = set(layer) - set(FIELDS)
            if unknown:
                raise ValueError(f"no such contract field: {', '.join(sorted(unknown))}")
            found = found.withColumns({f: F.lit(v) for f, v in layer.items() if v is not None})
            continue
        set_here = [f for f in FIELDS if f in layer.columns]
        keys = [c for c in layer.columns if c not in FIELDS]
        if not set_here or not keys or not set(keys) <= set(runs.columns):
            raise ValueError(f"a layer needs contract fields and columns of the runs, not {', '.join(layer.columns)}")
        later = layer.distinct().withColumnsRenamed({f: f"_{f}" for f in set_here})
        found = found.join(later, keys, "left").withColumns({f: F.coalesce(f"_{f}", f) for f in set_here}).drop(*[f"_{f}" for f in set_here])
    return found.select("run_id", *FIELDS)


def _chosen(field: str, columns: Sequence[str], kind: str) -> Column:
    """The value of the column that `field` names in this row's contract."""
    return F.coalesce(*[F.when(F.col(field) == c, F.col(f"`{c}`").cast(kind)) for c in columns], F.lit(None).cast(kind))


def contract_scores(outputs: DataFrame, contracts: DataFrame) -> DataFrame:
    """One row per contract: `run_id`, its fields, `status`, `wape`, `bias` and `rows`.

    `status` is `missing_columns` if `outputs` (`run_id` and any other columns) lacks a chosen column, `empty_split` if no
    row of the run is in the chosen split, else `ok`; only then there are scores.  Errors come from the prediction column, or from
    the two error columns where a contract names both and the prediction column is not there.
    """
    columns = [c for c in outputs.columns if c != "run_id"]
    has = {f: F.coalesce(F.col(f).isin(columns), F.lit(False)) for f in FIELDS if f != "split_filter"}
    by_error = ~has["prediction_column"] & has["error_column"] & has["abs_error_column"]
    usable = has["split_column"] & has["actual_column"] & (has["prediction_column"] | by_error)
    contracts = contracts.withColumns({"_usable": usable, "_by_error": by_error})

    rows = outputs.join(contracts.where("_usable"), "run_id").where(_chosen("split_column", columns, "string") == F.col("split_filter"))
    actual, prediction = (_chosen(f, columns, "double") for f in ("actual_column", "prediction_column"))
    error, abs_error = (_chosen(f, columns, "double") for f in OPTIONAL)
    total = F.sum("_actual")
    scores = rows.select(
        "run_id",
        actual.alias("_actual"),
        F.when(F.col("_by_error"), error).otherwise(prediction - actual).alias("_error"),
        F.when(F.col("_by_error"), abs_error).otherwise(F.abs(prediction - actual)).alias("_abs_error"),
    ).groupBy("run_id").agg(
        safe_ratio(F.coalesce(F.sum("_abs_error"), F.lit(0.0)), total).alias("wape"),
        safe_ratio(F.coalesce(F.sum("_error"), F.lit(0.0)), total).alias("bias"),
        F.count("*").alias("rows"),
    )
    status = F.when(~F.col("_usable"), "missing_columns").when(F.col("rows").isNull(), "empty_split").otherwise("ok")
    scored = contracts.join(scores, "run_id", "left").withColumn("status", status)
    return scored.select("run_id", *FIELDS, "status", "wape", "bias", "rows")
