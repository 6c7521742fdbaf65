"""Run evaluation jobs over the `forecasts` and `actuals` tables.

Each function takes a session and the folder that holds the tables and
returns a DataFrame; jobs that persist results say so and write under the
session's shared work folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from demandscope.functions import sqltext
from demandscope.functions.parsing import lenient_number, safe_ratio, strict_number
from demandscope.operators import badcases as bc
from demandscope.operators import scenes as sc
from demandscope.operators import scoring as sco
from demandscope.operators.quantiles import approx_quantiles, nearest_rank_quantiles
from demandscope.session import computed_once, job_output, stored_once
from demandscope.sources.sinks import write_partitioned
from demandscope.sources.tables import Tables


def _pairs(spark: SparkSession, tables_dir: str, **kw) -> DataFrame:
    t = Tables(spark, tables_dir)
    return sco.forecast_pairs(t.forecasts, t.actuals, **kw)


def scored_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Forecast rows joined to actual rows on exact keys, both values numeric."""
    t = Tables(spark, tables_dir)
    return sco.scored_pairs(t.forecasts, t.actuals)


def error_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scored pairs with signed error, absolute error and absolute percentage error."""
    t = Tables(spark, tables_dir)
    return sco.error_rows(t.forecasts, t.actuals)


def metrics_overall(spark: SparkSession, tables_dir: str) -> DataFrame:
    """WAPE, MAPE, bias, MAE, RMSE and pair count per run over all splits."""
    return sco.run_metrics(_pairs(spark, tables_dir, forecast_cols=("run_id",)))


def evaluate_runs(spark: SparkSession, tables_dir: str, output_path: str | None = None) -> DataFrame:
    """Score every run and write its metric set in long form `(run_id, metric, value)`.

    Runs whose forecasts have no valid pair produce no metric rows; they are
    written to a `failed` table beside the metrics so the caller can report
    them.  Both tables are overwritten as a whole, so a rerun after a stop
    gives the same result.
    """
    t = Tables(spark, tables_dir)
    wide = sco.run_metrics(sco.forecast_pairs(t.forecasts, t.actuals, forecast_cols=("run_id",)))
    long = sco.metrics_long(wide)
    out = output_path or job_output(spark, "evaluate_runs", tables_dir)
    long.write.mode("overwrite").parquet(f"{out}/metrics")
    scored = spark.read.parquet(f"{out}/metrics").select("run_id").distinct()
    failed = t.forecasts.select("run_id").distinct().join(scored, "run_id", "left_anti")
    failed.withColumn("reason", F.lit("no valid prediction-actual pair")).write.mode("overwrite").parquet(f"{out}/failed")
    return spark.read.parquet(f"{out}/metrics")


def metrics_by_level(spark: SparkSession, tables_dir: str) -> DataFrame:
    """WAPE and bias per run at item-store-day detail and at store-day totals."""
    return sco.level_metrics(_pairs(spark, tables_dir, forecast_cols=("run_id",)))


def split_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """WAPE, bias, actual sum and row count per run and split (split as stored), scored as the run-output contract does."""
    pairs = _pairs(spark, tables_dir, drop_null=False).where(F.col("split").isNotNull())
    return sco.contract_split_metrics(pairs)


def legacy_shape_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """WAPE and bias from the legacy store-day shape with precomputed error columns."""
    detail = sco.legacy_detail(_pairs(spark, tables_dir, forecast_cols=("run_id", "split")))
    return sco.metrics_from_error_columns(detail)


def positional_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pair each run's forecast rows with actual rows by sorted position (opt-in, for keyless outputs).

    Positions come from `ordered_positions` (no single-task window, also for
    a run that holds a large share of all rows); the pairing itself is an
    equi-join on `pos`.
    """
    t = Tables(spark, tables_dir)
    f = ordered_positions(
        t.forecasts.select("run_id", "sku", "store", "ds", "written_at", "prediction"),
        ["run_id"],
        ["sku", "store", "ds", "written_at", "prediction"],
    ).select("run_id", "pos", F.col("sku").alias("pred_sku"), F.col("ds").alias("pred_ds"), "prediction")
    a = ordered_positions(
        t.actuals.select("sku", "store", "ds", "loaded_at", "actual"), [], ["sku", "store", "ds", "loaded_at", "actual"]
    ).select("pos", F.col("sku").alias("actual_sku"), F.col("ds").alias("actual_ds"), "actual")
    return f.join(a, "pos", "inner").select(
        "run_id", "pos", "pred_sku", "pred_ds", "prediction", "actual_sku", "actual_ds", "actual"
    )


def ordered_positions(df: DataFrame, group_cols: list[str], order_cols: list[str]) -> DataFrame:
    """Add `pos`, the 1-based position of each row within its group in the given order (NULLs first).

    Instead of one window per group (a single task for a hot group), rows are
    range-partitioned and sorted on `(group, order)`; each partition numbers
    its rows with `monotonically_increasing_id`, and a small table of
    per-partition group sizes gives the offsets.
    """
    keys = [F.col(c).asc_nulls_first() for c in group_cols + order_cols]
    ranged = df.repartitionByRange(*keys).sortWithinPartitions(*keys)
    # Numbers hold only for the partitions they were given in, so the numbered rows are kept.
    ranged = computed_once(ranged.withColumns({"_part": F.spark_partition_id(), "_mid": F.monotonically_increasing_id()}))
    sizes = ranged.groupBy("_part", *group_cols).agg(
        F.count(F.lit(1)).alias("_size"), F.min("_mid").alias("_first")
    )
    w = Window.partitionBy(*group_cols).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.withColumn("_offset", F.coalesce(F.sum("_size").over(w), F.lit(0))).drop("_size")
    joined = ranged.join(offsets, ["_part", *group_cols], "inner")
    return joined.withColumn("pos", (F.col("_offset") + F.col("_mid") - F.col("_first") + 1).cast("long")).drop(
        "_part", "_mid", "_first", "_offset"
    )


def target_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact nearest-rank quartiles of the actual values each run was scored on."""
    pairs = _pairs(spark, tables_dir, number=lenient_number, drop_null=False, forecast_cols=("run_id",))
    q = nearest_rank_quantiles(pairs, ["run_id"], "actual", {"q25": 0.25, "q50": 0.5, "q75": 0.75})
    return q.select("run_id", "n", "q25", "q50", "q75")


def approx_error_quantiles(spark: SparkSession, tables_dir: str, accuracy: int = 10000) -> DataFrame:
    """Approximate p50, p90, p99 of absolute error per run and split (rank error <= n / accuracy)."""
    pairs = _pairs(spark, tables_dir, forecast_cols=("run_id", "split")).withColumn(
        "abs_error", F.abs(F.col("prediction") - F.col("actual"))
    )
    return approx_quantiles(pairs, ["run_id", "split"], "abs_error", {"p50": 0.5, "p90": 0.9, "p99": 0.99}, accuracy)


def store_contribution(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """The `n` stores per run with the largest absolute error, with WAPE and share of the run's error."""
    pairs = _pairs(spark, tables_dir, forecast_cols=("run_id",))
    e = F.abs(F.col("prediction") - F.col("actual"))
    per_store = computed_once(
        pairs.groupBy("run_id", "store").agg(F.sum(e).alias("abs_error_sum"), F.sum("actual").alias("actual_sum"))
    )
    run_total = per_store.groupBy("run_id").agg(F.sum("abs_error_sum").alias("_total"))
    w = Window.partitionBy("run_id").orderBy(F.col("abs_error_sum").desc(), F.col("store").asc())
    top = per_store.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n)
    return top.join(run_total, "run_id").select(
        "run_id",
        "rank",
        "store",
        "abs_error_sum",
        "actual_sum",
        safe_ratio(F.col("abs_error_sum"), F.col("actual_sum")).alias("wape"),
        safe_ratio(F.col("abs_error_sum"), F.col("_total")).alias("share"),
    )


def test_split_scores(forecasts: DataFrame, actuals: DataFrame) -> DataFrame:
    """Per run: WAPE, bias and pair count over pairs of split exactly 'test'."""
    f = forecasts.where(F.col("split") == "test")
    pairs = sco.forecast_pairs(f, actuals, forecast_cols=("run_id",))
    e = F.col("prediction") - F.col("actual")
    return pairs.groupBy("run_id").agg(
        safe_ratio(F.sum(F.abs(e)), F.sum("actual")).alias("test_wape"),
        safe_ratio(F.sum(e), F.sum("actual")).alias("test_bias"),
        F.count(F.lit(1)).alias("test_rows"),
    )


def run_leaderboard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs of each loop ranked by test-split WAPE (NULL last, ties by run id)."""
    t = Tables(spark, tables_dir)
    scores = test_split_scores(t.forecasts, t.actuals)
    runs = t.runs.select("loop_id", "run_id", "model_name")
    out = runs.join(scores, "run_id", "left").withColumn("test_rows", F.coalesce(F.col("test_rows"), F.lit(0)))
    w = Window.partitionBy("loop_id").orderBy(F.col("test_wape").asc_nulls_last(), F.col("run_id").asc())
    return out.withColumn("rank", F.row_number().over(w)).select(
        "loop_id", "run_id", "model_name", "test_wape", "test_bias", "test_rows", "rank"
    )


# ---------------------------------------------------------------- scenes


def scene_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every pair with its scene label."""
    t = Tables(spark, tables_dir)
    return sc.scene_rows(computed_once(sco.run_pairs(t.forecasts, t.actuals))).select(
        "run_id", "sku", "store", "ds", "actual", "prediction", "scene"
    )


def _scene_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return computed_once(sc.scene_totals(sco.run_pairs(t.forecasts, t.actuals)))


def scene_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per run and scene: totals, WAPE, bias and rank by WAPE descending."""
    out = sc.ranked_scenes(_scene_totals(spark, tables_dir))
    return out.select(
        "run_id", "scene", "rows", "actual_sum", "abs_error_sum", "bias_sum", "wape", "bias", F.col("rank").cast("int")
    )


def scene_contribution(spark: SparkSession, tables_dir: str, n: int = 3) -> DataFrame:
    """The three scenes per run carrying the largest share of its absolute error."""
    out = sc.top_contributors(_scene_totals(spark, tables_dir), n)
    return out.select(F.col("run_id"), F.col("rank").cast("int"), "scene", "abs_error_sum", "wape", "share")


def scene_report(spark: SparkSession, tables_dir: str, output_path: str | None = None) -> DataFrame:
    """Per run and scene totals with share of the run's error, written partitioned by run."""
    out = sc.with_share(_scene_totals(spark, tables_dir)).select(
        "run_id", "scene", "rows", "actual_sum", "abs_error_sum", "bias_sum", "wape", "bias", "share"
    )
    path = output_path or job_output(spark, "scene_report", tables_dir)
    write_partitioned(out, path, ["run_id"])
    return spark.read.schema(out.schema).parquet(path).select(
        "run_id", "scene", "rows", "actual_sum", "abs_error_sum", "bias_sum", "wape", "bias", "share"
    )


# ---------------------------------------------------------------- bad cases


def _error_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _pairs(spark, tables_dir, forecast_cols=("run_id", "split"))


def badcases_topn(spark: SparkSession, tables_dir: str, n: int = bc.TOP_N) -> DataFrame:
    """Four top-`n` lists per run: abs error, percentage error, under- and over-forecasts."""
    return bc.top_lists(sco.with_errors(stored_once(_error_pairs(spark, tables_dir))), n).select(
        "run_id",
        "badcase_type",
        F.col("rank").cast("int"),
        "split",
        "sku",
        "store",
        "ds",
        "actual",
        "prediction",
        "error",
        "abs_error",
        "ape",
    )


def badcases_extreme(spark: SparkSession, tables_dir: str, n: int = bc.TOP_N) -> DataFrame:
    """Extreme misses per run and direction (both thresholds passed), first `n` with the count before the cut."""
    return bc.extreme_lists(sco.with_errors(stored_once(_error_pairs(spark, tables_dir))), n).select(
        "run_id", "badcase_type", F.col("rank").cast("int"), "sku", "store", "ds", "actual", "prediction", "abs_error", "ape", "total"
    )


def badcases_streak(spark: SparkSession, tables_dir: str, n: int = bc.TOP_N) -> DataFrame:
    """Costliest streaks of three or more same-direction errors per run and direction."""
    return bc.top_streaks(bc.streaks(sco.with_errors(_error_pairs(spark, tables_dir))), n).select(
        "run_id",
        "badcase_type",
        "sku",
        "store",
        "ds",
        "actual",
        "prediction",
        "streak_length",
        "streak_start_date",
        "streak_end_date",
        "streak_abs_error_sum",
    )


def badcase_report(spark: SparkSession, tables_dir: str, output_path: str | None = None) -> DataFrame:
    """The union of each run's eight bad-case lists, written partitioned by run."""
    out = bc.all_badcases(sco.with_errors(stored_once(_error_pairs(spark, tables_dir))))
    path = output_path or job_output(spark, "badcase_report", tables_dir)
    write_partitioned(out, path, ["run_id"])
    return spark.read.schema(out.schema).parquet(path)


# ---------------------------------------------------------------- reference SQL (DuckDB)
# Independent statements of what the jobs above return, over the tables
# registered as views under their names; tests compare the two.

_P = sqltext.pairs()
_E = "(prediction - actual)"

METRICS_OVERALL_SQL = f"""
SELECT run_id,
  CASE WHEN sum(actual) <> 0 THEN sum(abs({_E})) / sum(actual) END AS wape,
  avg(CASE WHEN actual <> 0 THEN abs({_E}) / abs(actual) END) AS mape,
  CASE WHEN sum(actual) <> 0 THEN sum({_E}) / sum(actual) END AS bias,
  avg(abs({_E})) AS mae,
  sqrt(avg({_E} * {_E})) AS rmse,
  count(*) AS rows
FROM {_P} p GROUP BY run_id
"""

EVALUATE_RUNS_SQL = f"""
WITH m AS ({METRICS_OVERALL_SQL})
SELECT run_id, 'wape' AS metric, wape AS value FROM m UNION ALL
SELECT run_id, 'mape', mape FROM m UNION ALL
SELECT run_id, 'bias', bias FROM m UNION ALL
SELECT run_id, 'mae', mae FROM m UNION ALL
SELECT run_id, 'rmse', rmse FROM m UNION ALL
SELECT run_id, 'rows', CAST(rows AS DOUBLE) FROM m
"""

SCORED_ROWS_SQL = f"""
SELECT * FROM (SELECT f.run_id, f.split, f.sku, f.store, f.ds,
  {sqltext.strict_num('a.actual')} AS actual, {sqltext.strict_num('f.prediction')} AS prediction,
  a.is_holiday, a.is_peak_day, a.is_long_tail, a.history_days, f.written_at, a.loaded_at
FROM forecasts f JOIN actuals a ON f.sku = a.sku AND f.store = a.store AND f.ds = a.ds) t
WHERE actual IS NOT NULL AND prediction IS NOT NULL
"""

ERROR_ROWS_SQL = f"""
SELECT run_id, split, sku, store, ds, actual, prediction, {_E} AS error, abs({_E}) AS abs_error,
  CASE WHEN actual <> 0 THEN abs({_E}) / abs(actual) END AS ape, 'run_id,split,sku,store,ds' AS key_columns
FROM {_P} p
"""

METRICS_BY_LEVEL_SQL = f"""
WITH p AS {_P},
sd AS (SELECT run_id, store, ds, sum(actual) AS actual, sum(prediction) AS prediction FROM p GROUP BY run_id, store, ds)
SELECT run_id, 'detail' AS level,
  CASE WHEN sum(actual) <> 0 THEN sum(abs({_E})) / sum(actual) END AS wape,
  CASE WHEN sum(actual) <> 0 THEN sum({_E}) / sum(actual) END AS bias, count(*) AS units FROM p GROUP BY run_id
UNION ALL
SELECT run_id, 'store_day', CASE WHEN sum(actual) <> 0 THEN sum(abs({_E})) / sum(actual) END,
  CASE WHEN sum(actual) <> 0 THEN sum({_E}) / sum(actual) END, count(*) FROM sd GROUP BY run_id
"""

SPLIT_METRICS_SQL = f"""
SELECT run_id, split,
  CASE WHEN sum(actual) <> 0 THEN sum(CASE WHEN prediction IS NOT NULL AND actual IS NOT NULL THEN abs({_E}) ELSE 0.0 END) / sum(actual) END AS wape,
  CASE WHEN sum(actual) <> 0 THEN sum(CASE WHEN prediction IS NOT NULL AND actual IS NOT NULL THEN {_E} ELSE 0.0 END) / sum(actual) END AS bias,
  sum(actual) AS actual_sum, count(*) AS rows
FROM {sqltext.pairs(drop_null=False)} p WHERE split IS NOT NULL GROUP BY run_id, split
"""

LEGACY_SHAPE_METRICS_SQL = f"""
WITH d AS (SELECT run_id, split, store, ds, sum(actual) AS t, sum(prediction) - sum(actual) AS e
  FROM {_P} p WHERE split IS NOT NULL GROUP BY run_id, split, store, ds)
SELECT run_id, split, CASE WHEN sum(t) <> 0 THEN sum(abs(e)) / sum(t) END AS wape,
  CASE WHEN sum(t) <> 0 THEN sum(e) / sum(t) END AS bias, count(*) AS rows FROM d GROUP BY run_id, split
"""

TARGET_QUANTILES_SQL = f"""
WITH v AS (SELECT run_id, actual, row_number() OVER (PARTITION BY run_id ORDER BY actual) - 1 AS i,
  count(*) OVER (PARTITION BY run_id) AS n FROM {sqltext.pairs('f.run_id', number=sqltext.lenient_num, drop_null=False)} p)
SELECT run_id, any_value(n) AS n,
  max(CASE WHEN i = least(n - 1, greatest(0, round_even((n - 1) * 0.25, 0))) THEN actual END) AS q25,
  max(CASE WHEN i = least(n - 1, greatest(0, round_even((n - 1) * 0.5, 0))) THEN actual END) AS q50,
  max(CASE WHEN i = least(n - 1, greatest(0, round_even((n - 1) * 0.75, 0))) THEN actual END) AS q75
FROM v GROUP BY run_id
"""

STORE_CONTRIBUTION_SQL = f"""
WITH s AS (SELECT run_id, store, sum(abs({_E})) AS abs_error_sum, sum(actual) AS actual_sum FROM {_P} p GROUP BY run_id, store),
r AS (SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY abs_error_sum DESC, store) AS rank,
  sum(abs_error_sum) OVER (PARTITION BY run_id) AS total FROM s)
SELECT run_id, CAST(rank AS INTEGER) AS rank, store, abs_error_sum, actual_sum,
  CASE WHEN actual_sum <> 0 THEN abs_error_sum / actual_sum END AS wape,
  CASE WHEN total <> 0 THEN abs_error_sum / total END AS share
FROM r WHERE rank <= 10
"""

RUN_LEADERBOARD_SQL = f"""
WITH s AS (SELECT run_id, CASE WHEN sum(actual) <> 0 THEN sum(abs({_E})) / sum(actual) END AS test_wape,
  CASE WHEN sum(actual) <> 0 THEN sum({_E}) / sum(actual) END AS test_bias, count(*) AS test_rows
  FROM {_P} p WHERE split = 'test' GROUP BY run_id)
SELECT r.loop_id, r.run_id, r.model_name, s.test_wape, s.test_bias, coalesce(s.test_rows, 0) AS test_rows,
  CAST(row_number() OVER (PARTITION BY r.loop_id ORDER BY s.test_wape ASC NULLS LAST, r.run_id) AS INTEGER) AS rank
FROM runs r LEFT JOIN s ON r.run_id = s.run_id
"""

BADCASES_TOPN_SQL = f"""
WITH e AS (SELECT run_id, split, sku, store, ds, actual, prediction, {_E} AS error, abs({_E}) AS abs_error,
  CASE WHEN actual <> 0 THEN abs({_E}) / abs(actual) END AS ape FROM {_P} p),
l AS (SELECT 'top_abs_error' AS badcase_type, abs_error AS k, * FROM e
  UNION ALL SELECT 'top_ape', ape, * FROM e WHERE ape IS NOT NULL
  UNION ALL SELECT 'top_underestimate', -error, * FROM e WHERE error < 0
  UNION ALL SELECT 'top_overestimate', error, * FROM e WHERE error > 0),
r AS (SELECT *, row_number() OVER (PARTITION BY run_id, badcase_type ORDER BY k DESC, sku, store, ds) AS rank FROM l)
SELECT run_id, badcase_type, CAST(rank AS INTEGER) AS rank, split, sku, store, ds, actual, prediction, error, abs_error, ape
FROM r WHERE rank <= 10
"""

BADCASES_EXTREME_SQL = f"""
WITH e AS (SELECT run_id, sku, store, ds, actual, prediction, abs({_E}) AS abs_error,
  abs({_E}) / abs(actual) AS ape, CASE WHEN {_E} < 0 THEN 'extreme_underestimate' ELSE 'extreme_overestimate' END AS badcase_type
  FROM {_P} p WHERE actual <> 0 AND {_E} <> 0 AND abs({_E}) / abs(actual) > 0.2 AND abs({_E}) > 10),
r AS (SELECT *, row_number() OVER (PARTITION BY run_id, badcase_type ORDER BY abs_error DESC, sku, store, ds) AS rank,
  count(*) OVER (PARTITION BY run_id, badcase_type) AS total FROM e)
SELECT run_id, badcase_type, CAST(rank AS INTEGER) AS rank, sku, store, ds, actual, prediction, abs_error, ape, total
FROM r WHERE rank <= 10
"""

BADCASES_STREAK_SQL = f"""
WITH e AS (SELECT run_id, sku, store, ds, actual, prediction, abs({_E}) AS abs_error,
  CASE WHEN {_E} < 0 THEN -1 WHEN {_E} > 0 THEN 1 ELSE 0 END AS dir,
  row_number() OVER (PARTITION BY run_id, sku, store ORDER BY ds, actual, prediction) AS pos FROM {_P} p),
b AS (SELECT *, sum(CASE WHEN dir IS NOT DISTINCT FROM prev THEN 0 ELSE 1 END)
  OVER (PARTITION BY run_id, sku, store ORDER BY pos) AS island
  FROM (SELECT *, lag(dir) OVER (PARTITION BY run_id, sku, store ORDER BY pos) AS prev FROM e) x),
s AS (SELECT run_id, sku, store, island, any_value(dir) AS dir, count(*) AS streak_length,
  arg_min_null(ds, pos) AS streak_start_date, arg_max_null(ds, pos) AS streak_end_date, sum(abs_error) AS streak_abs_error_sum,
  arg_min_null(struct_pack(ds := ds, actual := actual, prediction := prediction), (-abs_error, pos)) AS w
  FROM b WHERE dir <> 0 GROUP BY run_id, sku, store, island HAVING count(*) >= 3),
r AS (SELECT *, CASE WHEN dir < 0 THEN 'consecutive_underestimate' ELSE 'consecutive_overestimate' END AS badcase_type,
  row_number() OVER (PARTITION BY run_id, dir ORDER BY streak_abs_error_sum DESC, sku, store, streak_start_date) AS rn FROM s)
SELECT run_id, badcase_type, sku, store, w.ds AS ds, w.actual AS actual, w.prediction AS prediction,
  CAST(streak_length AS INTEGER) AS streak_length, streak_start_date, streak_end_date, streak_abs_error_sum
FROM r WHERE rn <= 10
"""

_SCENE_PAIRS = sqltext.pairs(
    "f.run_id, f.split, f.sku, f.store, f.ds, a.is_holiday, a.is_peak_day, a.is_long_tail, a.history_days",
    number=sqltext.lenient_num,
    drop_null=False,
)

SCENE_ROWS_SQL = f"""
WITH p AS {_SCENE_PAIRS},
v AS (SELECT run_id, actual, row_number() OVER (PARTITION BY run_id ORDER BY actual) - 1 AS i,
  count(*) OVER (PARTITION BY run_id) AS n FROM p),
q AS (SELECT run_id,
  max(CASE WHEN i = least(n - 1, greatest(0, round_even((n - 1) * 0.25, 0))) THEN actual END) AS q25,
  max(CASE WHEN i = least(n - 1, greatest(0, round_even((n - 1) * 0.75, 0))) THEN actual END) AS q75 FROM v GROUP BY run_id)
SELECT p.run_id, p.sku, p.store, p.ds, p.actual, p.prediction, concat_ws(';',
  CASE WHEN dayofweek({sqltext.parse_day('p.ds')}) IN (0, 6) THEN 'weekend' ELSE 'weekday' END,
  CASE WHEN NOT isnan(p.actual) AND NOT isnan(q.q75) AND p.actual >= q.q75 THEN 'high_target'
       WHEN NOT isnan(p.actual) AND NOT isnan(q.q25) AND p.actual <= q.q25 THEN 'low_target' ELSE 'normal_target' END,
  CASE WHEN isnan(p.prediction - p.actual) THEN 'exact' WHEN p.prediction - p.actual > 0 THEN 'overestimate'
       WHEN p.prediction - p.actual < 0 THEN 'underestimate' ELSE 'exact' END,
  CASE WHEN {sqltext.truthy('p.is_holiday')} THEN 'holiday' ELSE 'not_holiday' END,
  CASE WHEN {sqltext.truthy('p.is_peak_day')} THEN 'peak_day' ELSE 'not_peak_day' END,
  CASE WHEN {sqltext.truthy('p.is_long_tail')} THEN 'long_tail' ELSE 'not_long_tail' END,
  CASE WHEN NOT isnan({sqltext.lenient_num('p.history_days')}) AND {sqltext.lenient_num('p.history_days')} < 30
       THEN 'short_history' ELSE 'enough_history' END) AS scene
FROM p JOIN q ON p.run_id = q.run_id
"""

SCENE_METRICS_SQL = f"""
WITH s AS ({SCENE_ROWS_SQL}),
t AS (SELECT run_id, scene, count(*) AS rows, sum(actual) AS actual_sum, sum(abs(prediction - actual)) AS abs_error_sum,
  sum(prediction - actual) AS bias_sum FROM s GROUP BY run_id, scene)
SELECT run_id, scene, rows, actual_sum, abs_error_sum, bias_sum,
  CASE WHEN actual_sum <> 0 THEN abs_error_sum / actual_sum END AS wape,
  CASE WHEN actual_sum <> 0 THEN bias_sum / actual_sum END AS bias,
  CAST(row_number() OVER (PARTITION BY run_id ORDER BY coalesce(CASE WHEN actual_sum <> 0 THEN abs_error_sum / actual_sum END, -1) DESC, scene) AS INTEGER) AS rank
FROM t
"""


def forecast_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per run and split: how much of the forecast could be scored.

    Counts forecast rows, rows whose exact (sku, store, ds) key has at least
    one actual row, rows with a usable prediction, and rows that form at
    least one scorable pair; a run scored on a thin or shifted population
    shows up here before its WAPE is trusted.  Actual keys are reduced to one
    flag per key before the join, so the join never multiplies rows.
    """
    t = Tables(spark, tables_dir)
    keys = t.actuals.groupBy(*sco.JOIN_KEYS).agg(
        F.lit(True).alias("_has_key"), F.bool_or(strict_number(F.col("actual")).isNotNull()).alias("_has_value")
    )
    f = t.forecasts.select("run_id", "split", *sco.JOIN_KEYS, strict_number(F.col("prediction")).isNotNull().alias("_pred_ok"))
    x = f.join(keys, sco.JOIN_KEYS, "left")
    has_key = F.coalesce(F.col("_has_key"), F.lit(False))
    scorable = F.col("_pred_ok") & F.coalesce(F.col("_has_value"), F.lit(False))
    out = x.groupBy("run_id", "split").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(has_key).alias("with_actual"),
        F.count_if(F.col("_pred_ok")).alias("with_prediction"),
        F.count_if(scorable).alias("scorable"),
    )
    return out.withColumns(
        {
            "actual_coverage": F.col("with_actual") / F.col("rows"),
            "scorable_share": F.col("scorable") / F.col("rows"),
        }
    )


FORECAST_COVERAGE_SQL = f"""
WITH k AS (SELECT sku, store, ds, bool_or({sqltext.strict_num('actual')} IS NOT NULL) AS has_value FROM actuals GROUP BY sku, store, ds),
x AS (SELECT f.run_id, f.split, {sqltext.strict_num('f.prediction')} IS NOT NULL AS pred_ok, k.sku IS NOT NULL AS has_key,
  coalesce(k.has_value, false) AS has_value FROM forecasts f LEFT JOIN k ON f.sku = k.sku AND f.store = k.store AND f.ds = k.ds)
SELECT run_id, split, count(*) AS rows, count(CASE WHEN has_key THEN 1 END) AS with_actual,
  count(CASE WHEN pred_ok THEN 1 END) AS with_prediction, count(CASE WHEN pred_ok AND has_value THEN 1 END) AS scorable,
  count(CASE WHEN has_key THEN 1 END) / count(*) AS actual_coverage,
  count(CASE WHEN pred_ok AND has_value THEN 1 END) / count(*) AS scorable_share
FROM x GROUP BY run_id, split
"""

POSITIONAL_PAIRS_SQL = """
WITH f AS (SELECT run_id, sku, ds, prediction, row_number() OVER (PARTITION BY run_id
  ORDER BY sku NULLS FIRST, store NULLS FIRST, ds NULLS FIRST, written_at NULLS FIRST, prediction NULLS FIRST) AS pos FROM forecasts),
a AS (SELECT sku, ds, actual, row_number() OVER (
  ORDER BY sku NULLS FIRST, store NULLS FIRST, ds NULLS FIRST, loaded_at NULLS FIRST, actual NULLS FIRST) AS pos FROM actuals)
SELECT f.run_id, f.pos, f.sku AS pred_sku, f.ds AS pred_ds, f.prediction, a.sku AS actual_sku, a.ds AS actual_ds, a.actual
FROM f JOIN a ON f.pos = a.pos
"""

_SCENE_TOTALS = f"""(SELECT run_id, scene, count(*) AS rows, sum(actual) AS actual_sum, sum(abs(prediction - actual)) AS abs_error_sum,
  sum(prediction - actual) AS bias_sum FROM ({SCENE_ROWS_SQL}) s GROUP BY run_id, scene)"""

SCENE_REPORT_SQL = f"""
SELECT run_id, scene, rows, actual_sum, abs_error_sum, bias_sum,
  CASE WHEN actual_sum <> 0 THEN abs_error_sum / actual_sum END AS wape,
  CASE WHEN actual_sum <> 0 THEN bias_sum / actual_sum END AS bias,
  CASE WHEN sum(abs_error_sum) OVER (PARTITION BY run_id) <> 0
    THEN abs_error_sum / sum(abs_error_sum) OVER (PARTITION BY run_id) END AS share
FROM {_SCENE_TOTALS} t
"""

SCENE_CONTRIBUTION_SQL = f"""
WITH r AS (SELECT *, CASE WHEN NOT isnan(abs_error_sum) THEN abs_error_sum END AS known FROM ({SCENE_REPORT_SQL}) s),
k AS (SELECT *, sum(known) OVER (PARTITION BY run_id) AS total, row_number() OVER (PARTITION BY run_id
  ORDER BY known DESC NULLS LAST, CASE WHEN wape IS NULL OR isnan(wape) THEN -1 ELSE wape END DESC, scene) AS rank FROM r)
SELECT run_id, CAST(rank AS INTEGER) AS rank, scene, abs_error_sum, wape, CASE WHEN total <> 0 THEN known / total END AS share
FROM k WHERE rank <= 3
"""
