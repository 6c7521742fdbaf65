"""Comparing candidate runs with their baseline runs, and the per-run report records built on it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from demandscope.functions import sqltext
from demandscope.functions.parsing import strict_number
from demandscope.operators import badcases as bc
from demandscope.plans import evaluation as evaluation_sql
from demandscope.operators import logs as lg
from demandscope.operators import scenes as sc
from demandscope.operators import scoring as sco
from demandscope.operators import slices as sl
from demandscope.operators import snapshots as sn
from demandscope.operators.anomalies import anomaly_rows
from demandscope.operators.attempts import KEEP_MAX_BIAS_GROWTH, KEEP_MIN_WAPE_GAIN
from demandscope.operators.lineage import INVALID_WAPE
from demandscope.session import computed_once, job_output, stored_once
from demandscope.sources.tables import Tables


def test_split_contract_scores(pairs: DataFrame) -> DataFrame:
    """Per run over split exactly 'test': contract WAPE / bias (NULL values kept in the denominator) and pair count."""
    pairs = pairs.where(F.col("split") == "test")
    return sco.contract_split_metrics(pairs, by=("run_id",)).select("run_id", "wape", "bias", "rows")


def comparisons(forecasts: DataFrame, actuals: DataFrame, runs: DataFrame) -> DataFrame:
    """One comparison record per candidate run (a run that names a baseline)."""
    return compared_pairs(sco.forecast_pairs(forecasts, actuals, drop_null=False, forecast_cols=("run_id", "split")), runs)


def compared_pairs(pairs: DataFrame, runs: DataFrame) -> DataFrame:
    """`comparisons` from pairs with NULL for values that are no numbers.

    A candidate counts only if it finished without error; a baseline's output counts however its run ended.
    """
    scores = computed_once(test_split_contract_scores(pairs))
    cand = runs.where(F.col("baseline_run_id").isNotNull()).select(
        "run_id", "baseline_run_id", ((F.col("finished_at").isNotNull()) & (F.col("exit_code") == 0)).alias("trained")
    )
    new = scores.select("run_id", F.col("wape").alias("_nw"), F.col("bias").alias("_nb"), F.col("rows").alias("new_rows"))
    old = scores.select(
        F.col("run_id").alias("baseline_run_id"), F.col("wape").alias("_ow"), F.col("bias").alias("_ob")
    )
    known = runs.select(F.col("run_id").alias("baseline_run_id"), F.lit(True).alias("_known")).distinct()
    x = cand.join(new, "run_id", "left").join(old, "baseline_run_id", "left").join(known, "baseline_run_id", "left")
    trained = F.coalesce(F.col("trained"), F.lit(False))
    new_ok = trained & F.col("_nw").isNotNull()
    old_ok = F.col("_ow").isNotNull()
    new_wape = F.when(new_ok, F.col("_nw")).otherwise(F.lit(INVALID_WAPE))
    new_bias = F.when(new_ok, F.coalesce(F.col("_nb"), F.lit(0.0))).otherwise(F.lit(0.0))
    old_wape = F.when(old_ok, F.col("_ow")).otherwise(F.lit(INVALID_WAPE))
    old_bias = F.when(old_ok, F.coalesce(F.col("_ob"), F.lit(0.0))).otherwise(F.lit(0.0))
    x = x.withColumns(
        {
            "old_wape": old_wape,
            "new_wape": new_wape,
            "old_bias": old_bias,
            "new_bias": new_bias,
            "new_rows": F.coalesce(F.col("new_rows"), F.lit(0)).cast("long"),
            "_trained": trained,
        }
    )
    x = x.withColumns(
        {
            "wape_delta": F.round(F.col("old_wape") - F.col("new_wape"), 6),
            "bias_delta": F.round(F.abs("new_bias") - F.abs("old_bias"), 6),
        }
    )
    keep = (
        F.col("_trained")
        & (F.col("new_wape") < INVALID_WAPE)
        & (F.col("wape_delta") > KEEP_MIN_WAPE_GAIN)
        & (F.col("bias_delta") < KEEP_MAX_BIAS_GROWTH)
    )
    return x.select(
        "run_id",
        "baseline_run_id",
        "old_wape",
        "new_wape",
        "old_bias",
        "new_bias",
        "new_rows",
        "wape_delta",
        "bias_delta",
        F.when(keep, "keep").otherwise("rollback").alias("decision"),
        F.coalesce("_known", F.lit(False)).alias("baseline_found"),
        (F.col("new_wape") == INVALID_WAPE).alias("retry"),
    )


def trial_execute(spark: SparkSession, tables_dir: str, output_path: str | None = None) -> DataFrame:
    """Score each candidate's test split, compare with its baseline, decide keep or rollback, write the records."""
    t = Tables(spark, tables_dir)
    out = output_path or job_output(spark, "trial_execute", tables_dir)
    comparisons(t.forecasts, t.actuals, t.runs).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def restatement_impact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each candidate's comparison with the first and with the latest load of the actuals, and whether the decision flips."""
    t = Tables(spark, tables_dir)
    number, loaded = strict_number("actual", allow_infinity=False), F.unix_micros(F.col("loaded_at").cast("timestamp"))
    one = F.struct(number.isNotNull().alias("known"), number.alias("value"))
    loads = t.actuals.groupBy(*sco.JOIN_KEYS).agg(F.max(F.struct(-loaded, one.alias("v")))["v"]["value"].alias("first"), F.max(F.struct(loaded, one.alias("v")))["v"]["value"].alias("latest"))
    tested = t.forecasts.where(F.col("split") == "test").select("run_id", "split", *sco.JOIN_KEYS, strict_number("prediction", allow_infinity=False).alias("prediction"))
    pairs = computed_once(tested.join(loads, sco.JOIN_KEYS))
    shown = {"wape": "new_wape", "wape_delta": "wape_delta", "bias_delta": "bias_delta", "decision": "decision"}
    first, latest = (
        compared_pairs(pairs.withColumn("actual", F.col(load)), t.runs).select("run_id", *[F.col(c).alias(f"{load}_{name}") for name, c in shown.items()])
        for load in ("first", "latest")
    )
    restated = pairs.groupBy("run_id").agg(F.count_if(~F.col("first").eqNullSafe(F.col("latest"))).alias("restated"))
    return first.join(latest, "run_id").join(restated, "run_id", "left").select(
        "run_id",
        F.coalesce("restated", F.lit(0)).alias("restated"),
        *[f"{load}_{name}" for name in shown for load in ("first", "latest")],
        (F.col("first_decision") != F.col("latest_decision")).alias("flipped"),
    )


def metric_deltas(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each candidate's full metric set against its baseline's, metric by metric, with a population check."""
    t = Tables(spark, tables_dir)
    m = sco.metrics_long(computed_once(sco.run_metrics(sco.forecast_pairs(t.forecasts, t.actuals, forecast_cols=("run_id",)))))
    cand = t.runs.where(F.col("baseline_run_id").isNotNull()).select("run_id", "baseline_run_id")
    names = F.explode(F.array(*[F.lit(n) for n in sco.METRIC_NAMES])).alias("metric")
    grid = cand.select("run_id", "baseline_run_id", names)
    new = m.select("run_id", "metric", F.col("value").alias("new_value"))
    old = m.select(F.col("run_id").alias("baseline_run_id"), "metric", F.col("value").alias("old_value"))
    x = grid.join(new, ["run_id", "metric"], "left").join(old, ["baseline_run_id", "metric"], "left")
    per_run = Window.partitionBy("run_id")
    rows_new = F.max(F.when(F.col("metric") == "rows", F.col("new_value"))).over(per_run)
    rows_old = F.max(F.when(F.col("metric") == "rows", F.col("old_value"))).over(per_run)
    mismatch = rows_new.isNull() | rows_old.isNull() | (rows_new != rows_old)
    return x.select(
        "run_id",
        "baseline_run_id",
        "metric",
        "old_value",
        "new_value",
        (F.col("new_value") - F.col("old_value")).alias("delta"),
        mismatch.alias("population_mismatch"),
    )


def slice_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which slices of the test data each candidate run improved or worsened against its baseline run."""
    t = Tables(spark, tables_dir)
    pairs = sco.forecast_pairs(
        t.forecasts.where(F.col("split") == "test"),
        t.actuals,
        number=lambda c: strict_number(c, allow_infinity=False),
        forecast_cols=("run_id",),
        actual_cols=("is_holiday", "is_peak_day", "is_long_tail", "history_days"),
    )
    return sl.slice_changes(pairs, t.runs)


def report_context(spark: SparkSession, tables_dir: str, top_scenes: int = 3) -> DataFrame:
    """One record per run gathering metrics, leading scenes, bad cases, anomalies, log summary and comparison."""
    t = Tables(spark, tables_dir)
    pairs = stored_once(sco.run_pairs(t.forecasts, t.actuals))
    numeric = sco.numeric_pairs(pairs)
    metrics = computed_once(sco.run_metrics(numeric))
    totals = computed_once(sc.scene_totals(pairs))
    scenes = sc.top_contributors(totals, top_scenes).groupBy("run_id").agg(
        F.array_sort(F.collect_list(F.struct("rank", "scene", "abs_error_sum", "wape", "share"))).alias("top_scenes")
    )
    cases = bc.all_badcases(sco.with_errors(numeric)).groupBy("run_id").agg(
        F.collect_list(F.struct("badcase_type", "rank", "sku", "store", "ds", "actual", "prediction")).alias("badcases")
    )
    anomalies = anomaly_rows(metrics, totals, lg.log_rule_counts(t.run_logs)).groupBy("run_id").agg(
        F.collect_list(F.struct("type", "direction", "value", "detail")).alias("anomalies")
    )
    logs = lg.log_summary(t.run_logs).select(
        "run_id", F.struct("error_count", "warning_count", "status", "metric_values").alias("log_summary")
    )
    comp = compared_pairs(sco.numeric_or_null(pairs), t.runs).select(
        "run_id", F.struct("baseline_run_id", "old_wape", "new_wape", "wape_delta", "bias_delta", "decision").alias("comparison")
    )
    runs = t.runs.select("run_id", "loop_id", "model_name")
    return (
        runs.join(metrics, "run_id", "left")
        .join(scenes, "run_id", "left")
        .join(cases, "run_id", "left")
        .join(anomalies, "run_id", "left")
        .join(logs, "run_id", "left")
        .join(comp, "run_id", "left")
    )


def suggestion_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Improvement rules that fire per run with evidence and priority; generic rules dropped when a concrete one fires."""
    from demandscope.operators.suggestions import fire_rules

    t = Tables(spark, tables_dir)
    pairs = stored_once(sco.run_pairs(t.forecasts, t.actuals))
    numeric = sco.numeric_pairs(pairs)
    metrics = sco.run_metrics(numeric)
    totals = computed_once(sc.scene_totals(pairs))
    top = sc.top_contributors(totals, 3)
    files = sn.normalized_files(t.repo_files)
    status = sn.artifact_status(files, sn.file_classes(files))
    caps = sn.source_capabilities(files)
    logs = lg.log_rule_counts(t.run_logs)
    badcase_counts = bc.top_lists(sco.with_errors(numeric)).groupBy("run_id").agg(F.count(F.lit(1)).alias("badcases"))
    return fire_rules(t.runs.select("run_id"), metrics, top, status, caps, logs, badcase_counts)


# ---------------------------------------------------------------- reference SQL (DuckDB)

_TEST = f"""(SELECT run_id,
  CASE WHEN sum(actual) <> 0 THEN sum(CASE WHEN prediction IS NOT NULL AND actual IS NOT NULL THEN abs(prediction - actual) ELSE 0.0 END) / sum(actual) END AS w,
  CASE WHEN sum(actual) <> 0 THEN sum(CASE WHEN prediction IS NOT NULL AND actual IS NOT NULL THEN prediction - actual ELSE 0.0 END) / sum(actual) END AS b,
  count(*) AS n FROM {sqltext.pairs(drop_null=False)} p WHERE split = 'test' GROUP BY run_id)"""

TRIAL_EXECUTE_SQL = f"""
WITH c AS (SELECT r.run_id, r.baseline_run_id, coalesce(r.finished_at IS NOT NULL AND r.exit_code = 0, false) AS trained,
  n.w AS nw, n.b AS nb, n.n AS nn, o.w AS ow, o.b AS ob
  FROM runs r LEFT JOIN {_TEST} n ON n.run_id = r.run_id LEFT JOIN {_TEST} o ON o.run_id = r.baseline_run_id
  WHERE r.baseline_run_id IS NOT NULL),
v AS (SELECT run_id, baseline_run_id, trained,
  CASE WHEN ow IS NOT NULL THEN ow ELSE 999.0 END AS old_wape,
  CASE WHEN trained AND nw IS NOT NULL THEN nw ELSE 999.0 END AS new_wape,
  CASE WHEN ow IS NOT NULL THEN coalesce(ob, 0.0) ELSE 0.0 END AS old_bias,
  CASE WHEN trained AND nw IS NOT NULL THEN coalesce(nb, 0.0) ELSE 0.0 END AS new_bias,
  coalesce(nn, 0) AS new_rows, baseline_run_id IN (SELECT run_id FROM runs WHERE run_id IS NOT NULL) AS baseline_found FROM c)
SELECT run_id, baseline_run_id, old_wape, new_wape, old_bias, new_bias, new_rows,
  round(old_wape - new_wape, 6) AS wape_delta, round(abs(new_bias) - abs(old_bias), 6) AS bias_delta,
  CASE WHEN trained AND new_wape < 999 AND round(old_wape - new_wape, 6) > 0.005 AND round(abs(new_bias) - abs(old_bias), 6) < 0.02
    THEN 'keep' ELSE 'rollback' END AS decision, baseline_found, new_wape = 999 AS retry
FROM v
"""

METRIC_DELTAS_SQL = f"""
WITH m AS ({evaluation_sql.EVALUATE_RUNS_SQL}),
g AS (SELECT r.run_id, r.baseline_run_id, n.metric FROM runs r,
  (VALUES ('wape'), ('mape'), ('bias'), ('mae'), ('rmse'), ('rows')) n(metric) WHERE r.baseline_run_id IS NOT NULL),
x AS (SELECT g.*, o.value AS old_value, w.value AS new_value FROM g
  LEFT JOIN m w ON w.run_id = g.run_id AND w.metric = g.metric
  LEFT JOIN m o ON o.run_id = g.baseline_run_id AND o.metric = g.metric)
SELECT run_id, baseline_run_id, metric, old_value, new_value, new_value - old_value AS delta,
  coalesce(max(CASE WHEN metric = 'rows' THEN new_value END) OVER (PARTITION BY run_id)
    <> max(CASE WHEN metric = 'rows' THEN old_value END) OVER (PARTITION BY run_id), true) AS population_mismatch
FROM x
"""

_NUM, _FLAG = lambda c: sqltext.strict_num(c, infinity=False), lambda c, yes: f"CASE WHEN {sqltext.truthy(c)} THEN '{yes}' ELSE 'not_{yes}' END"

SLICE_CHANGES_SQL = f"""
WITH p AS (SELECT * FROM (SELECT f.run_id, f.ds, {_NUM('f.prediction')} AS p, {_NUM('a.actual')} AS a, is_holiday, is_peak_day, is_long_tail, history_days
  FROM forecasts f JOIN actuals a ON f.sku = a.sku AND f.store = a.store AND f.ds = a.ds WHERE f.split = 'test') x WHERE p IS NOT NULL AND a IS NOT NULL),
o AS (SELECT run_id, a, row_number() OVER (PARTITION BY run_id ORDER BY a) - 1 AS i, count(*) OVER (PARTITION BY run_id) AS n FROM p),
q AS (SELECT run_id, max(a) FILTER (i = round_even((n - 1) * 0.25, 0)) AS q25, max(a) FILTER (i = round_even((n - 1) * 0.75, 0)) AS q75 FROM o GROUP BY run_id),
c AS (SELECT r.run_id AS candidate, u.side, CASE WHEN side = 'new' THEN r.run_id ELSE r.baseline_run_id END AS run_id, q25, q75
  FROM runs r JOIN q ON q.run_id = r.run_id, (VALUES ('new'), ('old')) u(side) WHERE r.baseline_run_id IS NOT NULL),
s AS (SELECT candidate, side, p, a, unnest(['all', CASE WHEN dayofweek({sqltext.parse_day('ds')}) IN (0, 6) THEN 'weekend' ELSE 'weekday' END,
  CASE WHEN a >= q75 THEN 'high_target' WHEN a <= q25 THEN 'low_target' ELSE 'normal_target' END,
  {_FLAG('is_holiday', 'holiday')}, {_FLAG('is_peak_day', 'peak_day')}, {_FLAG('is_long_tail', 'long_tail')},
  CASE WHEN coalesce({_NUM('history_days')}, 0) < 30 THEN 'short_history' ELSE 'enough_history' END]) AS slice FROM p JOIN c ON c.run_id = p.run_id),
m AS (SELECT candidate AS run_id, slice, count(*) FILTER (side = 'old') AS old_rows, count(*) FILTER (side = 'new') AS new_rows,
  sum(abs(p - a)) FILTER (side = 'old') / nullif(sum(a) FILTER (side = 'old'), 0) AS old_wape, sum(abs(p - a)) FILTER (side = 'new') / nullif(sum(a) FILTER (side = 'new'), 0) AS new_wape,
  sum(p - a) FILTER (side = 'old') / nullif(sum(a) FILTER (side = 'old'), 0) AS old_bias, sum(p - a) FILTER (side = 'new') / nullif(sum(a) FILTER (side = 'new'), 0) AS new_bias
  FROM s GROUP BY candidate, slice)
SELECT *, round(old_wape - new_wape, 6) AS wape_delta, round(abs(new_bias) - abs(old_bias), 6) AS bias_delta FROM m WHERE new_rows > 0
"""


def _single_load(order: str) -> str:
    """The comparison of `TRIAL_EXECUTE_SQL` with one load of each key as its only actual."""
    return f"""(WITH actuals AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY sku, store, ds ORDER BY loaded_at {order}, {_NUM('actual')} DESC NULLS LAST) AS rn
  FROM actuals) a WHERE rn = 1) SELECT * FROM ({TRIAL_EXECUTE_SQL}) t)"""


RESTATEMENT_IMPACT_SQL = f"""
WITH k AS (SELECT sku, store, ds, {_NUM('actual')} AS v, row_number() OVER (PARTITION BY sku, store, ds ORDER BY loaded_at, {_NUM('actual')} DESC NULLS LAST) AS f,
  row_number() OVER (PARTITION BY sku, store, ds ORDER BY loaded_at DESC, {_NUM('actual')} DESC NULLS LAST) AS l FROM actuals),
c AS (SELECT sku, store, ds FROM k GROUP BY sku, store, ds HAVING max(v) FILTER (f = 1) IS DISTINCT FROM max(v) FILTER (l = 1)),
n AS (SELECT run_id, count(*) AS restated FROM forecasts JOIN c USING (sku, store, ds) WHERE split = 'test' GROUP BY run_id)
SELECT a.run_id, coalesce(restated, 0) AS restated, a.new_wape AS first_wape, b.new_wape AS latest_wape, a.wape_delta AS first_wape_delta, b.wape_delta AS latest_wape_delta,
  a.bias_delta AS first_bias_delta, b.bias_delta AS latest_bias_delta, a.decision AS first_decision, b.decision AS latest_decision, a.decision <> b.decision AS flipped
FROM {_single_load('')} a JOIN {_single_load('DESC')} b ON a.run_id = b.run_id LEFT JOIN n ON n.run_id = a.run_id
"""
