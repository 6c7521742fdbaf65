"""Evidence rules that propose the next improvement of a run.

Each rule is a condition over per-run aggregates (metrics, leading scenes,
artifact status of the run's snapshot, code capabilities, log counts, bad
cases).  Rules fire as rows `(run_id, rule, kind, priority, evidence)`;
when a concrete feature rule fires for a run, the generic rules of that run
are dropped, since they add nothing a concrete experiment does not cover.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

HIGH_WAPE = 0.3
STRONG_BIAS = 0.1

# rule -> (kind, priority); kinds: diagnostic, concrete, generic, fallback.
RULES = {
    "complete_missing_artifacts": ("diagnostic", 1),
    "disambiguate_artifacts": ("diagnostic", 1),
    "check_log_errors": ("diagnostic", 1),
    "check_log_warnings": ("diagnostic", 2),
    "extend_rolling_windows_14_30": ("concrete", 2),
    "locate_rolling_feature_path": ("concrete", 2),
    "build_lifecycle_bucket": ("concrete", 2),
    "build_days_to_end_bucket": ("concrete", 2),
    "review_group_calibration": ("concrete", 2),
    "break_down_high_error": ("generic", 3),
    "review_systematic_bias": ("generic", 3),
    "review_scene_contribution": ("generic", 3),
    "sample_badcases": ("generic", 3),
    "collect_more_evidence": ("fallback", 4),
}


def fire_rules(
    runs: DataFrame,
    metrics: DataFrame,
    top_scenes: DataFrame,
    status: DataFrame,
    capabilities: DataFrame,
    log_counts: DataFrame,
    badcase_counts: DataFrame,
) -> DataFrame:
    scenes = top_scenes.groupBy("run_id").agg(
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("rank", "scene"))), lambda s: s["scene"]), " | ").alias(
            "scene_text"
        )
    )
    x = (
        runs.join(metrics.select("run_id", "wape", "bias"), "run_id", "left")
        .join(scenes, "run_id", "left")
        .join(status.withColumnRenamed("snapshot", "run_id"), "run_id", "left")
        .join(capabilities.withColumnRenamed("snapshot", "run_id"), "run_id", "left")
        .join(log_counts, "run_id", "left")
        .join(badcase_counts, "run_id", "left")
    )
    text = F.coalesce(F.col("scene_text"), F.lit(""))

    def has(c: str):
        return F.coalesce(F.col(c), F.lit(False))

    high_under = text.contains("high_target") & text.contains("underestimate")
    evidence = F.concat_ws(
        "; ",
        F.concat(F.lit("wape="), F.coalesce(F.format_number("wape", 4), F.lit("n/a"))),
        F.concat(F.lit("bias="), F.coalesce(F.format_number("bias", 4), F.lit("n/a"))),
        F.concat(F.lit("top_scenes="), text),
    )
    conds = {
        "complete_missing_artifacts": F.col("prediction_status").eqNullSafe("missing")
        | F.col("actual_status").eqNullSafe("missing"),
        "disambiguate_artifacts": F.col("prediction_status").eqNullSafe("ambiguous")
        | F.col("actual_status").eqNullSafe("ambiguous"),
        "check_log_errors": F.coalesce(F.col("error_lines"), F.lit(0)) > 0,
        "check_log_warnings": F.coalesce(F.col("warning_lines"), F.lit(0)) > 0,
        "extend_rolling_windows_14_30": high_under & has("has_rolling_path"),
        "locate_rolling_feature_path": high_under & ~has("has_rolling_path"),
        "build_lifecycle_bucket": F.col("has_lifecycle_path").isNotNull() & ~has("has_lifecycle_path"),
        "build_days_to_end_bucket": F.col("has_days_to_end_path").isNotNull() & ~has("has_days_to_end_path"),
        "review_group_calibration": F.col("bias").isNotNull() & has("has_calibrator"),
        "break_down_high_error": F.coalesce(F.col("wape") >= HIGH_WAPE, F.lit(False)),
        "review_systematic_bias": F.coalesce(F.abs("bias") >= STRONG_BIAS, F.lit(False)),
        "review_scene_contribution": F.col("scene_text").isNotNull(),
        "sample_badcases": F.coalesce(F.col("badcases"), F.lit(0)) > 0,
    }
    fired = F.filter(
        F.array(*[F.when(c, F.lit(name)) for name, c in conds.items()]), lambda r: r.isNotNull()
    )
    rules = x.select("run_id", evidence.alias("evidence"), fired.alias("_fired"))
    kinds = F.create_map(*[v for name, (kind, _) in RULES.items() for v in (F.lit(name), F.lit(kind))])
    prios = F.create_map(*[v for name, (_, p) in RULES.items() for v in (F.lit(name), F.lit(p))])
    rules = rules.withColumn("_concrete", F.exists("_fired", lambda r: kinds[r] == "concrete"))
    rules = rules.withColumn(
        "_kept",
        F.filter("_fired", lambda r: ~(F.col("_concrete") & (kinds[r] == "generic"))),
    )
    rules = rules.withColumn(
        "_kept", F.when(F.size("_kept") == 0, F.array(F.lit("collect_more_evidence"))).otherwise(F.col("_kept"))
    )
    out = rules.select("run_id", "evidence", F.explode("_kept").alias("rule"))
    return out.select(
        "run_id", "rule", kinds[F.col("rule")].alias("kind"), prios[F.col("rule")].alias("priority"), "evidence"
    )
