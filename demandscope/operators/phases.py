"""Workflow phase records: failure classes, missing artifacts, status counts and resume points.

Each trial runs the phases evaluate, plan, copy_source, codegen, execute,
report and review_card; every attempt of a phase leaves one record.  The
final record of a (trial, phase) is its greatest attempt (ties: latest start).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from demandscope.functions.parsing import WS, strip_ws
from demandscope.operators.logs import EXCEPTION_NAMES
from demandscope.operators.snapshots import REQUIRED_ARTIFACTS

PHASE_ORDER = ["evaluate", "plan", "copy_source", "codegen", "execute", "report", "review_card"]

# Leading phrases of phase errors and their failure class, tested in this order.
FAILURE_RULES = [
    ("startswith", "history_eval_only contract invalid", "history_eval_contract_error"),
    ("startswith", "training command timed out", "train_timeout"),
    ("startswith", "training failed", "train_error"),
    ("startswith", "prediction contract invalid", "output_contract_error"),
    ("contains", "timed out", "metric_timeout"),
    ("startswith", "prediction file missing", "missing_prediction"),
    ("startswith", "calculate_metrics.py failed", "metric_error"),
]
DEFAULT_FAILURE = "eval_error"


def distinct_events(events: DataFrame) -> DataFrame:
    """Exact repeats once (rows equal on run_id, phase, attempt are copies)."""
    return events.dropDuplicates(["run_id", "phase", "attempt"])


def failure_class(error: Column) -> Column:
    out = None
    for kind, phrase, cls in FAILURE_RULES:
        cond = error.startswith(phrase) if kind == "startswith" else error.contains(phrase)
        out = F.when(cond, cls) if out is None else out.when(cond, cls)
    return out.otherwise(DEFAULT_FAILURE)


def failure_classes(events: DataFrame) -> DataFrame:
    return events.where(F.col("error").isNotNull()).select(
        "run_id", "phase", "attempt", "status", failure_class(F.col("error")).alias("failure_class")
    )


def failure_cause(error: Column) -> Column:
    """The line that tells why: the last one that starts with a known exception, else the first that isn't blank.

    Blanks and numbers are evened out, so that errors that differ in a path's number or an amount have one cause.
    """
    lines = F.transform(F.split(error, "\n"), strip_ws)
    starts = lambda line: F.exists(F.array(*[F.lit(n) for n in EXCEPTION_NAMES]), lambda name: F.startswith(line, name))
    told = F.coalesce(F.get(F.reverse(F.filter(lines, starts)), 0), F.get(F.filter(lines, lambda line: line != ""), 0), F.lit(""))
    return F.regexp_replace(F.regexp_replace(told, f"{WS}+", " "), "[0-9]+", "#")


def failure_causes(events: DataFrame) -> DataFrame:
    """Per phase and cause: failures, trials, those `cured` by a later attempt, time lost, and when it was seen first and last."""
    done = F.max(F.when(F.col("status") == "completed", F.col("attempt"))).over(Window.partitionBy("run_id", "phase"))
    failed = events.withColumn("_done", done).where(F.col("error").isNotNull())
    micros = lambda c: F.unix_micros(F.col(c).cast("timestamp"))
    lost = F.coalesce((micros("ended_at") - micros("started_at")) / 1e6, F.lit(0.0))
    trials = failed.groupBy("phase", failure_cause(F.col("error")).alias("cause"), "run_id").agg(
        F.count(F.lit(1)).alias("failures"),
        F.coalesce(F.max("_done") > F.max("attempt"), F.lit(False)).alias("cured"),
        F.sum(lost).alias("lost_seconds"),
        F.min("started_at").alias("first_seen"),
        F.max("started_at").alias("last_seen"),
    )
    return trials.groupBy("phase", "cause").agg(
        F.sum("failures").alias("failures"),
        F.count(F.lit(1)).alias("trials"),
        F.count_if("cured").alias("cured"),
        F.sum("lost_seconds").alias("lost_seconds"),
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
    )


def final_records(events: DataFrame) -> DataFrame:
    last = F.max_by(F.struct("attempt", "status", "artifacts", "started_at", "ended_at"), F.struct("attempt", "started_at"))
    return events.groupBy("run_id", "phase").agg(last.alias("_f")).select(
        "run_id", "phase", "_f.attempt", "_f.status", "_f.artifacts", "_f.started_at", "_f.ended_at"
    )


def missing_artifacts(events: DataFrame) -> DataFrame:
    final = final_records(events)
    required = None
    for phase, arts in REQUIRED_ARTIFACTS.items():
        arr = F.array(*[F.lit(a) for a in arts])
        required = F.when(F.col("phase") == phase, arr) if required is None else required.when(F.col("phase") == phase, arr)
    x = final.withColumn("artifact", F.explode(required.otherwise(F.array().cast("array<string>"))))
    return x.where(~F.array_contains(F.col("artifacts"), F.col("artifact"))).select("run_id", "phase", "artifact", "status")


def status_counts(final: DataFrame) -> DataFrame:
    secs = F.expr("timestampdiff(MICROSECOND, started_at, ended_at)") / 1e6
    return final.groupBy("phase", "status").agg(
        F.count(F.lit(1)).alias("trials"),
        F.sum("attempt").cast("long").alias("attempts"),
        F.count_if(F.col("attempt") > 1).alias("retried"),
        F.avg(F.when(F.col("ended_at").isNotNull(), secs)).alias("mean_seconds"),
    )


def resume_plan(events: DataFrame) -> DataFrame:
    final = final_records(events)
    per_run = final.groupBy("run_id").agg(F.map_from_entries(F.collect_list(F.struct("phase", "status"))).alias("_s"))
    order = F.array(*[F.lit(p) for p in PHASE_ORDER])
    pending = F.filter(order, lambda p: F.coalesce(F.try_element_at(F.col("_s"), p), F.lit("")) != "completed")
    resume = F.try_element_at(pending, F.lit(1))
    idx = F.array_position(order, resume)
    skipped = F.when(resume.isNull(), order).otherwise(F.slice(order, 1, (idx - 1).cast("int")))
    return per_run.select(
        "run_id",
        resume.alias("resume_phase"),
        skipped.alias("skipped"),
        F.when(resume.isNotNull(), F.try_element_at(F.col("_s"), resume)).alias("last_status"),
    )
