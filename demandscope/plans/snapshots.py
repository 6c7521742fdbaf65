"""Jobs over experiment-folder snapshots (`repo_files`) and workflow phase records (`phase_events`)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandscope.functions import sqltext
from demandscope.operators import phases as ph
from demandscope.operators import snapshots as sn
from demandscope.operators.logs import EXCEPTION_NAMES
from demandscope.operators.reports import ReportRules, report_checks
from demandscope.session import job_output
from demandscope.sources.sinks import merge_by_key
from demandscope.sources.tables import Tables

CLASS_COLUMNS = [
    "snapshot",
    "path",
    "is_code",
    "is_config",
    "is_log",
    "is_data",
    "is_entrypoint",
    "is_prediction",
    "is_actual",
    "is_metric",
]


def _files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sn.normalized_files(Tables(spark, tables_dir).repo_files)


def file_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every file of every snapshot with its classes (code, config, log, data, entry point, prediction, actual, metric)."""
    return sn.file_classes(_files(spark, tables_dir)).select(*CLASS_COLUMNS)


def artifact_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per snapshot: prediction, actual and log artifacts missing / unique / ambiguous, and the evaluation mode."""
    files = _files(spark, tables_dir)
    return sn.artifact_status(files, sn.file_classes(files))


def file_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Manifest of each snapshot's published files with size and hash, and per-snapshot totals."""
    return sn.file_manifest(_files(spark, tables_dir))


def manifest_diff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Added, modified and deleted files of each run's snapshot against its baseline snapshot."""
    return sn.manifest_diff(_files(spark, tables_dir), Tables(spark, tables_dir).runs)


def manifest_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files of each snapshot a copy step takes, with the first matching path spec."""
    return sn.manifest_filter(_files(spark, tables_dir))


def pick_outputs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each snapshot's prediction output file by ordered name patterns."""
    return sn.picked_outputs(_files(spark, tables_dir))


def contract_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A verdict per snapshot on its picked prediction output, before any metric is read."""
    return sn.contract_check(_files(spark, tables_dir))


def data_refs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every CSV data file by size, time, header hash and column list."""
    return sn.data_refs(_files(spark, tables_dir))


def code_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per snapshot: defined functions, command-line flags, metric words, entry points, identifier count."""
    return sn.code_profile(_files(spark, tables_dir))


def source_capabilities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Improvement paths each snapshot's code already supports."""
    return sn.source_capabilities(_files(spark, tables_dir))


# The house rules for reports and suggestions. Marks: evidence, action, validation. Phrases: fitness to go live, certain causes, verdicts on
# the model, and claims about a baseline. Notice: without predictions or actuals, metrics could not be computed again.
REPORT_RULES = ReportRules(
    heading="建议",
    level=2,
    marks=["证据：", "动作：", "验证："],
    never=["可以上线", "must be the root cause", "definitely caused by", "模型效果很好", "模型效果很差", "优于 baseline", "低于 baseline", "baseline_wape"],
    notice="由于缺少 prediction 或 actual，本次无法重新计算 WAPE/MAPE/Bias。",
)


def report_check(spark: SparkSession, tables_dir: str, rules: ReportRules = REPORT_RULES) -> DataFrame:
    """Markdown documents checked for forbidden phrases, the marks of every suggestion and the notice of diagnostic reports."""
    files = _files(spark, tables_dir)
    status = sn.artifact_status(files, sn.file_classes(files)).select("snapshot", "mode")
    path = F.lower("path")
    documents = files.where(path.endswith(".md") & F.col("content").isNotNull()).withColumn("is_report", F.contains(path, F.lit("report")))
    return report_checks(documents.join(status, "snapshot", "left"), rules)


def experiment_scan(spark: SparkSession, tables_dir: str, output_path: str | None = None) -> DataFrame:
    """One scan record per snapshot, upserted into the scan table keyed by snapshot."""
    files = _files(spark, tables_dir)
    classes = sn.file_classes(files)
    status = sn.artifact_status(files, classes)
    counts = classes.groupBy("snapshot").agg(
        F.count_if("is_code").alias("code_files"),
        F.count_if("is_config").alias("config_files"),
        F.count_if("is_log").alias("log_files"),
        F.count_if("is_data").alias("data_files"),
        F.count_if((F.col("_suffix") == ".csv") & (F.col("size_bytes") > sn.MAX_OUTPUT_BYTES)).alias("oversized"),
    )
    caps = sn.source_capabilities(files)
    scan = (
        status.select("snapshot", "prediction_status", "actual_status", "mode")
        .join(counts, "snapshot", "left")
        .join(caps, "snapshot", "left")
        .select(
            "snapshot",
            *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("code_files", "config_files", "log_files", "data_files")],
            "prediction_status",
            "actual_status",
            "mode",
            F.coalesce("has_rolling_path", F.lit(False)).alias("has_rolling_path"),
            F.coalesce("has_calibrator", F.lit(False)).alias("has_calibrator"),
            F.coalesce("oversized", F.lit(0)).cast("long").alias("oversized"),
        )
    )
    return merge_by_key(scan, output_path or job_output(spark, "experiment_scan", tables_dir), ["snapshot"])


def _events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ph.distinct_events(Tables(spark, tables_dir).phase_events)


def failure_class(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every recorded phase error with its failure class."""
    return ph.failure_classes(_events(spark, tables_dir))


def failure_causes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The failures of all trials by phase and cause, with the time they cost and how many trials a retry cured."""
    return ph.failure_causes(_events(spark, tables_dir))


def publish_preview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files that publishing each candidate run would add, change and remove in its baseline's model code."""
    t = Tables(spark, tables_dir)
    return sn.publish_changes(t.repo_files, t.runs)


def missing_artifacts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Required artifacts a phase's final attempt did not leave behind."""
    return ph.missing_artifacts(_events(spark, tables_dir))


def phase_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per phase and final status: trials, attempts used, retried trials and mean duration."""
    return ph.status_counts(ph.final_records(_events(spark, tables_dir)))


def resume_plan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per trial: the phase its workflow restarts from and the completed phases it skips."""
    return ph.resume_plan(_events(spark, tables_dir))


# ---------------------------------------------------------------- reference SQL (DuckDB)

_FILES = "(SELECT DISTINCT snapshot, regexp_replace(path, '^\\./', '') AS path, size_bytes, mtime, sha256, header, content FROM repo_files)"
_EVENTS = "(SELECT DISTINCT * FROM phase_events)"
_CLASSES = f"""(SELECT snapshot, path, size_bytes, lower(regexp_extract(path, '[^/]*$')) AS name,
  lower(regexp_extract(regexp_extract(path, '[^/]*$'), '^.+(\\.[^.]+)$', 1)) AS suffix, header
  FROM {_FILES} f WHERE NOT list_has_any(string_split(path, '/')[1:-2],
    ['.git', '.venv', '__pycache__', 'node_modules', 'archive', 'backup', 'backups']))"""


def _hint(words: list[str]) -> str:
    hay = "(name || chr(10) || coalesce(lower(header), ''))"
    return "(" + " OR ".join(f"contains({hay}, '{w}')" for w in words) + ")"


FILE_CLASSES_SQL = f"""
SELECT snapshot, path,
  suffix IN ('.py', '.ipynb', '.sql', '.md') AS is_code,
  name IN ('config.yaml', 'config.yml', 'params.yaml', 'model_config.yaml', 'feature_config.yaml')
    OR suffix IN ('.yaml', '.yml', '.json') AS is_config,
  suffix = '.log' OR name IN ('train.log', 'eval.log', 'training.log', 'pipeline.log') AS is_log,
  suffix IN ('.csv', '.parquet', '.xlsx') AS is_data,
  name IN ('train.py', 'main.py', 'run.py', 'evaluate.py', 'eval.py', 'run_train.py') AS is_entrypoint,
  suffix IN ('.csv', '.parquet', '.xlsx') AND {_hint(sn.PREDICTION_HINTS)} AS is_prediction,
  suffix IN ('.csv', '.parquet', '.xlsx') AND {_hint(sn.ACTUAL_HINTS)} AS is_actual,
  suffix IN ('.csv', '.parquet', '.xlsx') AND {_hint(sn.METRIC_HINTS)} AS is_metric
FROM {_CLASSES} c
"""

ARTIFACT_STATUS_SQL = f"""
WITH c AS ({FILE_CLASSES_SQL}),
n AS (SELECT s.snapshot, count(CASE WHEN c.is_prediction THEN 1 END) AS p, count(CASE WHEN c.is_actual THEN 1 END) AS a,
  count(CASE WHEN c.is_log THEN 1 END) AS l FROM (SELECT DISTINCT snapshot FROM repo_files) s LEFT JOIN c ON c.snapshot = s.snapshot
  GROUP BY s.snapshot)
SELECT snapshot, p AS prediction_files, CASE p WHEN 0 THEN 'missing' WHEN 1 THEN 'high' ELSE 'ambiguous' END AS prediction_status,
  a AS actual_files, CASE a WHEN 0 THEN 'missing' WHEN 1 THEN 'high' ELSE 'ambiguous' END AS actual_status,
  l AS log_files, CASE l WHEN 0 THEN 'missing' WHEN 1 THEN 'high' ELSE 'ambiguous' END AS log_status,
  CASE WHEN p = 1 AND a = 1 THEN 'full' ELSE 'diagnostic' END AS mode FROM n
"""

FILE_MANIFEST_SQL = f"""
WITH k AS (SELECT snapshot, path, size_bytes, sha256 FROM {_FILES} f
  WHERE (path IN ('src', 'configs', 'scripts') OR path LIKE 'src/%' OR path LIKE 'configs/%' OR path LIKE 'scripts/%')
    AND NOT list_has_any(string_split(path, '/')[1:-2], ['__pycache__', '.venv', 'archive']) AND NOT suffix(path, '.pyc'))
SELECT *, count(*) OVER (PARTITION BY snapshot) AS files, sum(size_bytes) OVER (PARTITION BY snapshot) AS total_bytes FROM k
"""

MANIFEST_DIFF_SQL = f"""
WITH f AS {_FILES}, r AS (SELECT run_id, baseline_run_id FROM runs WHERE baseline_run_id IS NOT NULL),
n AS (SELECT r.run_id, f.path, f.sha256 FROM r JOIN f ON f.snapshot = r.run_id),
o AS (SELECT r.run_id, f.path, f.sha256 FROM r JOIN f ON f.snapshot = r.baseline_run_id)
SELECT coalesce(n.run_id, o.run_id) AS run_id, coalesce(n.path, o.path) AS path,
  CASE WHEN o.sha256 IS NULL THEN 'A' WHEN n.sha256 IS NULL THEN 'D' ELSE 'M' END AS change,
  o.sha256 AS old_sha256, n.sha256 AS new_sha256
FROM n FULL OUTER JOIN o ON n.run_id = o.run_id AND n.path = o.path
WHERE o.sha256 IS NULL OR n.sha256 IS NULL OR o.sha256 <> n.sha256
"""

PICK_OUTPUTS_SQL = f"""
WITH c AS (SELECT snapshot, path, size_bytes, header,
  CASE WHEN regexp_full_match(regexp_extract(path, '[^/]*$'), '.*_package_detail\\.csv') THEN 1
       WHEN regexp_full_match(regexp_extract(path, '[^/]*$'), '.*\\.csv') THEN 2 END AS pattern_no
  FROM {_FILES} f WHERE regexp_full_match(path, 'output/[^/]+'))
SELECT snapshot, arg_min_null(path, (pattern_no, path)) AS path, CAST(min(pattern_no) AS INTEGER) AS pattern_no,
  arg_min_null(size_bytes, (pattern_no, path)) AS size_bytes, arg_min_null(header, (pattern_no, path)) AS header
FROM c WHERE pattern_no IS NOT NULL GROUP BY snapshot
"""

DATA_REFS_SQL = f"""
SELECT snapshot, path, size_bytes, mtime,
  CASE WHEN header IS NOT NULL THEN sha256(regexp_replace(header, '^\\s+|\\s+$', '', 'g')) END AS header_sha256,
  CASE WHEN header IS NOT NULL THEN string_split(regexp_replace(regexp_replace(header, '^\\s+|\\s+$', '', 'g'), '^\\x{{FEFF}}', ''), ',') END AS columns
FROM {_FILES} f WHERE suffix(path, '.csv')
"""

FAILURE_CLASS_SQL = f"""
SELECT run_id, phase, attempt, status,
  CASE WHEN starts_with(error, 'history_eval_only contract invalid') THEN 'history_eval_contract_error'
       WHEN starts_with(error, 'training command timed out') THEN 'train_timeout'
       WHEN starts_with(error, 'training failed') THEN 'train_error'
       WHEN starts_with(error, 'prediction contract invalid') THEN 'output_contract_error'
       WHEN contains(error, 'timed out') THEN 'metric_timeout'
       WHEN starts_with(error, 'prediction file missing') THEN 'missing_prediction'
       WHEN starts_with(error, 'calculate_metrics.py failed') THEN 'metric_error'
       ELSE 'eval_error' END AS failure_class
FROM {_EVENTS} e WHERE error IS NOT NULL
"""

_FINAL = f"""(SELECT run_id, phase, arg_max_null(attempt, (attempt, started_at)) AS attempt, arg_max_null(status, (attempt, started_at)) AS status,
  arg_max_null(artifacts, (attempt, started_at)) AS artifacts, arg_max_null(started_at, (attempt, started_at)) AS started_at,
  arg_max_null(ended_at, (attempt, started_at)) AS ended_at FROM {_EVENTS} e GROUP BY run_id, phase)"""

MISSING_ARTIFACTS_SQL = f"""
WITH r AS (SELECT * FROM (VALUES {", ".join(f"('{p}', '{a}')" for p, arts in sn.REQUIRED_ARTIFACTS.items() for a in arts)}) t(phase, artifact))
SELECT f.run_id, f.phase, r.artifact, f.status FROM {_FINAL} f JOIN r ON r.phase = f.phase
WHERE NOT list_contains(f.artifacts, r.artifact)
"""

PHASE_STATUS_SQL = f"""
SELECT phase, status, count(*) AS trials, sum(attempt) AS attempts, count(CASE WHEN attempt > 1 THEN 1 END) AS retried,
  avg(CASE WHEN ended_at IS NOT NULL THEN epoch(ended_at) - epoch(started_at) END) AS mean_seconds
FROM {_FINAL} f GROUP BY phase, status
"""

RESUME_PLAN_SQL = f"""
WITH f AS {_FINAL},
o AS (SELECT * FROM (VALUES {", ".join(f"({i}, '{p}')" for i, p in enumerate(ph.PHASE_ORDER, start=1))}) t(pos, phase)),
g AS (SELECT r.run_id, o.pos, o.phase, f.status FROM (SELECT DISTINCT run_id FROM f) r CROSS JOIN o
  LEFT JOIN f ON f.run_id = r.run_id AND f.phase = o.phase),
p AS (SELECT run_id, min(CASE WHEN coalesce(status, '') <> 'completed' THEN pos END) AS rp FROM g GROUP BY run_id)
SELECT p.run_id, o.phase AS resume_phase,
  coalesce((SELECT list(phase ORDER BY pos) FROM o o2 WHERE p.rp IS NULL OR o2.pos < p.rp), []) AS skipped,
  (SELECT status FROM g WHERE g.run_id = p.run_id AND g.pos = p.rp) AS last_status
FROM p LEFT JOIN o ON o.pos = p.rp
"""

MANIFEST_FILTER_SQL = f"""
SELECT snapshot, path,
  CAST(CASE WHEN path = 'src' OR starts_with(path, 'src/') THEN 1
       WHEN regexp_full_match(path, 'configs/.*\\.yaml') THEN 2
       WHEN path = 'scripts/train.py' OR starts_with(path, 'scripts/train.py/') THEN 3
       WHEN path = 'output' OR starts_with(path, 'output/') THEN 4 END AS INTEGER) AS spec_no
FROM {_FILES} f
WHERE path = 'src' OR starts_with(path, 'src/') OR regexp_full_match(path, 'configs/.*\\.yaml')
   OR path = 'scripts/train.py' OR starts_with(path, 'scripts/train.py/') OR path = 'output' OR starts_with(path, 'output/')
"""

CONTRACT_CHECK_SQL = f"""
WITH p AS ({PICK_OUTPUTS_SQL}),
s AS (SELECT DISTINCT snapshot FROM repo_files),
x AS (SELECT s.snapshot, p.path, p.size_bytes, p.header,
  CASE WHEN p.header IS NOT NULL THEN string_split(regexp_replace(p.header, '^\\x{{FEFF}}', ''), ',') END AS columns
  FROM s LEFT JOIN p ON p.snapshot = s.snapshot)
SELECT snapshot, path,
  CASE WHEN path IS NULL THEN 'missing_file'
       WHEN size_bytes > 1000000000 THEN 'too_large'
       WHEN header IS NULL OR header = '' THEN 'no_header'
       WHEN NOT list_contains(columns, 'split') THEN 'no_split_column'
       WHEN (list_has_any(columns, ['true_pos_cnt', 'true_real_qty_sum', 'actual', 'y_true'])
             AND list_has_any(columns, ['pred_pos_cnt', 'pred_real_qty_sum', 'prediction', 'y_pred']))
         OR list_has_all(columns, ['true_pos_cnt', 'error_pos_cnt', 'abs_error_pos_cnt'])
         OR list_has_all(columns, ['true_real_qty_sum', 'error', 'abs_error']) THEN 'ok'
       ELSE 'no_metric_columns' END AS verdict,
  columns
FROM x
"""

PUBLISH_PREVIEW_SQL = """
WITH f AS (SELECT snapshot, path, arg_max(sha256, (mtime, sha256)) AS sha FROM (SELECT *  REPLACE (regexp_replace(path, '^\\./', '') AS path) FROM repo_files) x
  WHERE (starts_with(path, 'src/') OR path = 'requirements.txt') AND NOT contains(path, '__pycache__') AND NOT ends_with(path, '.pyc') GROUP BY snapshot, path),
c AS (SELECT run_id, baseline_run_id FROM runs WHERE baseline_run_id IS NOT NULL),
n AS (SELECT run_id, path, sha FROM c JOIN f ON snapshot = run_id),
o AS (SELECT run_id, path, sha FROM c JOIN f ON snapshot = baseline_run_id),
d AS (SELECT coalesce(n.run_id, o.run_id) AS run_id, coalesce(n.path, o.path) AS path, CASE WHEN o.sha IS NULL THEN 'A' WHEN n.sha IS NULL THEN 'D' ELSE 'M' END AS mark
  FROM n FULL JOIN o ON n.run_id = o.run_id AND n.path = o.path WHERE n.sha IS DISTINCT FROM o.sha)
SELECT c.run_id, c.baseline_run_id, count(*) FILTER (mark = 'A') AS added, count(*) FILTER (mark = 'M') AS changed, count(*) FILTER (mark = 'D') AS removed,
  coalesce(list(mark || ' ' || path ORDER BY path) FILTER (mark IS NOT NULL), []) AS changes FROM c LEFT JOIN d ON d.run_id = c.run_id GROUP BY ALL
"""

_EXCEPTION = "^(" + "|".join(EXCEPTION_NAMES) + ")"

FAILURE_CAUSES_SQL = f"""
WITH e AS (SELECT DISTINCT ON (run_id, phase, attempt) *, max(CASE WHEN status = 'completed' THEN attempt END) OVER (PARTITION BY run_id, phase) AS done FROM phase_events),
l AS (SELECT *, list_transform(string_split(error, chr(10)), lambda x: {sqltext.strip('x')}) AS lines FROM e WHERE error IS NOT NULL),
c AS (SELECT *, regexp_replace(regexp_replace(coalesce(list_filter(lines, lambda x: regexp_matches(x, '{_EXCEPTION}'))[-1], list_filter(lines, lambda x: x <> '')[1], ''),
  '\\s+', ' ', 'g'), '[0-9]+', '#', 'g') AS cause FROM l),
t AS (SELECT phase, cause, run_id, count(*) AS n, coalesce(max(done) > max(attempt), false) AS cured, sum(coalesce(epoch_us(ended_at) - epoch_us(started_at), 0) / 1e6) AS lost,
  min(started_at) AS a, max(started_at) AS b FROM c GROUP BY phase, cause, run_id)
SELECT phase, cause, CAST(sum(n) AS BIGINT) AS failures, count(*) AS trials, count(*) FILTER (cured) AS cured, sum(lost) AS lost_seconds, min(a) AS first_seen, max(b) AS last_seen
FROM t GROUP BY phase, cause
"""
