"""Evaluation of prediction files against files of actual sales, whatever their columns are called.

Every run of a model leaves its predictions in a CSV file (or a folder of part files).  Headers
say which columns hold the prediction, the actual, the date and the keys; they are read before any
data, and all files with the same headers are then scored by one plan, so the number of
plans follows the number of layouts and not that of files.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable
from concurrent.futures import ThreadPoolExecutor
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType
from pyspark.sql.utils import AnalysisException

from demandscope.functions.parsing import number_or_nan, with_fenced_columns
from demandscope.operators import badcases as bc
from demandscope.operators import scenes as sc
from demandscope.operators import scoring as sco
from demandscope.session import stored_once
from demandscope.sources.files import CSV_TEXT, PairLayout, pair_layout, read_csv_strings

# Columns of either file that describe a day or a series further; scene labels use those that are there.
DESCRIBING = ("is_holiday", "is_peak_day", "is_long_tail", "history_days")
LAYOUT_COLUMNS = "run_id string, prediction_column string, actual_column string, date_column string, key_columns array<string>"


class FilePair(NamedTuple):
    """A run's name with the paths of its prediction file and of the file of actuals to score it on."""

    run_id: str
    predictions: str
    actuals: str


class Header(NamedTuple):
    columns: tuple[str, ...]
    files: tuple[str, ...]


def headers(spark: SparkSession, paths: Iterable[str]) -> dict[str, Header | None]:
    """Column names and files of each path, from first lines only; None where there is no file."""

    def read(path: str) -> Header | None:
        try:
            df = read_csv_strings(spark, path)
        except AnalysisException:
            return None
        return Header(tuple(df.columns), tuple(df.inputFiles())) if df.columns else None

    paths = list(dict.fromkeys(paths))
    with ThreadPoolExecutor(8) as pool:
        return dict(zip(paths, pool.map(read, paths), strict=True))


def _read(spark: SparkSession, found: dict[str, Header], names: list[tuple[str, str]], kept: dict[str, str]) -> DataFrame:
    """All rows of the paths in `names` (path, name), which have one header: `name` and the `kept` columns (new name -> header name)."""
    columns = found[names[0][0]].columns
    schema = StructType([StructField(f"c{i}", StringType()) for i in range(len(columns))])
    rows = spark.read.schema(schema).options(**CSV_TEXT).csv(sorted({path for path, _ in names}))
    # As many rows as there are files, which are listed on the driver in any case.
    named = F.broadcast(spark.createDataFrame([(f, name) for path, name in names for f in found[path].files], "_file string, name string"))
    # An empty field is an empty text, also as a key.
    values = [F.coalesce(f"c{columns.index(old)}", F.lit("")).alias(new) for new, old in kept.items()]
    return rows.select(F.input_file_name().alias("_file"), *values).join(named, "_file").drop("_file")


def matched_rows(spark: SparkSession, pairs: list[FilePair], found: dict[str, Header], layout: PairLayout) -> DataFrame:
    """All matches of files that share one layout, as `run_id`, `series`, `ds`, `actual`, `prediction` and describing columns.

    `series` has the texts of all keys but the date, in order of name.  Keys match as text, and every match counts.
    """
    prediction_columns, actual_columns = found[pairs[0].predictions].columns, found[pairs[0].actuals].columns
    keys = {f"k{i}": k for i, k in enumerate(layout.keys)}
    shared = {k.lower(): f"k{i}" for i, k in enumerate(layout.keys)}
    of_actuals = {c.lower(): c for c in actual_columns if c not in layout.keys and c != layout.actual}
    of_predictions = {c.lower(): c for c in prediction_columns if c.lower() not in {*shared, *of_actuals} and c != layout.prediction}
    extra = [{c: held[c] for c in DESCRIBING if c in held} for held in (of_predictions, of_actuals)]
    predictions = _read(spark, found, [(p.predictions, p.run_id) for p in pairs], {**keys, **extra[0], "_p": layout.prediction})
    predictions = predictions.withColumnRenamed("name", "run_id")
    actual_files = {p.actuals for p in pairs}
    actuals = _read(spark, found, [(a, a) for a in actual_files], {**keys, **extra[1], "_a": layout.actual})
    predictions = with_fenced_columns(predictions, {"prediction": number_or_nan("_p")}).drop("_p")
    actuals = with_fenced_columns(actuals, {"actual": number_or_nan("_a")}).drop("_a")
    if len(actual_files) > 1:  # each run meets only its own file of actuals
        wanted = F.broadcast(spark.createDataFrame([(p.run_id, p.actuals) for p in pairs], "run_id string, name string"))
        matches = predictions.join(wanted, "run_id").join(actuals, ["name", *keys])
    else:
        matches = predictions.join(actuals, [*keys])
    day = [F.col(k).alias("ds") for k, old in keys.items() if old == layout.date]
    series = F.array(*[F.col(k) for k, old in keys.items() if old != layout.date]).cast("array<string>")
    flags = [F.col(shared.get(c, c)).alias(c) for c in DESCRIBING if c in shared or c in extra[0] or c in extra[1]]
    return matches.select("run_id", series.alias("series"), *day, "actual", "prediction", *flags)


def evaluate_files(spark: SparkSession, pairs: Iterable[FilePair], output_path: str) -> DataFrame:
    """Score every run's prediction file and write four tables under `output_path`.

    `metrics` has one row per run with the columns found and its metrics, `scenes` the totals of each scene,
    `badcases` the worst rows and the streaks of errors in one direction, and `failures` a reason for each run that could not
    be scored: a missing file or value column, no shared key, no matching row or no row with two numbers.
    All tables are replaced as a whole.  Returns `metrics`; use `require_all_scored` where a failure must stop the job.
    """
    pairs = list(pairs)
    found = headers(spark, [path for p in pairs for path in (p.predictions, p.actuals)])
    failures, groups, layouts = [], defaultdict(list), {}
    for pair in pairs:
        missing = [path for path in (pair.predictions, pair.actuals) if found[path] is None]
        if missing:
            failures.append((pair.run_id, f"no rows at {missing[0]}"))
            continue
        columns = found[pair.predictions].columns, found[pair.actuals].columns
        try:
            layouts[pair.run_id] = pair_layout(*map(list, columns))
        except ValueError as error:
            failures.append((pair.run_id, str(error)))
            continue
        groups[columns].append(pair)

    metrics, scenes, badcases, matched = [], [], [], []
    for group in groups.values():
        layout = layouts[group[0].run_id]
        rows = stored_once(matched_rows(spark, group, found, layout))
        numeric = sco.numeric_pairs(rows)
        errors = sco.with_errors(numeric).drop(*DESCRIBING)
        names = F.array(*[F.lit(k) for k in layout.keys if k != layout.date]).cast("array<string>")
        cases = bc.all_badcases(errors, series=("series",), day="ds" if layout.date else None)
        matched.append(rows.select("run_id").distinct())
        metrics.append(sco.run_metrics(numeric))
        scenes.append(sc.ranked_scenes(sc.scene_totals(rows)))
        badcases.append(cases.withColumn("keys", F.map_from_arrays(names, "series")).drop("series"))

    def union(tables: list[DataFrame], schema: str) -> DataFrame:
        if not tables:
            return spark.createDataFrame([], schema)
        return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), tables)

    described = spark.createDataFrame([(r, x.prediction, x.actual, x.date, list(x.keys)) for r, x in layouts.items()], LAYOUT_COLUMNS)
    scored = union(metrics, "run_id string, wape double, mape double, bias double, mae double, rmse double, rows long")
    described.join(scored, "run_id").write.mode("overwrite").parquet(f"{output_path}/metrics")
    union(scenes, "run_id string, scene string").write.mode("overwrite").parquet(f"{output_path}/scenes")
    union(badcases, "run_id string, badcase_type string").write.mode("overwrite").parquet(f"{output_path}/badcases")
    metrics = spark.read.parquet(f"{output_path}/metrics")
    reason = F.when(F.col("_m"), "no matching row has two numbers").otherwise("no prediction matches an actual")
    unscored = described.select("run_id").join(metrics.select("run_id"), "run_id", "left_anti")
    unscored = unscored.join(union(matched, "run_id string").withColumn("_m", F.lit(True)), "run_id", "left").select("run_id", reason.alias("reason"))
    unscored.unionByName(spark.createDataFrame(failures, "run_id string, reason string")).write.mode("overwrite").parquet(f"{output_path}/failures")
    return metrics


def require_all_scored(spark: SparkSession, output_path: str) -> None:
    """Raise `ValueError` with the first reasons if `evaluate_files` left a failure at `output_path`."""
    failures = spark.read.parquet(f"{output_path}/failures").orderBy("run_id").limit(5).collect()
    if failures:
        raise ValueError("; ".join(f"{r.run_id}: {r.reason}" for r in failures))
