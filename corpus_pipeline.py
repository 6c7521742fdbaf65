"""From raw documents to a training mix, stage by stage.

    python corpus_pipeline.py TABLES_DIR

Toxic documents go, one document of each near-duplicate group stays, long repeated
strings are cut out, documents that hold benchmark items go, and the rest is mixed to source weights.
The folder holds `documents`, `labels` and `benchmark`.  Each stage's result is a
table in the shared folder, so a later stage never computes an earlier one again.
"""

from __future__ import annotations

import sys
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandscope.llm import decontamination, mixing, repeats, simhash, toxicity
from demandscope.llm.texts import WORD, read
from demandscope.session import build_session, computed_once, work_path


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents with a toxicity below a half; null and empty texts count as any text without a match."""
    score = toxicity.document_scorer(spark, docs, tables_dir)
    return docs.where(score(docs["text"]) < 0.5)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One row of each near-duplicate group: the one with the lowest id, null ids last.

    Rows are told apart by id and text together, so a repeated row stays once and a reused id takes no other text along.
    """
    key = F.xxhash64("doc_id", "text")
    row = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", key.alias("key"))
    groups = simhash.near_groups(docs.select(row.alias("row"), "text"), id_col="row")
    first = F.min(F.col("row.key") == F.col("component_id.key")).alias("first")
    # Most rows are the only one with their key and the first of their group; the others are listed.
    listed = computed_once(groups.groupBy(F.col("row.key").alias("_key")).agg(first, F.count("*").alias("times")).where("times > 1 or not first"))
    keyed = docs.withColumn("_key", key)
    once = keyed.join(listed.where("first"), "_key", "left_semi").dropDuplicates(["doc_id", "text"])
    return keyed.join(listed, "_key", "left_anti").unionByName(once).drop("_key")


def cut_repeats(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Texts without the strings of 200 bytes that occur more than once; texts of nothing else go.

    Characters that a cut splits go too, and `n_chars` follows the new text.
    """
    cut, whole = repeats.remove_repeats(docs), F.col("repeats.n_removed") == 0
    # Halves of characters turn into replacement characters first.
    left = F.regexp_replace(F.make_valid_utf8(F.col("repeats.kept").cast("string")), "\uFFFD", "")
    new = {"text": F.when(whole, F.col("text")).otherwise(left), "n_chars": F.when(whole, F.col("n_chars")).otherwise(F.length(left))}
    return cut.where(whole | left.rlike(WORD)).select(*[new.get(c, F.col(c)).alias(c) for c in docs.columns])


def drop_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return decontamination.without_leaks(docs, read(spark, tables_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents of the mix, each with the number of its copies and its source's target."""
    return mixing.mix_sources(docs).where("copies > 0")


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_strings", cut_repeats),
    ("benchmark_leaks", drop_leaks),
    ("source_mix", mix),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to `documents` and return the mix; every stage's table stays under the shared folder."""
    folder = work_path(spark, "corpus", uuid.uuid4().hex)
    docs = read(spark, tables_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs


if __name__ == "__main__":
    run(build_session(), sys.argv[1]).groupBy("source").agg(F.count("*").alias("documents"), F.sum(F.col("size") * F.col("copies")).alias("words")).show(100, False)
