"""Experiment lineage: what each loop kept, rolled back, reversed and where it stands.

The lineage log has one row per decision of a loop (`entry_no` orders them).
Every query here is a grouped aggregate or a window per loop; a loop's log is
short (its length is bounded by the loop's round and rollback limits), so
windows per loop stay small while the number of loops scales out.

As-of lookups (the keep a restore would load, the keep a parent pointer
names) are done as *ordered unions*: the lookup rows and the keep rows are put
in one sequence and a running `max(struct(...))` carries the latest matching
keep forward.  That avoids a non-equi join that would pair every lookup with
every keep of its loop.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from demandscope.functions.parsing import strip_ws

# A keep whose WAPE moved less than this counts as "no improvement".
MIN_WAPE_IMPROVEMENT = 0.005
# Converged after this many latest keeps without improvement.
MAX_ROUNDS_WITHOUT_IMPROVEMENT = 2
# Rollbacks of one round after which a further rollback becomes a reverse.
MAX_ROLLBACKS_PER_ROUND = 3
# Reverses since the last keep after which a further reverse becomes a stop.
MAX_CONSECUTIVE_REVERSES = 2
# WAPE value that marks a failed run.
INVALID_WAPE = 999.0


def distinct_entries(log: DataFrame) -> DataFrame:
    """Exact repeated rows once (rows equal on (loop_id, entry_no) are copies of each other)."""
    return log.dropDuplicates(["loop_id", "entry_no"])


def best_round(log: DataFrame) -> DataFrame:
    cand = log.where((F.col("decision") == "keep") & F.col("wape").isNotNull() & (F.col("wape") < INVALID_WAPE))
    best = F.min_by(F.struct("round", "trial", "wape", "entry_no"), F.struct("wape", "entry_no"))
    return cand.groupBy("loop_id").agg(best.alias("b")).select("loop_id", "b.round", "b.trial", "b.wape", "b.entry_no")


def keep_chain(log: DataFrame) -> DataFrame:
    keeps = log.where(F.col("decision") == "keep")
    w = Window.partitionBy("loop_id").orderBy("round", "entry_no")
    return keeps.select(
        "loop_id",
        F.row_number().over(w).cast("int").alias("position"),
        "round",
        "trial",
        "wape",
        "wape_delta",
        "parent",
        "entry_no",
    )


def rollback_counts(log: DataFrame, limit: int = MAX_ROLLBACKS_PER_ROUND) -> DataFrame:
    return (
        log.where(F.col("decision") == "rollback")
        .groupBy("loop_id", "round")
        .agg(F.count(F.lit(1)).alias("rollbacks"))
        .withColumn("capped", F.col("rollbacks") >= limit)
    )


def convergence(
    log: DataFrame, threshold: float = MIN_WAPE_IMPROVEMENT, max_rounds: int = MAX_ROUNDS_WITHOUT_IMPROVEMENT
) -> DataFrame:
    """Keeps after the latest keep with a significant change, counted backwards; non-keeps are skipped."""
    is_keep = F.col("decision") == "keep"
    big = is_keep & (F.abs(F.col("wape_delta")) >= threshold)
    last_big = log.groupBy("loop_id").agg(F.max(F.when(big, F.col("entry_no"))).alias("_last_big"))
    after = F.col("_last_big").isNull() | (F.col("entry_no") > F.col("_last_big"))
    counted = log.join(last_big, "loop_id").groupBy("loop_id").agg(
        F.sum(F.when(is_keep & after, 1).otherwise(0)).cast("int").alias("rounds_without_improvement")
    )
    return counted.withColumn("converged", F.col("rounds_without_improvement") >= max_rounds)


def reverse_runs(log: DataFrame, limit: int = MAX_CONSECUTIVE_REVERSES) -> DataFrame:
    """Reverses since the last keep (rollbacks and stops between do not reset), and the largest such streak."""
    w = Window.partitionBy("loop_id").orderBy("entry_no")
    seg = log.withColumn(
        "_seg", F.sum(F.when(F.col("decision") == "keep", 1).otherwise(0)).over(w.rowsBetween(Window.unboundedPreceding, 0))
    )
    per_seg = seg.groupBy("loop_id", "_seg").agg(
        F.sum(F.when(F.col("decision") == "reverse", 1).otherwise(0)).alias("_rev")
    )
    out = per_seg.groupBy("loop_id").agg(
        F.max_by("_rev", "_seg").cast("int").alias("consecutive_reverses"),
        F.max("_rev").cast("int").alias("max_streak"),
    )
    return out.select(
        "loop_id", "consecutive_reverses", (F.col("consecutive_reverses") < limit).alias("can_reverse"), "max_streak"
    )


def recent_history(log: DataFrame, n_excluded: int = 5, n_supplements: int = 3) -> DataFrame:
    """Last five reversed trials and last three non-empty reviewer supplements per loop, oldest first."""
    loops = log.select("loop_id").distinct()
    w = Window.partitionBy("loop_id").orderBy(F.col("entry_no").desc())
    rev = log.where(F.col("decision") == "reverse").withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= n_excluded)
    rev = rev.groupBy("loop_id").agg(F.array_sort(F.collect_list(F.struct("entry_no", "trial"))).alias("_x"))
    sup = log.withColumn("_s", strip_ws("human_supplement")).where(F.col("_s").isNotNull() & (F.col("_s") != ""))
    sup = sup.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= n_supplements)
    sup = sup.groupBy("loop_id").agg(F.array_sort(F.collect_list(F.struct("entry_no", "_s"))).alias("_y"))
    empty = F.array().cast("array<string>")
    return loops.join(rev, "loop_id", "left").join(sup, "loop_id", "left").select(
        "loop_id",
        F.coalesce(F.transform("_x", lambda s: s["trial"]), empty).alias("excluded"),
        F.coalesce(F.transform("_y", lambda s: s["_s"]), empty).alias("supplements"),
    )


def restore_points(log: DataFrame) -> DataFrame:
    """For each (loop, round) reached: the keep with exactly that round (first logged),
    else the last logged keep with a round not above it."""
    keeps = log.where(F.col("decision") == "keep")
    targets = log.select("loop_id", F.col("round").alias("target_round")).distinct()
    exact = keeps.groupBy("loop_id", "round").agg(
        F.min_by(F.struct("round", "trial", "wape", "entry_no"), "entry_no").alias("_exact")
    ).withColumnRenamed("round", "target_round")
    # Ordered union: keeps sort before targets of the same round, so the running
    # max over (entry_no, ...) sees exactly the keeps with round <= target.
    seq = keeps.select(
        "loop_id",
        F.col("round").alias("_r"),
        F.lit(0).alias("_kind"),
        F.struct("entry_no", "round", "trial", "wape").alias("_k"),
    ).unionByName(
        targets.select("loop_id", F.col("target_round").alias("_r"), F.lit(1).alias("_kind"), F.lit(None).cast(
            "struct<entry_no:int,round:int,trial:string,wape:double>").alias("_k"))
    )
    w = Window.partitionBy("loop_id").orderBy("_r", "_kind").rowsBetween(Window.unboundedPreceding, 0)
    asof = seq.withColumn("_last", F.max("_k").over(w)).where(F.col("_kind") == 1).select(
        "loop_id", F.col("_r").alias("target_round"), "_last"
    )
    out = targets.join(exact, ["loop_id", "target_round"], "left").join(asof, ["loop_id", "target_round"], "left")
    last = F.when(
        F.col("_last").isNotNull(),
        F.struct(
            F.col("_last.round").alias("round"),
            F.col("_last.trial").alias("trial"),
            F.col("_last.wape").alias("wape"),
            F.col("_last.entry_no").alias("entry_no"),
        ),
    )
    pick = F.coalesce(F.col("_exact"), last)
    return out.select(
        "loop_id",
        "target_round",
        pick.isNotNull().alias("found"),
        pick["round"].alias("restore_round"),
        pick["trial"].alias("trial"),
        pick["wape"].alias("wape"),
        pick["entry_no"].alias("entry_no"),
    )


def lineage_edges(log: DataFrame) -> DataFrame:
    """Parent pointers as edges; the parent's trial is the latest keep of that round logged before the child."""
    children = log.where(F.col("parent").isNotNull())
    keeps = log.where(F.col("decision") == "keep")
    seq = keeps.select(
        "loop_id",
        F.col("round").alias("_r"),
        "entry_no",
        F.lit(1).alias("_kind"),
        F.struct("entry_no", "trial").alias("_k"),
    ).unionByName(
        children.select(
            "loop_id",
            F.col("parent").alias("_r"),
            "entry_no",
            F.lit(0).alias("_kind"),
            F.lit(None).cast("struct<entry_no:int,trial:string>").alias("_k"),
        )
    )
    w = Window.partitionBy("loop_id", "_r").orderBy("entry_no", "_kind").rowsBetween(Window.unboundedPreceding, 0)
    asof = seq.withColumn("_last", F.max("_k").over(w)).where(F.col("_kind") == 0).select(
        "loop_id", "entry_no", F.col("_last.trial").alias("parent_trial")
    )
    return children.join(asof, ["loop_id", "entry_no"], "left").select(
        "loop_id",
        "entry_no",
        F.col("round").alias("child_round"),
        F.col("parent").alias("parent_round"),
        "decision",
        F.col("trial").alias("child_trial"),
        "parent_trial",
    )


def loop_state(log: DataFrame) -> DataFrame:
    """Current state of every loop derived from its whole log."""
    keep = F.col("decision") == "keep"
    last_keep = log.groupBy("loop_id").agg(
        F.max_by(F.struct("round", "trial"), F.when(keep, F.col("entry_no"))).alias("_lk"),
        F.max(F.when(keep, F.col("entry_no"))).alias("_lk_no"),
        F.count(F.lit(1)).alias("entries"),
        F.max_by("decision", "entry_no").alias("last_decision"),
        F.sum(F.when(F.col("decision") == "reverse", 1).otherwise(0)).cast("int").alias("excluded_count"),
    )
    rev_after = log.join(last_keep.select("loop_id", "_lk_no"), "loop_id").groupBy("loop_id").agg(
        F.sum(
            F.when(
                (F.col("decision") == "reverse") & (F.col("_lk_no").isNull() | (F.col("entry_no") > F.col("_lk_no"))), 1
            ).otherwise(0)
        ).cast("int").alias("consecutive_reverses")
    )
    rb = (
        log.where(F.col("decision") == "rollback")
        .groupBy("loop_id", "round")
        .agg(F.count(F.lit(1)).cast("int").alias("_n"))
        .groupBy("loop_id")
        .agg(F.map_from_entries(F.collect_list(F.struct(F.col("round").cast("string"), F.col("_n")))).alias("_rb"))
    )
    empty_map = F.create_map().cast("map<string,int>")
    return (
        last_keep.join(rev_after, "loop_id")
        .join(rb, "loop_id", "left")
        .select(
            "loop_id",
            F.coalesce(F.col("_lk.round"), F.lit(0)).cast("int").alias("current_round"),
            F.col("_lk.trial").alias("baseline_trial"),
            "consecutive_reverses",
            "excluded_count",
            F.coalesce(F.col("_rb"), empty_map).alias("rollback_count"),
            "entries",
            "last_decision",
            (F.col("last_decision") == "stop").alias("stopped"),
        )
    )
