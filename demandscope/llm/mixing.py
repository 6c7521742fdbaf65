"""Mixing sources to target weights by weighted fair queueing.

Documents of a source queue up in a fixed shuffled order, up to a few rounds over the
source.  A copy's virtual finish time is the number of words that its source has sent
up to and including it, divided by the source's target.  All copies are sorted by that time, and the mix
is what fits the total budget: every source reaches its target at about the same moment.

The sort runs in pieces: running totals inside buckets of the shuffled order, then ranges
of virtual time, of which only the one that the budget ends in is sorted row by row.  What comes
out is a cut for each source (full rounds, and the last document of the open round),
so documents with their texts are never shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import cycle

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from demandscope.llm.texts import read, slices, utf8
from demandscope.session import checkpoint_root

ORDER_BITS = 12  # a source's shuffled order is totalled in 2**12 buckets
TIME_RANGES = 1 << 14  # ranges per unit of virtual time; all targets are met near time 1
LATEST = 2.0  # copies after this time share one range


FEW_SOURCES = 100_000  # tables with a row per source are broadcast up to this size
SPACE = np.isin(np.arange(256), [32, *range(9, 14)])


def _count_words(texts: pa.Array) -> pa.Array:
    counts = []
    for run in slices(texts):
        data, ends = utf8(run)
        word = ~SPACE[data]
        begins = word & np.append(True, ~word[:-1])[: len(word)]
        inner = ends[:-1][np.diff(ends) > 0]
        begins[inner] = word[inner]  # a text's first word begins with the text
        counts.append(np.diff(np.append(0, np.cumsum(begins))[ends]))
    return pa.array(np.concatenate(counts) if counts else np.zeros(0, np.int64), pa.int64())


def word_count(text: Column) -> Column:
    """Words between blanks and control spaces; 0 for null."""
    return F.arrow_udf(_count_words, "long")(text)


def share_out(sizes: Sequence[int], weights: Sequence[float], total: float, max_rounds: int) -> list[float]:
    """Split `total` by weight so that no share passes `max_rounds` times its size.

    What a full source can't take goes to the others by weight, until none is above its limit.
    """
    shares = [0.0] * len(sizes)
    weight = float(sum(weights))
    for i in sorted(range(len(sizes)), key=lambda i: max_rounds * sizes[i] / weights[i]):
        shares[i] = min(float(max_rounds * sizes[i]), total * weights[i] / weight)
        total -= shares[i]
        weight -= weights[i]
    return shares


def mix_sources(
    docs: DataFrame,
    *,
    weights: Sequence[float] = (5, 2, 1),
    share: float = 1.0,
    max_rounds: int = 3,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> DataFrame:
    """`docs` with `size` (words), `source_size`, `target` (words) and `copies` (0 to `max_rounds`).

    Sources sorted by code point, null last, take `weights` in turn; the mix holds `share`
    of all words.  Null and empty texts have size 0.  Rows that repeat in id and text
    are taken or left together.  Columns of `docs` with one of the four new names are
    replaced; an empty table stays empty.  The result depends on the rows alone, not on their order.
    """
    spark = docs.sparkSession
    checkpoint_root(spark)
    source, size = F.col(source_col), word_count(F.col(text_col))
    place = F.struct(F.xxhash64(F.col(id_col), F.col(text_col)).alias("h"), F.col(id_col).alias("id"), size.alias("size"))
    rows = docs.select(source.alias("source"), place.alias("place")).checkpoint()

    sizes = sorted(rows.groupBy("source").agg(F.sum("place.size")).collect(), key=lambda r: (r[0] is None, r[0]))
    turn = [w for _, w in zip(sizes, cycle(weights), strict=False)]
    budget = share * sum(r[1] for r in sizes)
    targets = share_out([r[1] for r in sizes], turn, budget, max_rounds)
    spread = F.broadcast if len(sizes) <= FEW_SOURCES else lambda table: table
    queues = spark.createDataFrame(
        [(r[0], r[1], t) for r, t in zip(sizes, targets, strict=True)],
        f"source {docs.schema[source_col].dataType.simpleString()}, source_size long, target double",
    )

    bucket = F.shiftright("place.h", 64 - ORDER_BITS)
    same = lambda a, b: a["source"].eqNullSafe(b["source"])
    rows = rows.withColumn("bucket", bucket)
    sums = rows.groupBy("source", "bucket").agg(F.sum("place.size").alias("n"))
    ahead = Window.partitionBy("source").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    ahead = sums.select("source", "bucket", F.coalesce(F.sum("n").over(ahead), F.lit(0)).alias("ahead"))
    within = Window.partitionBy("source", "bucket").orderBy("place").rowsBetween(Window.unboundedPreceding, 0)
    sent = rows.withColumn("sent", F.sum("place.size").over(within))
    sent = sent.join(ahead, same(sent, ahead) & (sent["bucket"] == ahead["bucket"])).select(sent["source"], "place", (F.col("ahead") + F.col("sent")).alias("sent"))
    copies = sent.join(spread(queues), same(sent, queues)).select(sent["source"], "place", "sent", "source_size", "target")
    copies = copies.where("target > 0").withColumn("round", F.explode(F.sequence(F.lit(0), F.lit(max_rounds - 1))))
    finish = (F.col("round") * F.col("source_size") + F.col("sent")) / F.col("target")
    copies = copies.withColumn("finish", finish)
    copies = copies.withColumn("range", F.floor(F.least("finish", F.lit(LATEST)) * TIME_RANGES)).select("source", "place", "round", "finish", "range")

    left, last = budget, None
    for r in copies.groupBy("range").agg(F.sum("place.size").alias("n")).orderBy("range").collect():
        last = r["range"]
        if r["n"] > left:
            break
        left -= r["n"]
    else:
        last = None if last is None else last + 1
    by_time = Window.orderBy("finish", "source", "round", "place").rowsBetween(Window.unboundedPreceding, 0)
    ending = copies.where(F.col("range") == F.lit(last)).withColumn("n", F.sum("place.size").over(by_time)).where(F.col("n") <= F.lit(left))
    taken = copies.where(F.col("range") < F.lit(last)).unionByName(ending.drop("n"))
    cuts = taken.groupBy("source").agg(F.max(F.struct("round", "place")).alias("cut"))
    cuts = queues.join(cuts, same(queues, cuts), "left").select(queues["source"].alias("_source"), "source_size", "target", "cut")
    cuts = spark.createDataFrame(cuts.collect(), cuts.schema)

    n = F.when(F.col("_cut.cut").isNull(), 0).otherwise(F.col("_cut.cut.round") + (place <= F.col("_cut.cut.place")).cast("int"))
    cuts = cuts.select(F.col("_source"), F.struct("source_size", "target", "cut").alias("_cut"))
    mixed = docs.join(spread(cuts), docs[source_col].eqNullSafe(cuts["_source"]), "left")
    new = {"size": size, "source_size": F.col("_cut.source_size"), "target": F.col("_cut.target"), "copies": n.cast("int")}
    return mixed.select(*[docs[c] for c in docs.columns if c not in new], *[c.alias(k) for k, c in new.items()])


def document_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words the training mix takes from each document when sources weigh 5, 2, 1 in turn."""
    mixed = mix_sources(read(spark, tables_dir, "documents").select("doc_id", "source", "text"))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "source")
