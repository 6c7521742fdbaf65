"""Text quality as perplexity under an interpolated modified Kneser-Ney model of trusted text.

The model has all word pairs of the trusted texts.  Rare words count as one word, which a small
model of characters spells out.  Pairs are counted in shards.  Documents send their pairs to the shards in compact
form, get back what knowing these pairs is worth, and add it to what single words say.  A document passes if
its perplexity is not above a high quantile of the trusted documents in its language, and each of those is
judged without its own pairs.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from demandscope.llm.texts import read, slices
from demandscope.session import checkpoint_root

SYMBOLS = 64
QUANTILE = 0.97  # of trusted documents, by language
RARE = 2.0**-18  # a word below this part of all trusted words is rare, so at most 2**18 words are not
PLACES = 20  # bits of a word's number in a pair
RUN_BYTES = 4 << 20
HELD = 4_000_000  # pairs that a task holds before it adds up equal ones
SENT_IDS = 1_000_000  # trusted ids that may travel to the texts, some 50 MB
WORDS = re.compile(r"\w+|[^\w\s]")


@lru_cache(1)
def _symbols() -> np.ndarray:
    """The kind of every character: each small Latin letter and each ASCII sign is one, capitals share one."""
    table = np.empty(0x110000, np.uint32)
    codes = np.arange(len(table), dtype=np.uint32)
    table[:] = 56 + codes % 8  # all other characters, by the last bits of their codes
    table[65:91], table[48:58] = 26, 27
    table[97:123] = np.arange(26)
    signs = [i for i in range(33, 127) if not chr(i).isalnum()]
    table[signs] = [30 + i % 26 for i in range(len(signs))]
    table[:33], table[10] = 28, 29
    return table


def trigrams(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """For each text's trigrams the text's number and the trigram's, two gaps before the text included."""
    codes = np.frombuffer("".join("  " + t for t in texts).encode("utf-32-le"), np.uint32)
    kinds = _symbols()[codes].astype(np.int64)
    sizes = np.array([len(t) for t in texts], np.int64)
    ends = np.cumsum(sizes + 2)
    last = np.arange(len(codes)) - np.repeat(ends - sizes - 2, sizes + 2) >= 2
    at = np.flatnonzero(last)
    return np.repeat(np.arange(len(texts)), sizes), (kinds[at - 2] * SYMBOLS + kinds[at - 1]) * SYMBOLS + kinds[at]


def spell(words: list[str], logs: np.ndarray) -> np.ndarray:
    """Log probability of each word by its characters, its end included."""
    of, trigram = trigrams([w + " " for w in words])
    return np.bincount(of, logs[trigram], len(words))


def discounts(n1: float, n2: float, n3: float, n4: float) -> np.ndarray:
    """What to take from counts of 0, 1, 2 and more, from how many n-grams were seen once to four times."""
    n1, n2, n3, n4 = (max(1.0, float(n)) for n in (n1, n2, n3, n4))
    y = n1 / (n1 + 2 * n2)
    return np.clip([0, 1 - 2 * y * n2 / n1, 2 - 3 * y * n3 / n2, 3 - 4 * y * n4 / n3], [0, 0.1, 0.2, 0.3], [0, 1, 2, 3])


def _interpolate(counts: np.ndarray, lower: np.ndarray) -> np.ndarray:
    """Probabilities of the last symbol given those before: discounted counts plus the lower order's share."""
    discount = discounts(*((counts == k).sum() for k in (1, 2, 3, 4)))[np.minimum(counts, 3)]
    total = counts.sum(axis=-1, keepdims=True)
    share = np.divide(discount.sum(axis=-1, keepdims=True), total, out=np.ones(total.shape), where=total > 0)
    return np.divide(counts - discount, total, out=np.zeros(counts.shape), where=total > 0) + share * lower


def kneser_ney(counts: np.ndarray) -> np.ndarray:
    """Log probabilities of all trigrams from a cube of trigram counts.

    Lower orders count the different symbols before an n-gram, not its occurrences.
    """
    pairs = (counts > 0).sum(axis=0)
    singles = (pairs > 0).sum(axis=0)
    single = _interpolate(singles, np.full(SYMBOLS, 1 / SYMBOLS))
    return np.log(_interpolate(counts, _interpolate(pairs, single)[None]))


class Model(NamedTuple):
    """What all tasks know: an entry for each of the at most 2**18 common words in order of hash, and one for all rare words."""

    hashes: np.ndarray
    spelling: np.ndarray  # log probabilities of character trigrams
    single: np.ndarray  # probability of each word after an unknown pair
    total: np.ndarray  # how often each word has a word after it
    left: np.ndarray  # the part of its followers that is kept for unknown pairs
    discounts: np.ndarray
    spare: np.ndarray  # occurrences that each word can lose and still be common; below 0 where two texts alone have it


def _tokens(texts: list[str]) -> tuple[list[str], np.ndarray, np.ndarray]:
    """The different words of some texts, the words in order as numbers, and each text's count.

    Every text starts and ends with an empty word.
    """
    found = [["", *WORDS.findall(t), ""] for t in texts]
    codes, words = pd.factorize(np.array([w for f in found for w in f], object))
    return list(words), codes.astype(np.int64), np.array([len(f) for f in found], np.int64)


def _hashes(words: list[str]) -> np.ndarray:
    return np.array([xxhash.xxh64_intdigest(w) for w in words], np.uint64)


def _places(words: list[str], hashes: np.ndarray) -> np.ndarray:
    """Each word's place among the common ones; rare words share the place after them."""
    own = _hashes(words)
    at = np.minimum(np.searchsorted(hashes, own), len(hashes) - 1)
    return np.where(hashes[at] == own, at, len(hashes))


def _pairs(place: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each pair of neighbours within a text as one number, and the number of its text."""
    inside = np.ones(len(place), bool)
    inside[np.cumsum(sizes) - 1] = False
    at = np.flatnonzero(inside)
    return place[at] << PLACES | place[at + 1], np.repeat(np.arange(len(sizes)), sizes - 1)


def _by_shard(pairs: np.ndarray, shards: int) -> Iterator[tuple[int, np.ndarray]]:
    """Each shard with the places of its pairs, in order of pair."""
    shard = ((pairs.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(40)).astype(np.int64) % shards
    order = np.lexsort([pairs, shard])
    ends = np.cumsum(np.bincount(shard, minlength=shards))
    yield from ((s, order[start:end]) for s, (start, end) in enumerate(zip([0, *ends[:-1]], ends, strict=True)) if end > start)


def pack(*columns: np.ndarray) -> bytes:
    """Whole numbers in few bytes: the first column ascends and is kept as differences, and bytes of equal weight stand together."""
    columns = (np.diff(columns[0], prepend=0), *columns[1:])
    return pa.compress(b"".join(np.ascontiguousarray(c, "<i8").view(np.uint8).reshape(-1, 8).T.tobytes() for c in columns), "zstd", asbytes=True)


def unpack(packed: bytes, length: int, columns: int) -> list[np.ndarray]:
    data = np.frombuffer(pa.decompress(packed, columns * length * 8, "zstd", asbytes=True), np.uint8).reshape(columns, 8, length)
    first, *rest = (np.ascontiguousarray(c.T).view("<i8").ravel() for c in data)
    return [np.cumsum(first), *rest]


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for run in slices(batch.column(0), RUN_BYTES):
            words, codes, sizes = _tokens(run.to_pylist())
            texts = np.unique(np.repeat(np.arange(len(sizes)), sizes) * len(words) + codes) % len(words)
            yield pa.RecordBatch.from_arrays([pa.array(words, pa.string()), *(pa.array(np.bincount(c, minlength=len(words))) for c in (codes, texts))], ["word", "n", "texts"])


def _count_trigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = np.zeros(SYMBOLS**3)
    for batch in batches:
        of, trigram = trigrams([w + " " for w in batch.column(0).to_pylist()])
        total += np.bincount(trigram, batch.column(1).to_numpy()[of], len(total))
    seen = np.flatnonzero(total)
    yield pa.RecordBatch.from_arrays([pa.array(seen.astype(np.int32)), pa.array(total[seen].astype(np.int64))], ["trigram", "n"])


def spelling(words: DataFrame) -> np.ndarray:
    """Log probabilities of the 64**3 possible trigrams of characters, from counted words (`word`, `n`)."""
    sums = words.select("word", "n").mapInArrow(_count_trigrams, "trigram int, n long").groupBy("trigram").agg(F.sum("n").alias("n")).toPandas()
    counts = np.zeros(SYMBOLS**3, np.int64)
    counts[sums["trigram"].to_numpy()] = sums["n"].to_numpy()
    alike = np.bincount(_symbols()[:0x250], minlength=SYMBOLS)  # Latin characters of a kind, which share its probability
    return (kneser_ney(counts.reshape([SYMBOLS] * 3)) - np.log(alike)).ravel()


def _count_pairs(hashes, shards: int):
    """Packed counts of word pairs by shard."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for run in slices(batch.column(0), RUN_BYTES):
                words, codes, sizes = _tokens(run.to_pylist())
                pairs, n = np.unique(_pairs(_places(words, hashes.value)[codes], sizes)[0], return_counts=True)
                found = [(s, len(at), pack(pairs[at], n[at])) for s, at in _by_shard(pairs, shards)]
                yield pa.RecordBatch.from_pylist([dict(zip(PACKED.names, f, strict=True)) for f in found], PACKED)

    return rows


PACKED = pa.schema([("shard", pa.int32()), ("n", pa.int32()), ("packed", pa.binary())])


def _added(pairs: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    found, of = np.unique(np.concatenate(pairs), return_inverse=True)
    return found, np.bincount(of, np.concatenate(counts), len(found)).astype(np.int64)


def _merge_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each shard from rows that come in order of shard."""
    shard, pairs, counts = None, [], []
    for batch in batches:
        for now, n, packed in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            if now != shard and pairs:
                pairs, counts = _added(pairs, counts)
                yield pa.RecordBatch.from_pylist([{"shard": shard, "n": len(pairs), "packed": pack(pairs, counts)}], PACKED)
                pairs, counts = [], []
            shard = now
            new = unpack(packed, n, 2)
            pairs.append(new[0])
            counts.append(new[1])
            if len(pairs) > 1 and sum(map(len, pairs[1:])) > max(HELD, len(pairs[0])):
                pairs, counts = ([x] for x in _added(pairs, counts))
    if pairs:
        pairs, counts = _added(pairs, counts)
        yield pa.RecordBatch.from_pylist([{"shard": shard, "n": len(pairs), "packed": pack(pairs, counts)}], PACKED)


def _word_sums(size: int):
    """For each word its pairs as first word by count (1 to 4, more), their occurrences, and its pairs as second word."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((7, size), np.int64)
        for batch in batches:
            for n, packed in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist(), strict=True):
                pairs, counts = unpack(packed, n, 2)
                first, second = pairs >> PLACES, pairs & (1 << PLACES) - 1
                np.add.at(sums, (np.minimum(counts, 5) - 1, first), 1)
                sums[5] += np.bincount(first, counts, size).astype(np.int64)
                sums[6] += np.bincount(second, minlength=size)
        seen = np.flatnonzero(sums.any(axis=0))
        yield pa.RecordBatch.from_arrays([pa.array(seen.astype(np.int32)), *(pa.array(s[seen]) for s in sums)], ["word", *SUMS])

    return rows


SUMS = ["n1", "n2", "n3", "n4", "more", "total", "before"]


def train(trusted: DataFrame, shards: int) -> tuple[Model, DataFrame]:
    """The model's common part and its counted pairs (`shard`, `n`, `packed`), from the column `text` of trusted documents.

    A word is common if at least two texts have it and it isn't rare.  The driver holds one number
    of each kind for every common word.
    """
    spark = trusted.sparkSession
    words = trusted.select("text").mapInArrow(_count_words, "word string, n long, texts long").groupBy("word").agg(F.sum("n").alias("n"), F.sum("texts").alias("texts")).checkpoint()
    least = (words.agg(F.sum("n")).first()[0] or 0) * RARE
    common = words.where((F.col("texts") > 1) & (F.col("n") >= least) & (F.col("word") != "")).toPandas()
    hashes = _hashes(["", *common["word"]])
    spare = np.append(np.inf, np.where(common["texts"] > 2, common["n"] - least, -1))
    hashes, order = np.unique(hashes, return_index=True)
    spare, size = spare[order], len(hashes) + 1

    counted = trusted.select("text").mapInArrow(_count_pairs(spark.sparkContext.broadcast(hashes), shards), "shard int, n int, packed binary")
    pairs = counted.repartition("shard").sortWithinPartitions("shard").mapInArrow(_merge_shards, "shard int, n int, packed binary").checkpoint()
    sums = pairs.mapInArrow(_word_sums(size), "word int, " + ", ".join(f"{s} long" for s in SUMS)).groupBy("word").agg(*[F.sum(s).alias(s) for s in SUMS]).toPandas()
    of = {s: np.zeros(size) for s in SUMS}
    for s in SUMS:
        of[s][sums["word"].to_numpy()] = sums[s].to_numpy()
    taken = discounts(*(of[s].sum() for s in SUMS[:4]))
    kept_back = taken[1] * of["n1"] + taken[2] * of["n2"] + taken[3] * (of["n3"] + of["n4"] + of["more"])
    left = np.divide(kept_back, of["total"], out=np.ones(size), where=of["total"] > 0)
    single = _interpolate(of["before"].astype(np.int64), np.full(size, 1 / size))
    return Model(hashes, spelling(words), single, of["total"], left, taken, np.append(spare, np.inf)), pairs


def _ask(model, shards: int, fields: pa.Schema):
    """One row for each document with what its single words say, and its pairs in packed form for each shard."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, chunk = model.value, TaskContext.get().partitionId() << 32
        alone, left = np.log(known.single), np.log(known.left)
        for batch in batches:
            done = 0
            for run in slices(batch.column(3), RUN_BYTES):
                words, codes, sizes = _tokens(run.to_pylist())
                own, texts, n = [batch.column(i).slice(done, len(run)) for i in range(3)], len(run), np.repeat(np.arange(len(run)), sizes)
                judged, rare = own[2].to_numpy(zero_copy_only=False), len(known.hashes)
                place = _places(words, known.hashes)[codes]
                mine = np.flatnonzero(judged[n])  # words that are common only with the text's own help are rare in it
                _, of, times = np.unique(n[mine] << PLACES | place[mine], return_inverse=True, return_counts=True)
                place[mine[times[of] > known.spare[place[mine]]]] = rare
                of, trigram = trigrams([w + " " for w in words])
                spelled = np.bincount(of, known.spelling[trigram], len(words))
                log_p = np.where(place == rare, spelled[codes], 0) + alone[place]
                log_p[np.cumsum(sizes) - sizes] = 0  # nothing comes before the word that starts a text
                pairs, of = _pairs(place, sizes)
                log_p = np.bincount(n, log_p, texts) + np.bincount(of, left[pairs >> PLACES], texts)
                size = np.where(sizes > 2, np.bincount(n, np.array([len(w) + 1 for w in words])[codes], texts), 0.0)
                yield _record(fields, texts, shard=np.arange(texts) % shards, kind=np.full(texts, 2), chunk=np.full(texts, chunk), at=np.arange(texts), id=own[0], lang=own[1], trusted=own[2], log_p=log_p, size=size)

                order = np.lexsort([pairs, of])
                new = np.append(True, (np.diff(pairs[order]) != 0) | (np.diff(of[order]) != 0))[: len(order)]
                pairs, of, times = pairs[order][new], of[order][new], np.diff(np.append(np.flatnonzero(new), len(order)))
                asked = [(s, len(a), pack(pairs[a], of[a], times[a] * 2 + judged[of[a]])) for s, a in _by_shard(pairs, shards)]
                shard, length, packed = zip(*asked, strict=True)
                yield _record(fields, len(asked), shard=shard, kind=[1] * len(asked), chunk=[chunk] * len(asked), at=[texts] * len(asked), n=length, packed=packed)
                chunk, done = chunk + 1, done + texts

    return rows


def _record(fields: pa.Schema, length: int, **columns) -> pa.RecordBatch:
    """A batch with nulls in all columns that aren't given."""
    arrays = []
    for f in fields:
        value = columns.get(f.name)
        arrays.append(pa.nulls(length, f.type) if value is None else value.cast(f.type) if isinstance(value, pa.Array) else pa.array(value, f.type))
    return pa.RecordBatch.from_arrays(arrays, schema=fields)


def _answer(model, fields: pa.Schema):
    """What knowing a shard's pairs adds to each document's log probability; a shard's pairs come before the questions."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, pairs, counts = model.value, np.zeros(1, np.int64) - 1, np.zeros(1, np.int64)
        held = None
        for batch in batches:
            kind = batch.column(1).to_numpy()
            yield batch.filter(pa.array(kind == 2))
            for i in np.flatnonzero(kind < 2).tolist():
                shard, k, chunk, texts, n, packed = (batch.column(f)[i].as_py() for f in ("shard", "kind", "chunk", "at", "n", "packed"))
                if k == 0:
                    (pairs, counts), held = unpack(packed, n, 2), shard
                    continue
                if held != shard:
                    continue  # no trusted text has a pair of this shard
                asked, of, times = unpack(packed, n, 3)
                at = np.minimum(np.searchsorted(pairs, asked), len(pairs) - 1)
                count = np.where(pairs[at] == asked, counts[at], 0) - (times >> 1) * (times & 1)
                hit = np.flatnonzero(count > 0)
                first, second, count = asked[hit] >> PLACES, asked[hit] & (1 << PLACES) - 1, count[hit]
                share = (count - known.discounts[np.minimum(count, 3)]) / known.total[first]
                worth = np.log1p(share / (known.left[first] * known.single[second])) * (times[hit] >> 1)
                yield _record(fields, 1, shard=[shard], kind=[1], chunk=[chunk], packed=[np.bincount(of[hit], worth, texts).tobytes()])

    return rows


def _add_answers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Perplexities of the documents of each chunk, whose rows come before the shards' answers."""
    chunk, documents, total = None, [], None

    def finished() -> pa.RecordBatch:
        rows = pa.Table.from_batches(documents).combine_chunks().to_batches()[0]
        size = rows.column("size").to_numpy()
        with np.errstate(over="ignore"):
            perplexity = np.exp(-(rows.column("log_p").to_numpy() + (0 if total is None else total)) / np.maximum(size, 1))
        return pa.RecordBatch.from_arrays([rows.column("id"), rows.column("lang"), rows.column("trusted"), pa.array(perplexity, mask=size == 0)], ["id", "lang", "trusted", "perplexity"])

    for batch in batches:
        chunks = batch.column(2).to_numpy()
        starts = np.append(0, np.flatnonzero(np.diff(chunks)) + 1)
        for start, end in zip(starts, [*starts[1:], len(chunks)], strict=True):
            if chunks[start] != chunk and documents:
                yield finished()
                documents, total = [], None
            chunk, part = chunks[start], batch.slice(start, end - start)
            own = part.column(1).to_numpy() == 2
            if own.any():
                documents.append(part.filter(pa.array(own)))
            for packed in part.column(10).filter(pa.array(~own)).to_pylist():
                total = np.frombuffer(packed) + (0 if total is None else total)
    if documents:
        yield finished()


def perplexities(docs: DataFrame) -> DataFrame:
    """`id`, `lang`, `trusted` and `perplexity` (by character) of every row of `docs` (`id`, `lang`, `trusted`, `text`).

    Texts without a word have no perplexity.
    """
    spark = docs.sparkSession
    shards = int(spark.conf.get("spark.sql.shuffle.partitions"))
    common, pairs = train(docs.where("trusted"), shards)
    model = spark.sparkContext.broadcast(common)
    kind = docs.schema["id"].dataType.simpleString()
    schema = f"shard int, kind int, chunk long, at int, id {kind}, lang string, trusted boolean, log_p double, size double, n int, packed binary"
    asked = docs.select("id", "lang", "trusted", "text")
    fields = to_arrow_schema(spark.createDataFrame([], schema).schema)
    asked = asked.mapInArrow(_ask(model, shards, fields), schema)
    known = pairs.select("shard", F.lit(0).alias("kind"), "n", "packed")
    both = asked.unionByName(known, allowMissingColumns=True).repartition("shard").sortWithinPartitions("shard", "kind", "chunk")
    answers = both.mapInArrow(_answer(model, fields), schema).repartition("chunk").sortWithinPartitions("chunk", F.desc("kind"), "at", "shard")
    return answers.mapInArrow(_add_answers, f"id {kind}, lang string, trusted boolean, perplexity double")


def judge(docs: DataFrame, trusted_ids: DataFrame, *, quantile: float = QUANTILE, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """Each document's id, language, `perplexity`, `threshold` of its language and whether to `keep` it.

    `trusted_ids` holds the ids of trusted documents.  Every row is judged by its own text, also where ids repeat or are null; a null
    id is never trusted.  Texts without a word have no perplexity and aren't kept.  A language without trusted documents (null is one too)
    has no threshold, and all its texts are kept.  Whole texts count, however long; a task holds about 4 MB of text at once, or one
    longer text, with some 100 times its bytes.  Other columns are not read.
    """
    checkpoint_root(docs.sparkSession)
    good = trusted_ids.select(F.col(id_col).alias("_good")).where("_good is not null").distinct().checkpoint()
    if good.count() <= SENT_IDS:
        good = F.broadcast(good)  # else both sides are shuffled, texts included
    rows = docs.select(F.col(id_col).alias("id"), F.col(lang_col).alias("lang"), F.col(text_col).alias("text"))
    rows = rows.join(good, F.col("id") == F.col("_good"), "left").select("id", "lang", F.col("_good").isNotNull().alias("trusted"), "text")
    scores = perplexities(rows).checkpoint()
    limits = scores.where("trusted").groupBy(F.col("lang").alias("_lang")).agg(F.percentile_approx("perplexity", quantile, 10_000).alias("threshold"))
    scores = scores.join(limits, F.col("lang").eqNullSafe(F.col("_lang")), "left")
    passed = F.col("perplexity").isNotNull() & F.coalesce(F.col("perplexity") <= F.col("threshold"), F.lit(True))
    return scores.select(F.col("id").alias(id_col), F.col("lang").alias(lang_col), "perplexity", "threshold", passed.alias("keep"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents read like the ones labelled as good."""
    good = read(spark, tables_dir, "labels").where("quality = 1")
    return judge(read(spark, tables_dir, "documents"), good)
