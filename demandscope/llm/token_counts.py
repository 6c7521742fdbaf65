"""Exact token counts of whole texts, with a shortcut for words that are one token.

A sentencepiece BPE model merges characters inside pieces of its vocabulary.  If no
piece runs across the gap between two words, or across a line break, then no merge can
cross there either, so a text may be cut at these places and its parts counted alone.
Many parts are a vocabulary piece that encodes alone as one token.  Both facts are
proven once from the model file, before any text is read; only parts that are not in the
proven table are merged by the tokenizer, each distinct part once per worker.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Callable

import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from demandscope.llm.texts import read, slices

MODEL = "piece_bpe_32k.model"
GAP = "▁"  # sentencepiece writes a blank as this character
MAX_KNOWN = 1_000_000  # parts a worker remembers before it starts afresh
LONG = 100  # characters of a part that isn't worth remembering
# Text that a normalising model would change: double and outer blanks, a ligature, a wide letter.
PROBE = " a  b ﬁ Ａ "

_loaded: dict[str, tuple] = {}  # the model in use by this worker, with the parts that it has counted


def prove_cuts(model: sentencepiece.SentencePieceProcessor) -> str:
    """The pattern that cuts a text into parts that no merge can join.

    Without proof (a piece that spans words or lines, or a model that rewrites text) the
    pattern takes the text as one part, which is slower and just as exact.
    """
    pieces = [model.id_to_piece(i) for i in range(model.get_piece_size())]
    unchanged = "".join(model.encode(PROBE, out_type=str)).startswith(GAP + PROBE.replace(" ", GAP)[:6])
    unchanged = unchanged and model.decode(model.encode(PROBE)) == PROBE
    spans_words = any(re.search(f"[^{GAP}]{GAP}", p) for p in pieces)
    spans_lines = any("\n" in p and len(p) > 1 for p in pieces)
    if unchanged and not spans_words and not spans_lines:
        return f"\n|{GAP}*[^{GAP}\n]+|{GAP}+"
    return r"(?s).+"


def part_counts(model: sentencepiece.SentencePieceProcessor, parts: list[str]) -> list[int]:
    """Tokens of each part alone.

    The tokenizer puts a gap before every text: a part that starts with one drops it
    first, any other is encoded behind a line break, whose two tokens are taken off.
    """
    given = [p[1:] if p.startswith(GAP) else "\n" + p for p in parts]
    alone = len(model.encode("\n"))
    counts = model.encode(given, num_threads=1)
    return [len(c) if p.startswith(GAP) else len(c) - alone for p, c in zip(parts, counts, strict=True)]


def prove_whole_tokens(model: sentencepiece.SentencePieceProcessor) -> dict[str, int]:
    """The vocabulary pieces that encode alone as exactly one token."""
    pieces = [model.id_to_piece(i) for i in range(model.get_piece_size()) if not model.is_control(i) and not model.is_byte(i) and not model.is_unknown(i)]
    pieces = [p for p in pieces if p != GAP]
    whole = {p: 1 for p, n in zip(pieces, part_counts(model, pieces), strict=True) if n == 1}
    # A lone gap and a lone line break cannot be encoded without the gap before every text.
    gap_and_break, line_break = len(model.encode("\n")), len(model.encode("\n\n")) - len(model.encode("\n"))
    return whole | {GAP: gap_and_break - line_break, "\n": line_break}


def _count(shared, digest: str, texts: list[str]) -> list[int]:
    if digest not in _loaded:
        raw, pattern, whole = shared.value
        _loaded.clear()
        _loaded[digest] = (sentencepiece.SentencePieceProcessor(model_proto=raw), re.compile(pattern).findall, whole, dict(whole))
    model, cut, whole, known = _loaded[digest]
    parts = [cut(GAP + t.replace(" ", GAP)) if t else [] for t in texts]
    unknown = list(set().union(*parts).difference(known))
    if len(known) + len(unknown) > MAX_KNOWN:
        known.clear()
        known.update(whole)
        unknown = list(set().union(*parts).difference(known))
    known.update(zip(unknown, part_counts(model, unknown), strict=True))
    counts = [sum(map(known.__getitem__, p)) for p in parts]
    for part in unknown:
        if len(part) > LONG:
            del known[part]
    return counts


def token_counter(spark: SparkSession, model_file: str) -> Callable[[Column], Column]:
    """A column function: the number of tokens of a text under the model in `model_file`.

    The file is read where this is called and travels to the workers with its proven
    table (both bounded by the vocabulary).  Counts equal those of the tokenizer on the
    whole text, without begin, end or other added tokens; null and empty texts have 0.
    """
    with open(model_file, "rb") as f:
        raw = f.read()
    model = sentencepiece.SentencePieceProcessor(model_proto=raw)
    digest = hashlib.sha256(raw).hexdigest()
    shared = spark.sparkContext.broadcast((raw, prove_cuts(model), prove_whole_tokens(model)))

    @F.arrow_udf("long")
    def n_tokens(texts: pa.Array) -> pa.Array:
        counts: list[int] = []
        for run in slices(texts):
            counts += _count(shared, digest, run.to_pylist())
        return pa.array(counts, pa.int64())

    return n_tokens


def count_tokens(docs: DataFrame, model_file: str, *, limit: int = 4096, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: its id, `n_bytes` (UTF-8), `n_tokens` and whether that is over `limit`.

    Null texts count as empty.  Repeated rows give repeated results, an empty table none;
    other columns are not read.
    """
    counted = token_counter(docs.sparkSession, model_file)
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(F.col(id_col), F.octet_length(text).cast("long").alias("n_bytes"), counted(text).alias("n_tokens"))
    return rows.withColumn("over_limit", F.col("n_tokens") > limit)


def document_tokens(spark: SparkSession, tables_dir: str, model_dir: str | None = None) -> DataFrame:
    """Token counts of all documents, to budget training and to find texts over the context length."""
    model_dir = model_dir or os.environ["TOKENIZER_DIR"]
    return count_tokens(read(spark, tables_dir, "documents"), os.path.join(model_dir, MODEL))
