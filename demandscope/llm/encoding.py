"""Token ids of whole texts with the place of every token in the original bytes.

A sentencepiece model rewrites a text before it cuts it: its character map replaces the
longest entry that starts at each place, and blanks become gap characters.  Here that step
runs on its own and notes for every character of the rewritten text where it came from.  The
tokenizer then cuts the rewritten text, with its own rewriting off, and each token's
length leads through those notes back to a range of the original UTF-8 bytes.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from demandscope.llm.texts import read, slices

MODEL = "piece_bpe_32k.model"
GAP = "▁"  # sentencepiece writes a blank as this character
RUN_BYTES = 1 << 20
# A model file is a protocol buffer, in which a later field overrides an earlier one. These bytes say, in the
# rewriting settings (field 3): no character map (2), no gap before a text (3), keep all blanks (4) as blanks (5).
NO_REWRITING = bytes([3 << 3 | 2, 8, 2 << 3 | 2, 0, 3 << 3, 0, 4 << 3, 0, 5 << 3, 0])
ENCODED = pa.struct([("ids", pa.list_(pa.int32())), ("bounds", pa.list_(pa.int32())), ("decoded", pa.string())])

_loaded: dict[str, Tokenizer] = {}  # the model in use by this worker


def utf8_sizes(codes: np.ndarray) -> np.ndarray:
    """The UTF-8 bytes of each code point."""
    return 1 + (codes > 0x7F) + (codes > 0x7FF) + (codes > 0xFFFF).astype(np.int64)


def code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)


class Tokenizer:
    """A model with its character map and settings read out of the model file."""

    def __init__(self, raw: bytes):
        rewriting = sentencepiece.SentencePieceNormalizer(model_proto=raw)
        try:
            self.map = dict(rewriting.decompile())
        except RuntimeError:  # the model has no character map
            self.map = {}
        self.longest = max(map(len, self.map), default=0)
        self.starts = np.zeros(0x110000 if self.map else 0, bool)
        self.starts[[ord(k[0]) for k in self.map]] = True
        self.prefix = rewriting.normalize("a") != "a"
        self.single_blanks = "  " not in rewriting.normalize("a  b").replace(GAP, " ")
        self.whole = sentencepiece.SentencePieceProcessor(model_proto=raw)
        self.plain = sentencepiece.SentencePieceProcessor(model_proto=raw + NO_REWRITING)
        pieces = range(self.plain.get_piece_size())
        # A token for a raw byte covers one byte; an unknown one covers what it replaces, so it has no fixed size.
        self.sizes = np.array([1 if self.plain.is_byte(i) else len(self.plain.id_to_piece(i).encode()) for i in pieces])
        self.unknown = self.plain.unk_id()
        probe = " a  b ﬁ Ａ ガ "
        if self.plain.encode(self.rewrite(probe)[0]) != self.whole.encode(probe):
            raise ValueError("the model rewrites texts in a way that is not supported")

    def replace(self, text: str) -> tuple[str, np.ndarray]:
        """`text` with the longest map entry at each place replaced, and the source byte of each character."""
        codes = code_points(text)
        offsets = np.cumsum(utf8_sizes(codes)) - utf8_sizes(codes)
        if not self.map:
            return text, offsets
        out, origin, done = [], [], 0
        for at in np.flatnonzero(self.starts[codes]).tolist():
            if at < done:
                continue
            length = next((n for n in range(self.longest, 0, -1) if text[at : at + n] in self.map and at + n <= len(text)), 0)
            if length:
                new = self.map[text[at : at + length]]
                out += [text[done:at], new]
                origin += [offsets[done:at], np.full(len(new), offsets[at])]
                done = at + length
        return "".join([*out, text[done:]]), np.concatenate([*origin, offsets[done:]])

    def rewrite(self, text: str) -> tuple[str, np.ndarray]:
        """The text as the model cuts it, and the source byte of each of its UTF-8 bytes and of its end."""
        new, origin = self.replace(text)
        end = len(text.encode())
        if self.single_blanks and new:
            blank = code_points(new) == 32
            keep = ~(blank & np.append(True, blank[:-1]))
            last = np.flatnonzero(~blank)
            stop = last[-1] + 1 if len(last) else 0
            end = int(origin[stop]) if stop < len(origin) else end
            keep[stop:] = False
            new, origin = "".join(np.array(list(new), object)[keep]), origin[keep]
        if self.prefix and new:
            new, origin = " " + new, np.append(origin[:1], origin)
        new = new.replace(" ", GAP)
        return new, np.append(np.repeat(origin, utf8_sizes(code_points(new))), end)

    def encode(self, texts: list[str]) -> list[tuple[np.ndarray, np.ndarray]]:
        """For each text its token ids, and the source bytes where tokens start, with the last one's end.

        Neither has the tokens for begin and end.  The bytes of one character share its start,
        so of the tokens that spell it only the last covers it.
        """
        rewritten = [self.rewrite(t) for t in texts]
        found = self.plain.encode([t for t, _ in rewritten], return_type="numpy", num_threads=1)
        out = []
        for (new, origin), ids in zip(rewritten, found, strict=True):
            sizes = self.sizes[ids]
            if (ids == self.unknown).any():
                sizes = np.array([len(p.encode()) if i == self.unknown else n for i, n, p in zip(ids, sizes, self.plain.encode(new, return_type=str), strict=True)])
            out.append((ids, origin[np.append(0, np.cumsum(sizes))]))
        return out


def encoder(spark: SparkSession, model_file: str) -> Callable[[Column], Column]:
    """A column function: a text's `ids` (begin and end included), its token `bounds` and the text `decoded` from the ids.

    Token i of the text itself, ids[i + 1], covers the bytes from bounds[i] to bounds[i + 1] of the original.
    Null texts count as empty.  Whole texts are encoded, however long; a text's task needs some 50 times its bytes.
    """
    with open(model_file, "rb") as f:
        raw = f.read()
    Tokenizer(raw)  # an unsupported model fails here and not in a task
    digest, shared = hashlib.sha256(raw).hexdigest(), spark.sparkContext.broadcast(raw)

    @F.arrow_udf("struct<ids: array<int>, bounds: array<int>, decoded: string>")
    def encoded(texts: pa.Array) -> pa.Array:
        if digest not in _loaded:
            _loaded.clear()
            _loaded[digest] = Tokenizer(shared.value)
        model = _loaded[digest]
        ends = [i for i in (model.whole.bos_id(), model.whole.eos_id())]
        runs = []
        for run in slices(texts, RUN_BYTES):
            rows = model.encode(run.to_pylist())
            ids = [np.concatenate([ends[:1], i, ends[1:]]).astype(np.int32) for i, _ in rows]
            decoded = pa.array(model.whole.decode(ids, num_threads=1), pa.string())
            runs.append(pa.StructArray.from_arrays([_lists(ids), _lists([b for _, b in rows]), decoded], ["ids", "bounds", "decoded"]))
        return pa.concat_arrays(runs) if runs else pa.array([], ENCODED)

    return encoded


def _lists(rows: list[np.ndarray]) -> pa.Array:
    offsets = np.append(0, np.cumsum([len(r) for r in rows]))
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(np.concatenate(rows), pa.int32()))


def digests(encoded: pa.Array) -> pa.Array:
    """The number of ids, and SHA-256 digests of the ids as little-endian 32-bit integers and of the decoded text."""
    ids, decoded = encoded.field("ids"), encoded.field("decoded")
    rows = [i.values.to_numpy().astype("<u4").tobytes() for i in ids]
    return pa.StructArray.from_arrays(
        [
            pa.array([len(r) // 4 for r in rows], pa.int64()),
            pa.array([hashlib.sha256(r).hexdigest() for r in rows], pa.string()),
            pa.array([hashlib.sha256(t.as_buffer()).hexdigest() for t in decoded], pa.string()),
        ],
        ["n_tokens", "ids_sha256", "decoded_sha256"],
    )


def encode_texts(docs: DataFrame, model_file: str, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: its id, `ids`, `bounds` and `decoded` as `encoder` gives them.

    Repeated rows give repeated results, an empty table none; other columns are not read.
    """
    encoded = encoder(docs.sparkSession, model_file)
    return docs.select(F.col(id_col), encoded(F.col(text_col)).alias("_e")).select(id_col, "_e.ids", "_e.bounds", "_e.decoded")


def document_encodings(spark: SparkSession, tables_dir: str, model_dir: str | None = None) -> DataFrame:
    """Digests of all documents' token ids and of the texts they decode to, to compare an encoded corpus with its source."""
    encoded = encoder(spark, os.path.join(model_dir or os.environ["TOKENIZER_DIR"], MODEL))
    digest = F.arrow_udf(digests, "struct<n_tokens: long, ids_sha256: string, decoded_sha256: string>")
    rows = read(spark, tables_dir, "documents").select("doc_id", digest(encoded(F.col("text"))).alias("d"))
    return rows.select("doc_id", "d.*")
