"""Fill-in-the-middle examples by piece tables: a text is cut at line ends and its parts are put in another order.

A text is never copied to cut or arrange it. It is described by pieces, each a stretch of an immutable buffer: the
text itself, or the sentinels. Cutting splits a piece, an arrangement is a permutation of pieces, and the inverse
permutation restores the text. Hashes read the pieces one after the other.
"""

from __future__ import annotations

import hashlib
import struct
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightlake.llm.words import slices, text_bytes

#: Which part follows each sentinel, by form: 0 is the prefix, 1 the middle, 2 the suffix.
ORDERS = {"psm": (0, 2, 1), "spm": (2, 0, 1)}
LINE_END = 10
SCHEMA = "doc_id long, n long, form string, prefix_chars long, middle_chars long, output string, output_sha256 string"


@dataclass(frozen=True)
class Piece:
    """A stretch of an immutable buffer."""

    buffer: memoryview
    start: int
    end: int

    def cut(self, *places: int) -> list[Piece]:
        """The pieces between the given places, which count from the start of this one."""
        edges = [self.start, *(self.start + p for p in places), self.end]
        return [Piece(self.buffer, a, b) for a, b in zip(edges, edges[1:])]

    @property
    def bytes(self) -> memoryview:
        return self.buffer[self.start : self.end]

    @property
    def chars(self) -> int:
        """Code points: all bytes but those that continue one."""
        return int(np.count_nonzero((np.frombuffer(self.bytes, np.uint8) & 0xC0) != 0x80))


@dataclass(frozen=True)
class Sentinels:
    """The texts put before prefix, suffix and middle. Each must begin with a character that it holds only once."""

    prefix: str = "<P>"
    suffix: str = "<S>"
    middle: str = "<M>"

    def pieces(self) -> list[Piece]:
        """The sentinels of prefix, middle and suffix as pieces of one buffer."""
        own = [s.encode() for s in (self.prefix, self.middle, self.suffix)]
        return Piece(memoryview(b"".join(own)), 0, sum(map(len, own))).cut(len(own[0]), len(own[0]) + len(own[1]))


def digest(pieces: Iterable[Piece]) -> str:
    made = hashlib.sha256()
    for piece in pieces:
        made.update(piece.bytes)
    return made.hexdigest()


def arrange(parts: list[Piece], marks: list[Piece], form: str) -> list[Piece]:
    """Prefix, middle and suffix in the order of `form`, each behind its sentinel."""
    return [piece for k in ORDERS[form] for piece in (marks[k], parts[k])]


def restore(output: Piece, marks: list[Piece], form: str) -> list[Piece]:
    """The pieces of an arranged text in their first order, without sentinels."""
    held, at, edges = bytes(output.bytes), 0, []
    for k in ORDERS[form]:
        at = held.index(marks[k].bytes, at)
        edges += [at, at + len(marks[k].bytes)]
        at = edges[-1]
    found = output.cut(*edges)[2::2]
    return [found[ORDERS[form].index(k)] for k in range(3)]


def _choices(seed: int, doc: int | None) -> tuple[int, ...]:
    """Four numbers below 2**32 that depend on the seed and the document's id alone."""
    return struct.unpack(">4I", hashlib.sha256(f"{seed}:{'' if doc is None else doc}".encode()).digest()[:16])


def _arranged(seed: int, percent: int, spm_percent: int, sentinels: Sentinels):
    """Arrow function: doc_id, text -> the columns of `SCHEMA`, about a megabyte of text at a time."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        marks = sentinels.pieces()
        for batch in batches:
            data, offsets = text_bytes(batch.column(1))
            docs = batch.column(0).to_pylist()
            for a, b in slices(offsets):
                rows = []
                for k in range(a, b):
                    own = data[offsets[k] : offsets[k + 1]]
                    text = Piece(memoryview(own), 0, len(own))
                    ends = np.flatnonzero(own == LINE_END) + 1
                    if len(own) and own[-1] != LINE_END:
                        ends = np.append(ends, len(own))
                    n, raw = len(ends), own.tobytes()
                    h1, h2, h3, h4 = _choices(seed, docs[k])
                    if not raw or h3 % 100 >= percent or any(bytes(m.bytes) in raw for m in marks):
                        rows.append((docs[k], n, "plain", None, None, raw, digest([text])))
                        continue
                    form = "spm" if h4 % 100 < spm_percent else "psm"
                    first, last = sorted((h1 % (n + 1), h2 % (n + 1)))
                    parts = text.cut(*(int(ends[u - 1]) if u else 0 for u in (first, last)))
                    pieces = arrange(parts, marks, form)
                    rows.append((docs[k], n, form, parts[0].chars, parts[1].chars, b"".join(p.bytes for p in pieces), digest(pieces)))
                columns = list(zip(*rows))
                kinds = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.binary(), pa.string()]
                arrays = [pa.array(c, kind) for c, kind in zip(columns, kinds)]
                arrays[5] = arrays[5].cast(pa.string())
                yield pa.RecordBatch.from_arrays(arrays, names=[c.split()[0] for c in SCHEMA.split(", ")])

    return run


def fill_in_middle(documents: DataFrame, seed: int = 7, percent: int = 100, spm_percent: int = 50, sentinels: Sentinels = Sentinels()) -> DataFrame:
    """One example per row of `documents`: doc_id, n, form, prefix_chars, middle_chars, output, output_sha256.

    A text of n lines is cut at two line ends that depend on the seed and the doc_id. Of all texts, `percent` % are
    arranged, and of these `spm_percent` % with the suffix first (form spm), the others with the prefix first (psm).
    The rest stays as it is (form plain, no lengths), as do empty texts and those that hold a sentinel. A null text
    reads as empty, a null doc_id as an id of no digits. Repeated rows give repeated results, an empty table none, and
    other columns are ignored.
    """
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return texts.mapInArrow(_arranged(seed, percent, spm_percent, sentinels), SCHEMA)


def restored(examples: DataFrame, sentinels: Sentinels = Sentinels()) -> DataFrame:
    """`examples` (output, form, ...) with text, the text that each output was made from, and text_sha256.

    Works from output and form alone. A null output gives an empty text; existing columns text and text_sha256 are replaced.
    """
    examples = examples.drop("text", "text_sha256")
    names = examples.columns
    at, form_at = names.index("output"), names.index("form")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        marks = sentinels.pieces()
        for whole in batches:
            _, offsets = text_bytes(whole.column(at))
            for a, b in slices(offsets):
                batch = whole.slice(a, b - a)
                data, own = text_bytes(batch.column(at))
                texts, hashes = [], []
                for k, form in enumerate(batch.column(form_at).to_pylist()):
                    output = Piece(memoryview(data[own[k] : own[k + 1]]), 0, int(own[k + 1] - own[k]))
                    pieces = restore(output, marks, form) if form in ORDERS else [output]
                    texts.append(b"".join(p.bytes for p in pieces))
                    hashes.append(digest(pieces))
                arrays = [*batch.columns, pa.array(texts, pa.binary()).cast(pa.string()), pa.array(hashes, pa.string())]
                yield pa.RecordBatch.from_arrays(arrays, names=[*names, "text", "text_sha256"])

    fields = ", ".join(f"`{name}` {kind}" for name, kind in examples.dtypes)
    return examples.mapInArrow(run, f"{fields}, text string, text_sha256 string")
