"""Pack tokenized texts into training sequences: first-fit decreasing with a tournament tree of bin capacities.

Texts are tokenized where they lie. Each is cut into full sequences and a rest. The rests are dealt into random
groups of bounded size, and each group is packed by itself, longest first, into the first sequence with room. A
tournament tree over the free space of the group's sequences finds that one in logarithmic time.
"""

from __future__ import annotations

import os
import zlib
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightlake.llm.words import slices, text_bytes

#: Characters of text per group on average: about a thousand sequences.
GROUP_CHARS = 8_000_000
#: Distinct words whose ids one Python worker remembers before it starts anew.
REMEMBERED = 1_000_000
SCHEMA = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long"


class Encoder:
    """Token ids of whole texts, encoding each distinct blank-separated word once.

    Right for tokenizers that never join text across a blank and drop blanks themselves.
    """

    def __init__(self, definition: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self._forget()

    def _forget(self) -> None:
        """Known words by number; the ids of word n are ids[end[n] : end[n + 1]]."""
        self.words: dict[str, int] = {}
        self.ids, self.end = array("I"), array("q", [0])

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in one array, and where each text's begin."""
        lists = pc.split_pattern(pc.replace_substring(texts.fill_null("").cast(pa.large_string()), "\n", " "), " ")
        words = lists.flatten().dictionary_encode()
        distinct = words.dictionary.to_numpy(zero_copy_only=False).tolist()
        new = [w for w in distinct if w not in self.words]
        if len(self.words) + len(new) > REMEMBERED:
            self._forget()
            new = distinct
        for word, made in zip(new, self.tokenizer.encode_batch(new, add_special_tokens=False)):
            self.words[word] = len(self.words)
            self.ids.extend(made.ids)
            self.end.append(len(self.ids))
        number = np.fromiter(map(self.words.__getitem__, distinct), np.int64, len(distinct))
        number = number[words.indices.to_numpy(zero_copy_only=False)]
        # copies, since an array that numpy looks into cannot grow
        known, after = np.array(self.ids, np.uint32), np.array(self.end, np.int64)
        made = after[number + 1] - after[number]
        end = np.concatenate([[0], np.cumsum(made)])
        ids = known[np.arange(end[-1]) + np.repeat(after[number] - end[:-1], made)]
        first = lists.offsets.to_numpy()
        return ids, end[first - first[0]]


@lru_cache(maxsize=1)
def _encoder(definition: str) -> Encoder:
    """The encoder of this Python worker, which keeps its words from task to task."""
    return Encoder(definition)


def _pieces(definition, end: int, size: int, with_ids: bool):
    """Arrow function: doc_id, text -> pieces of at most `size` tokens, all but a text's last one full."""
    names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        encode, last = _encoder(definition.value), np.array([end], "<u4")
        for batch in batches:
            docs = batch.column(0).to_pylist()
            for a, b in slices(text_bytes(batch.column(1))[1]):
                ids, at = encode(batch.column(1).slice(a, b - a))
                rows, parts = [], []
                for doc, first, after in zip(docs[a:b], at, at[1:]):
                    own = np.concatenate([ids[first:after], last])
                    for start in range(0, len(own), size):
                        part = own[start : start + size]
                        rows.append((doc, start, len(part), zlib.crc32(part), len(own)))
                        if with_ids:
                            parts.append(part.astype(np.int32))
                columns = [pa.array([r[k] for r in rows], pa.int64()) for k in range(5)]
                if with_ids:
                    columns.append(pa.array(parts, pa.list_(pa.int32())))
                yield pa.RecordBatch.from_arrays(columns, names=names + ["ids"] * with_ids)

    return run


def first_fit_decreasing(lengths: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The bin and the offset in it of each length, longest first, each in the first bin of `size` with room for it."""
    leaves = 1 << max(0, len(lengths) - 1).bit_length()
    # a node holds the most free space of any bin below it
    free = [size] * (2 * leaves)
    bins, offsets = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    for item in np.argsort(-lengths, kind="stable").tolist():
        need, node = int(lengths[item]), 1
        while node < leaves:
            node *= 2
            if free[node] < need:
                node += 1
        bins[item], offsets[item] = node - leaves, size - free[node]
        free[node] -= need
        while node > 1:
            node //= 2
            free[node] = max(free[2 * node], free[2 * node + 1])
    return bins, offsets


def _packer(size: int):
    """Grouped Arrow function: pieces of one group -> the same with sequence_id and offset."""

    def run(table: pa.Table) -> pa.Table:
        bins, offsets = first_fit_decreasing(table["length"].to_numpy(), size)
        group = table["g"].to_numpy()
        table = table.drop_columns(["g"])
        return table.append_column("sequence_id", pa.array((group << 32) + bins)).append_column("offset", pa.array(offsets))

    return run


def pack(documents: DataFrame, tokenizer: str, end: int = 2, size: int = 4096, with_ids: bool = False) -> DataFrame:
    """One row per piece of a text: doc_id, start, length, ids_crc32, doc_tokens, sequence_id, offset, and ids if asked.

    `tokenizer` is a tokenizer file of the `tokenizers` library, read here and sent to the workers. A text's tokens
    end with `end`; a null or empty text has that one only. A text of over `size` tokens is cut into full sequences
    and a rest. Sequences hold at most `size` tokens, from offset 0 without gaps. Repeated rows are packed each for
    itself, an empty table gives no sequences, and columns other than doc_id and text are ignored.
    """
    with open(tokenizer, encoding="utf-8") as file:
        definition = documents.sparkSession.sparkContext.broadcast(file.read())
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    chars, rows = texts.agg(F.sum(F.octet_length("text")), F.count("*")).first()
    groups = 1 + ((chars or 0) + 8 * rows) // GROUP_CHARS
    schema = SCHEMA + (", ids array<int>" if with_ids else "")
    pieces = texts.mapInArrow(_pieces(definition, end, size, with_ids), schema)
    dealt = pieces.withColumn("g", F.pmod(F.xxhash64("doc_id", "start", "ids_crc32"), F.lit(groups)))
    return dealt.groupBy("g").applyInArrow(_packer(size), f"{schema}, sequence_id long, offset long")
