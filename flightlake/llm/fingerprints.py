"""Near-duplicate texts by SimHash fingerprints, found through Golay codewords.

The binary Golay code has one codeword within three bits of every word of 23 bits, so a segment of a fingerprint is
decoded to the number of that codeword. A changed bit leads to one of few other codewords: at most six stand within one
change of a segment. Two segments that differ in two bits have a word between them, one change from either, and
therefore share a codeword.

A fingerprint is cut into three segments. If two fingerprints differ in four bits, the two segments with the fewest
changes have at most two of them. So each pair of segments gives keys: both codewords, with one change at most in
either segment. Fingerprints with a common key are compared bit by bit, and those near enough are linked.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightlake.llm.components import connected_components
from flightlake.llm.sizing import small
from flightlake.llm.words import slices, text_bytes
from flightlake.session import stage

SEED = 42
#: Generator polynomial of the code: x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1.
GENERATOR = 0b110001110101
CHECK_BITS, DATA_BITS = 11, 12
#: Width of each segment, from the lowest bits up.
SEGMENTS = (22, 21, 21)
#: Most bits in which linked fingerprints differ; the keys find no more.
DIFFERENT = 4
#: Fingerprints under one key that one task compares; a longer list is cut into blocks.
BLOCK_ROWS = 16_384
#: Lists up to this length are compared side by side.
SHORT = 8
#: Key rows that one group of lists holds on average.
GROUP_ROWS = 500_000
#: Shingles whose bits are counted at once.
COUNTED = 1 << 16


def _fingerprint(text: bytes, words: int) -> int:
    from xxhash import xxh64_intdigest

    flat = b" ".join(text.lower().split())
    if not flat:
        return 0
    blanks = np.flatnonzero(np.frombuffer(flat, np.uint8) == 32)
    first = [0, *(blanks + 1).tolist()]
    last = [*blanks.tolist(), len(flat)][words - 1 :] or [len(flat)]
    view, ones = memoryview(flat), np.zeros(64, np.int64)
    for a in range(0, len(last), COUNTED):
        own = [xxh64_intdigest(view[s:e], SEED) for s, e in zip(first[a : a + COUNTED], last[a : a + COUNTED])]
        bits = np.unpackbits(np.array(own, "<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(last), bitorder="little").view("<u8")[0])


def _fingerprints(words: int):
    """Arrow function: id, text -> id, fingerprint as a signed number."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = text_bytes(batch.column(1))
            made = np.array([_fingerprint(data[a:b].tobytes(), words) for a, b in zip(offsets, offsets[1:])], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(made.view(np.int64))], names=["id", "print"])

    return run


def fingerprints(documents: DataFrame, words: int = 4) -> DataFrame:
    """id and print (the 64-bit fingerprint) of every row of `documents` (doc_id, text).

    A bit is 1 if it is set in more than half of the hashes of the text's `words`-word shingles, repeats included. A-Z
    are read as a-z, and a text of fewer words is one shingle. Without words the fingerprint is 0.
    """
    texts = documents.select(F.col("doc_id").cast("long").alias("id"), F.col("text").cast("string").alias("text"))
    return texts.mapInArrow(_fingerprints(words), "id long, print long")


def _remainder(word: int) -> int:
    """What is left of a 23-bit word after division by the generator: 0 for codewords, else a name of the error."""
    for bit in range(CHECK_BITS + DATA_BITS - 1, CHECK_BITS - 1, -1):
        if word >> bit & 1:
            word ^= GENERATOR << (bit - CHECK_BITS)
    return word


class Decoder:
    """Numbers of the codewords around segments of `width` bits."""

    def __init__(self, width: int):
        bits = [1 << k for k in range(CHECK_BITS + DATA_BITS)]
        left = [_remainder(b) for b in bits]
        error = np.zeros(1 << CHECK_BITS, np.int64)  # remainder -> the error of up to three bits that leaves it
        for i in range(len(bits)):
            for j in range(i, len(bits)):
                for k in range(j, len(bits)):
                    some = {i, j, k}
                    error[np.bitwise_xor.reduce([left[x] for x in some])] = sum(bits[x] for x in some)
        self.bits, self.left, self.error = bits[:width], np.array(left), error

    def remainders(self, segments: np.ndarray) -> np.ndarray:
        out = np.zeros(len(segments), np.int64)
        for k in range(len(self.bits)):
            out ^= np.where(segments >> k & 1, self.left[k], 0)
        return out

    def numbers(self, segments: np.ndarray) -> np.ndarray:
        """(segments, 1 + width): the codeword of each segment, and those after a change of each of its bits."""
        left = self.remainders(segments)
        changed = [segments ^ self.error[left]]
        changed += [segments ^ b ^ self.error[left ^ own] for b, own in zip(self.bits, self.left)]
        return np.stack(changed, 1) >> CHECK_BITS


def keys_of(prints: np.ndarray, decoders: list[Decoder]) -> tuple[np.ndarray, np.ndarray]:
    """All keys of each fingerprint, and the row that each key belongs to."""
    numbers, shift = [], 0
    for decoder in decoders:
        width = len(decoder.bits)
        numbers.append(decoder.numbers((prints >> np.uint64(shift) & np.uint64((1 << width) - 1)).astype(np.int64)))
        shift += width
    keys, rows = [], []
    for pair, (i, j) in enumerate(((0, 1), (0, 2), (1, 2))):
        made = np.concatenate([numbers[i] << DATA_BITS | numbers[j][:, :1], numbers[i][:, :1] << DATA_BITS | numbers[j][:, 1:]], 1)
        made.sort(1)
        new = np.ones(made.shape, bool)
        new[:, 1:] = made[:, 1:] != made[:, :-1]
        keys.append(made[new] | pair << 2 * DATA_BITS)
        rows.append(np.nonzero(new)[0])
    return np.concatenate(keys), np.concatenate(rows)


def _posted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Arrow function: print -> one row per key."""
    decoders = [Decoder(width) for width in SEGMENTS]
    for batch in batches:
        prints = batch.column(0).to_numpy(zero_copy_only=False)
        keys, rows = keys_of(prints.view(np.uint64), decoders)
        yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(prints[rows])], names=["key", "print"])


def _reached(prints: np.ndarray, guest: np.ndarray | None) -> list[tuple[int, int]]:
    """Links that connect all near fingerprints of one list: what a link has reached is not compared again."""
    left, out = np.arange(len(prints)), []
    while len(left) > 1:
        queue, left = [left[0]], left[1:]
        while queue and len(left):
            one = queue.pop()
            hit = np.bitwise_count(prints[left] ^ prints[one]) <= DIFFERENT
            if guest is not None:
                hit &= guest[left] != guest[one]
            if hit.any():
                found = left[hit]
                out += [(prints[one], prints[x]) for x in found]
                queue += found.tolist()
                left = left[~hit]
    return out


def _linked(table: pa.Table) -> pa.Table:
    """Grouped Arrow function over (key, block, print, visits): links between near fingerprints of the same list.

    Rows that visit from another block are compared with the block's own rows only.
    """
    key, block, visits = (table[c].to_numpy() for c in ("key", "block", "visits"))
    prints = table["print"].to_numpy().view(np.uint64)
    order = np.lexsort((prints, block, key))
    key, block, visits, prints = key[order], block[order], visits[order], prints[order]
    cut = np.flatnonzero(np.concatenate([[True], (key[1:] != key[:-1]) | (block[1:] != block[:-1]), [True]]))
    length = np.diff(cut)
    a, b = [np.zeros(0, np.uint64)], [np.zeros(0, np.uint64)]
    place = np.arange(len(key)) - np.repeat(cut[:-1], length)
    short = np.repeat((length <= SHORT) & (length > 1), length)
    for step in range(1, SHORT):
        later = np.flatnonzero(short & (place >= step))
        near = (np.bitwise_count(prints[later] ^ prints[later - step]) <= DIFFERENT) & ~(visits[later] & visits[later - step])
        a.append(prints[later[near] - step])
        b.append(prints[later[near]])
    for start, n in zip(cut[:-1][length > SHORT], length[length > SHORT]):
        own = slice(start, start + n)
        links = _reached(prints[own], visits[own] if visits[own].any() else None)
        if links:
            one, other = np.array(links, np.uint64).T
            a.append(one)
            b.append(other)
    pairs = np.unique(np.stack([np.concatenate(a), np.concatenate(b)], 1), axis=0).view(np.int64)
    return pa.table({"a": pairs[:, 0].copy(), "b": pairs[:, 1].copy()})


def near_links(prints: DataFrame) -> DataFrame:
    """Links (a, b) that connect all of the distinct fingerprints `print` which differ in at most `DIFFERENT` bits.

    A list of fingerprints under one key is cut into blocks if it is long. Each block is linked in itself; then only
    fingerprints outside the list's largest component visit its other blocks, so a large group of copies is not
    compared pair by pair.
    """
    posted = stage(prints.select("print").mapInArrow(_posted, "key long, print long"), "print_keys")
    groups = max(1, posted.count() // GROUP_ROWS)
    long = stage(posted.groupBy("key").count().where(F.col("count") > BLOCK_ROWS), "long_lists")
    blocks = F.ceil(F.coalesce("count", F.lit(1)) / BLOCK_ROWS)
    placed = posted.join(small(long), "key", "left").select("key", "print", F.pmod(F.xxhash64("print"), blocks).alias("block"), blocks.alias("blocks"))

    def linked(rows: DataFrame) -> DataFrame:
        own = rows.select("key", "block", "print", "visits")
        return own.groupBy(F.pmod(F.xxhash64("key", "block"), F.lit(groups)).alias("g")).applyInArrow(_linked, "a long, b long").distinct()

    inside = stage(linked(placed.withColumn("visits", F.lit(False))), "print_links")
    if not long.count():
        return inside
    named = connected_components(inside)
    wide = placed.where("blocks > 1").join(named, F.col("print") == F.col("node"), "left").withColumn("component", F.coalesce("component", "print"))
    sizes = wide.groupBy("key", "component").count()
    largest = sizes.groupBy("key").agg(F.max_by("component", F.struct("count", "component")).alias("largest"))
    apart = wide.join(small(stage(largest, "largest")), "key").where("component <> largest")
    visits = apart.withColumn("to", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))).where("to <> block")
    visits = visits.select("key", F.col("to").alias("block"), "print", F.lit(True).alias("visits"))
    own = wide.select("key", "block", "print", F.lit(False).alias("visits"))
    return inside.unionByName(linked(stage(own.unionByName(visits), "print_visits")))


def near_fingerprints(documents: DataFrame, words: int = 4) -> DataFrame:
    """doc_id, fingerprint (16 hexadecimal digits) and component_id for every row of `documents` (doc_id, text).

    Texts whose fingerprints differ in at most `DIFFERENT` bits are linked, and component_id is the smallest doc_id that
    links lead to. Null texts and texts without words have the fingerprint 0 and are linked like any other. A row with a
    null doc_id is kept, links nothing and has no component. Repeated rows give repeated results, an empty table none,
    and other columns are ignored.
    """
    made = stage(fingerprints(documents, words), "fingerprints")
    classes = stage(made.where("id is not null").groupBy("print").agg(F.min("id").alias("least")), "print_classes")
    named = connected_components(near_links(classes)).withColumnRenamed("node", "print")
    joined = stage(classes.join(named, "print"), "linked_prints")
    least = joined.groupBy("component").agg(F.min("least").alias("first"))
    moved = stage(joined.join(least, "component").select("print", "first"), "print_components")
    alone = classes.join(small(moved), "print", "left").select("print", F.coalesce("first", "least").alias("component_id"))
    out = made.join(small(stage(alone, "print_names")), "print", "left")
    digits = F.lower(F.lpad(F.hex("print"), 16, "0"))
    return out.select(F.col("id").alias("doc_id"), digits.alias("fingerprint"), F.when(F.col("id").isNotNull(), F.col("component_id")).alias("component_id"))
