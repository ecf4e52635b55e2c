"""Near-duplicate documents: an inverted join over MinHash coordinates, then exact Jaccard similarity on full sets.

1. Each text becomes its set of word shingles and a MinHash signature of it. Texts with equal sets are one class.
2. A class is posted under the (coordinate, value) pairs of a prefix of its signature. Two signatures that agree in
   at least `MATCHES` of `COORDINATES` places must agree within that prefix, so the other coordinates are skipped.
   The pairs that share a posting are counted over the whole signature, and those at or above the threshold join
   one neighbourhood. Only a spanning forest of them is written, never the pairs.
3. Inside each neighbourhood the full sets are compared exactly, unless bitmaps of them already rule a pair out. A text
   already linked is not compared again, so a dense group of copies costs one pass for each text left over.
   Neighbourhoods above a size are cut into blocks. First each block is linked in itself; then only the texts outside
   the largest component visit the other blocks.

A pair exactly at a similarity of 0.8 passes step 2 with a probability above 0.9999, a closer one more surely.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flightlake.llm.components import connected_components
from flightlake.llm.sizing import small, without
from flightlake.llm.words import shingle_hashes, shingle_sets, slices, text_bytes
from flightlake.operators.ordering import sequence_rows
from flightlake.session import stage

COORDINATES = 64
MATCHES = 38
PREFIX = COORDINATES - MATCHES + 1
#: Longest posting list compared in one task; all members of a longer one share a neighbourhood without a comparison.
LONG_LIST = 8192
#: Texts and characters in one block of a neighbourhood.
BLOCK_ROWS, BLOCK_CHARS = 1024, 16_000_000
#: Bits, a power of two, by which texts are compared before their full sets are.
BITS = 2048
#: Posting rows, and characters of text, that one group of small lists or neighbourhoods holds on average.
GROUP_ROWS, GROUP_CHARS = 16_384, 4_000_000


def _seeds() -> tuple[np.ndarray, np.ndarray]:
    rng = np.random.default_rng(20240301)
    draw = rng.integers(0, 1 << 32, (2, COORDINATES), dtype=np.uint64).astype(np.uint32)
    return draw[0] | np.uint32(1), draw[1]


def _binary(values: np.ndarray) -> pa.Array:
    """Each row of a matrix as one binary value."""
    width = values.shape[1] * values.itemsize
    return pa.FixedSizeBinaryArray.from_buffers(pa.binary(width), len(values), [None, pa.py_buffer(values.tobytes())]).cast(pa.binary())


def _signatures(words: int):
    """Arrow function: id, text -> id, size of the shingle set, 128-bit hash of the set, chars, and of the MinHash
    signature the prefix, to post by, and one byte of every coordinate, to count by."""
    scale, shift = _seeds()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = text_bytes(batch.column(1))
            rows = batch.num_rows
            n, h1, h2 = np.zeros(rows, np.int64), np.zeros(rows, np.uint64), np.zeros(rows, np.uint64)
            signature = np.zeros((rows, COORDINATES), np.uint32)
            for a, b in slices(offsets):
                hashes, at = shingle_hashes(data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a], words)
                for k in range(b - a):
                    if at[k] < at[k + 1]:
                        own = np.unique(hashes[at[k] : at[k + 1]])
                        n[a + k], h1[a + k] = len(own), own.sum()
                        h2[a + k] = ((own ^ (own >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)).sum()
                full = np.flatnonzero(np.diff(at))
                if len(full):
                    short = (hashes >> np.uint64(32)).astype(np.uint32)
                    for c in range(COORDINATES):
                        signature[a + full, c] = np.minimum.reduceat(short * scale[c] + shift[c], at[full])
            prefix, short = _binary(signature[:, :PREFIX]), _binary((signature & 255).astype(np.uint8))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(n), pa.array(h1.view(np.int64)), pa.array(h2.view(np.int64)), pa.array(np.diff(offsets)), prefix, short],
                names=["id", "n_shingles", "h1", "h2", "size", "prefix", "short"],
            )

    return run


def _posted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Arrow function: id, prefix -> one row per prefix coordinate."""
    for batch in batches:
        rows = batch.num_rows
        if not rows:
            continue
        values = np.frombuffer(b"".join(batch.column(1).to_pylist()), np.uint32).reshape(rows, PREFIX)
        keys = values.astype(np.int64) | (np.arange(PREFIX, dtype=np.int64) << 32)
        ids = batch.column(0).to_numpy(zero_copy_only=False)
        yield pa.RecordBatch.from_arrays([pa.array(keys.ravel()), pa.array(np.repeat(ids, PREFIX))], names=["key", "id"])


def _spread(rows: int, near) -> list[tuple[int, int]]:
    """A spanning forest of a graph given by near(one, others) -> those linked with it; a reached row leaves the search."""
    left, forest = np.arange(rows), []
    while len(left) > 1:
        queue, left = [left[0]], left[1:]
        while queue and len(left):
            one = queue.pop()
            hit = near(one, left)
            if hit.any():
                found = left[hit]
                forest += [(one, x) for x in found]
                queue += found.tolist()
                left = left[~hit]
    return forest


def _edges(pairs: list[tuple[int, int]]) -> pa.Table:
    flat = np.array(pairs, np.int64).reshape(-1, 2)
    return pa.table({"a": flat[:, 0], "b": flat[:, 1]})


def _neighbours(table: pa.Table) -> pa.Table:
    """Grouped Arrow function over postings: within each list, a forest of the pairs with enough collisions."""
    key, ids = table["key"].to_numpy(), table["id"].to_numpy()
    order = np.lexsort((ids, key))
    key, ids = key[order], ids[order]
    short = np.frombuffer(b"".join(table["short"].to_pylist()), np.uint8).reshape(-1, COORDINATES)[order]
    cut = np.flatnonzero(np.diff(key, prepend=key[0] - 1, append=key[-1] + 1))
    length = np.diff(cut)
    two = cut[:-1][length == 2]
    two = two[(short[two] == short[two + 1]).sum(1) >= MATCHES]
    out = set(zip(ids[two].tolist(), ids[two + 1].tolist()))
    for a, n in zip(cut[:-1][length > 2], length[length > 2]):
        own = short[a : a + n].T.copy()

        def near(one: int, left: np.ndarray, own: np.ndarray = own) -> np.ndarray:
            return (np.add.reduce((own == own[:, one, None]).view(np.uint8), axis=0, dtype=np.uint8) >= MATCHES)[left]

        out.update((ids[a + x], ids[a + y]) for x, y in _spread(n, near))
    return _edges(list(out))


def _bitmaps(sets: list[np.ndarray]) -> np.ndarray:
    """A bitmap of `BITS` bits for each set of shingle hashes, as a row of 64-bit words."""
    out = np.zeros((len(sets), BITS), bool)
    for k, own in enumerate(sets):
        out[k, own & np.uint64(BITS - 1)] = True
    return np.packbits(out, axis=1).view(np.uint64)


def _shared(mark: np.ndarray, flat: np.ndarray, at: np.ndarray, width: np.ndarray) -> np.ndarray:
    """How many members of each set, `width` values of `flat` from `at` on, are marked."""
    start = np.cumsum(width) - width
    return np.add.reduceat(mark[flat[np.arange(width.sum()) + np.repeat(at - start, width)]], start)


def _linker(words: int, percent: int):
    """Grouped Arrow function over texts: within each (hood, block), a forest of the pairs that are similar enough.

    Rows that visit from another block are compared with the block's own rows only.
    """

    def run(table: pa.Table) -> pa.Table:
        hood, block, ids = (table[c].to_numpy() for c in ("hood", "block", "id"))
        visits = table["visits"].to_numpy()
        sets = np.empty(len(ids), object)
        for k, own in enumerate(shingle_sets(table["text"], words)):
            sets[k] = own
        # visitors last, so that the block's own rows, which are fewer, seek them
        order = np.lexsort((ids, visits, block, hood))
        new = np.flatnonzero((np.diff(hood[order], prepend=-1) != 0) | (np.diff(block[order], prepend=-1) != 0))
        out = []
        for rows in np.split(order, new[1:]):
            if len(rows) < 2:
                continue
            n = np.array([len(sets[r]) for r in rows])
            at = np.concatenate([[0], np.cumsum(n)])
            known, flat = np.unique(np.concatenate(sets[rows]), return_inverse=True)
            mark = np.zeros(len(known), np.int32)
            guest = visits[rows]
            bits = _bitmaps([sets[r] for r in rows])

            def near(one: int, left: np.ndarray) -> np.ndarray:
                size = n[one]
                fit = 100 * np.minimum(n[left], size) >= percent * np.maximum(n[left], size)
                if guest.any():
                    fit &= guest[left] != guest[one]
                hit = np.zeros(len(left), bool)
                # each bit that differs stands for a shingle that only one text has
                at_most = (100 - percent) * (n[left[fit]] + size)
                fit[fit] = (100 + percent) * np.bitwise_count(bits[left[fit]] ^ bits[one]).sum(1, dtype=np.int64) <= at_most
                some = left[fit]
                if len(some):
                    mark[flat[at[one] : at[one + 1]]] = 1
                    shared = _shared(mark, flat, at[some], n[some])
                    mark[flat[at[one] : at[one + 1]]] = 0
                    hit[fit] = 100 * shared >= percent * (n[some] + size - shared)
                return hit

            out += [(ids[rows[x]], ids[rows[y]]) for x, y in _spread(len(rows), near)]
        return _edges(out)

    return run


def near_duplicates(documents: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """doc_id, n_shingles, component_id and kept for every row of `documents` (doc_id, text).

    A text's set is its distinct `words`-word shingles, A-Z read as a-z; a shorter text is one shingle. Texts whose
    sets share at least `percent` % of their union are linked, and component_id is the smallest doc_id that links
    lead to. Null texts and texts without words have an empty set and stay alone. Rows repeating a doc_id share its
    links. A row with a null doc_id is kept and has no component. Other columns are ignored.
    """
    signed = documents.select(F.col("doc_id").cast("long").alias("id"), F.col("text").cast("string").alias("text")).mapInArrow(
        _signatures(words), "id long, n_shingles long, h1 long, h2 long, size long, prefix binary, short binary"
    )
    signed = stage(signed, "signatures")
    sets = ["h1", "h2", "n_shingles"]
    some = signed.where("n_shingles > 0 and id is not null")
    classes = stage(some.groupBy(*sets).agg(F.min("id").alias("id")), "classes")
    # one signature per class: the row that gave the class its id
    first = some.join(classes, [*sets, "id"], "left_semi").select("id", "prefix")
    # most postings are alone in their list, so they move once and without the bytes to count by
    same = Window.partitionBy("key")
    posted = first.mapInArrow(_posted, "key long, id long").select("key", "id", F.count("*").over(same).alias("n"), F.min("id").over(same).alias("least"))
    shared = stage(posted.where("n > 1"), "postings")
    usual, long = shared.where(F.col("n") <= LONG_LIST), shared.where(F.col("n") > LONG_LIST)
    groups = max(1, usual.count() // GROUP_ROWS)
    counted = usual.select("key", "id").join(some.join(classes, [*sets, "id"], "left_semi").select("id", "short"), "id")
    near = counted.groupBy(F.pmod(F.xxhash64("key"), F.lit(groups)).alias("g")).applyInArrow(_neighbours, "a long, b long")
    hoods = connected_components(near.unionByName(long.select(F.col("least").alias("a"), F.col("id").alias("b"))))
    hoods = stage(hoods.select(F.col("node").alias("id"), F.col("component").alias("hood")), "hoods")
    links = _confirmed_links(documents, signed, hoods, words, percent)
    named = connected_components(links).select(F.col("node").alias("least"), "component")
    of_class = classes.withColumnRenamed("id", "least").join(named, "least", "left")
    of_class = of_class.select(*sets, F.coalesce("component", "least").alias("component_id"))
    out = signed.select("id", *sets).join(of_class, sets, "left")
    component = F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("id"))
    component = F.when(F.col("id").isNotNull(), component)
    return out.select(F.col("id").alias("doc_id"), "n_shingles", component.alias("component_id"), F.coalesce(component == F.col("id"), F.lit(True)).alias("kept"))


def _confirmed_links(documents: DataFrame, signed: DataFrame, hoods: DataFrame, words: int, percent: int) -> DataFrame:
    """A forest of the links that hold on the full sets, inside each neighbourhood."""
    texts = documents.select(F.col("doc_id").cast("long").alias("id"), F.col("text").cast("string").alias("text"))
    sized = signed.select("id", "size").join(small(hoods), "id").groupBy("hood").agg(F.count("*").alias("rows"), F.sum("size").alias("chars"))
    blocks = F.greatest(F.ceil(F.col("rows") / BLOCK_ROWS), F.ceil(F.col("chars") / BLOCK_CHARS))
    sized = stage(sized.select("hood", "chars", blocks.alias("blocks")), "hood_sizes")
    chars, most = sized.agg(F.sum("chars"), F.max("blocks")).first()
    groups = max(1, int(chars or 0) // GROUP_CHARS)
    placed = stage(hoods.join(sized, "hood").withColumn("block", F.pmod(F.xxhash64("id"), "blocks")), "blocks")
    link = _linker(words, percent)

    def linked(rows: DataFrame) -> DataFrame:
        full = texts.join(small(rows.select("id", "hood", "block", "visits")), "id")
        return full.groupBy(F.pmod(F.xxhash64("hood", "block"), F.lit(groups)).alias("g")).applyInArrow(link, "a long, b long")

    inside = stage(linked(placed.withColumn("visits", F.lit(False))), "links")
    if (most or 1) <= 1:
        return inside
    # texts outside the largest component of a cut neighbourhood meet the other blocks
    named = connected_components(inside).select(F.col("node").alias("id"), "component")
    wide = placed.where("blocks > 1").join(named, "id", "left").withColumn("component", F.coalesce("component", "id"))
    sizes = wide.groupBy("hood", "component").count()
    largest = sizes.groupBy("hood").agg(F.max_by("component", F.struct("count", "component")).alias("largest"))
    apart = wide.join(largest, "hood").where("component <> largest")
    visits = apart.withColumn("to", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))).where("to <> block")
    visits = visits.select("id", "hood", F.col("to").alias("block"), F.lit(True).alias("visits"))
    again = stage(wide.select("id", "hood", "block", F.lit(False).alias("visits")).unionByName(visits), "visits")
    return inside.unionByName(linked(again))


def one_of_each(documents: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """`documents` with one row left of each group of near duplicates: that with the smallest doc_id.

    Where doc_ids repeat, texts are numbered in their order first, so different texts with one id are told apart. Rows
    with a null doc_id and texts without words all stay, but for repeated rows with an id.
    """
    if not documents.where("doc_id is not null").groupBy("doc_id").count().where("count > 1").limit(1).count():
        return _first_of_each(documents, words, percent)
    rows = documents.select(F.struct("*").alias("row"), F.col("doc_id").alias("of"), F.xxhash64(F.col("text").cast("string")).alias("hash"), "text")
    numbers = sequence_rows(rows.where("of is not null").select("of", "hash").distinct(), ["of", "hash"], "doc_id")
    told = stage(rows.join(numbers, ["of", "hash"], "left").select("row", "doc_id", "text"), "numbered_texts")
    left = stage(_first_of_each(told, words, percent), "told_apart")
    left = left.where("doc_id is not null").dropDuplicates(["doc_id"]).unionByName(left.where("doc_id is null"))
    return left.select(*[F.col("row").getField(c).alias(c) for c in documents.columns])


def _first_of_each(documents: DataFrame, words: int, percent: int) -> DataFrame:
    copies = near_duplicates(documents, words, percent).where("not kept").select("doc_id")
    return without(documents, stage(copies, "near_copies"))
