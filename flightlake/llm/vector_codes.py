"""Compress vectors to a few bytes: integer vectors are cut into parts, and each part is named by its nearest codebook entry.

Distances need no multiplication per vector. A block of vectors holds few distinct integers in each dimension. For
those, the squared differences to all entries are tabulated once. The distance of a part is then a sum of table rows
that the dictionary codes of its values pick.

Codebooks are refined in rounds. Tasks add up the parts assigned to each entry and send only these sums, whose number
does not grow with the data; the next codebooks go back to the tasks as a broadcast of the same size.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightlake.llm.sizing import small
from flightlake.session import stage

#: Integers beyond this stand at it, so that sums of squared differences fit 64 bits.
LARGEST = 1 << 26
#: Vectors whose distances to all entries are held at once.
BLOCK = 2048


def nearest(values: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Index of the nearest row of `entries` for each row of `values`, the lower one of equals, and its squared distance."""
    index, least = np.empty(len(values), np.int64), np.empty(len(values), np.int64)
    for a in range(0, len(values), BLOCK):
        block = values[a : a + BLOCK]
        total = np.zeros((len(block), len(entries)), np.int64)
        for own, entry in zip(block.T, entries.T):
            distinct, codes = np.unique(own, return_inverse=True)
            table = (distinct[:, None] - entry) ** 2
            total += table[codes]
        index[a : a + BLOCK] = total.argmin(1)
        least[a : a + BLOCK] = total.min(1)
    return index, least


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.int64).reshape(len(column), -1)


def _sums(books):
    """Arrow function: vectors -> per part and entry, the number of parts assigned to it and their sum; one table a task."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, entries, width = books.value.shape
        count, total = np.zeros((parts, entries), np.int64), np.zeros((parts, entries, width), np.int64)
        for batch in batches:
            values = _matrix(batch.column(0)).reshape(-1, parts, width)
            for part, book in enumerate(books.value):
                index, _ = nearest(values[:, part], book)
                np.add.at(total[part], index, values[:, part])
                count[part] += np.bincount(index, minlength=entries)
        part, entry = np.nonzero(count)
        sums = total[part, entry]
        yield pa.RecordBatch.from_arrays(
            [pa.array(part), pa.array(entry), pa.array(count[part, entry]), pa.array(list(sums), pa.list_(pa.int64()))], names=["part", "entry", "n", "sums"]
        )

    return run


def _coded(books):
    """Arrow function: id, label, vector -> id, label, code in hexadecimal digits, squared distance over all parts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, _, width = books.value.shape
        for batch in batches:
            values = _matrix(batch.column(2)).reshape(-1, parts, width)
            found = [nearest(values[:, part], book) for part, book in enumerate(books.value)]
            codes = np.stack([index for index, _ in found], 1).astype(np.uint8)
            error = sum(least for _, least in found)
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array([c.tobytes().hex() for c in codes], pa.string()), pa.array(error)], names=["vec_id", "label", "code", "error"])

    return run


def integer_vectors(embeddings: DataFrame, scale: int = 1024) -> DataFrame:
    """vec_id, label and v, the floor of each component times `scale`, for the vectors without null or non-finite components."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    within = lambda x: F.greatest(F.least(F.floor(x.cast("double") * scale), F.lit(LARGEST)), F.lit(-LARGEST))
    kept = embeddings.select("vec_id", "label", "embedding").where(F.col("embedding").isNotNull() & finite)
    return kept.select("vec_id", "label", F.transform("embedding", lambda x: within(x).cast("int")).alias("v"))


def fit_codebooks(vectors: DataFrame, parts: int = 4, entries: int = 256, rounds: int = 4) -> np.ndarray | None:
    """Codebooks (part, entry, position in the part) of staged integer vectors; None if there are none.

    They start as the vectors with the smallest ids. Each round assigns all parts and replaces every entry by the floor
    of the mean of its parts; an entry without parts stays. With fewer vectors than `entries` there are fewer entries.
    """
    first = [r[0] for r in vectors.orderBy(F.col("vec_id").asc_nulls_last(), "v").select("v").limit(entries).collect()]
    if not first:
        return None
    if len(first[0]) % parts:
        raise ValueError(f"vectors of {len(first[0])} components have no {parts} equal parts")
    width = len(first[0]) // parts
    books = np.array(first, np.int64).reshape(len(first), parts, width).transpose(1, 0, 2).copy()
    context = vectors.sparkSession.sparkContext
    for _ in range(rounds):
        sums = vectors.select("v").mapInArrow(_sums(context.broadcast(books)), "part long, entry long, n long, sums array<long>")
        means = sums.groupBy("part", "entry").agg(F.sum("n").alias("n"), *[F.sum(F.get("sums", F.lit(k))).alias(f"s{k}") for k in range(width)])
        books = books.copy()
        for part, entry, n, *total in means.collect():  # at most one row for each entry
            books[part, entry] = [s // n for s in total]
    return books


def codebook_digest(books: np.ndarray) -> str:
    """SHA-256 of all components in order of part, entry and position, as decimal numbers joined by commas."""
    return hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()


def compress(embeddings: DataFrame, parts: int = 4, entries: int = 256, rounds: int = 4, scale: int = 1024) -> tuple[DataFrame, np.ndarray | None]:
    """(vec_id, label, code, error, label_error) for each usable row of `embeddings`, and the codebooks.

    code names each part's entry (256 at most) by two hexadecimal digits, error is the squared distance to the named entries, and
    label_error the sum of error over all rows with the same label, nulls being one label. Rows are left out if their
    vector is null, holds a null or non-finite component, or has another length than that of the smallest id. Components
    count as at most `LARGEST` / `scale` in size. Repeated rows are coded each for itself; other columns are ignored. An
    empty table gives an empty result and no codebooks.
    """
    vectors = stage(integer_vectors(embeddings, scale), "integer_vectors")
    length = vectors.orderBy(F.col("vec_id").asc_nulls_last(), "v").select(F.size("v")).first()
    vectors = vectors.where(F.size("v") == (length[0] if length else 0))
    books = fit_codebooks(vectors, parts, entries, rounds)
    kind = dict(vectors.dtypes)
    schema = f"vec_id {kind['vec_id']}, label {kind['label']}, code string, error long"
    if books is None:
        return vectors.limit(0).select("vec_id", "label", F.lit("").alias("code"), F.lit(0).cast("long").alias("error"), F.lit(0).cast("long").alias("label_error")), None
    coded = stage(vectors.mapInArrow(_coded(vectors.sparkSession.sparkContext.broadcast(books)), schema), "vector_codes")
    by_label = stage(coded.groupBy(F.col("label").alias("same")).agg(F.sum("error").alias("label_error")), "label_errors")
    return coded.join(small(by_label), F.col("label").eqNullSafe(F.col("same"))).drop("same"), books
