"""Shards of equal size by histogram sort: probe key boundaries, count the exact bytes below them, exchange once.

Every row gets a random 64-bit key. The bytes and rows below evenly spaced probes are summed over all partitions.
Then only the intervals that hold a wanted boundary are probed again, 4096 times finer, until every boundary is
within the tolerance. The rows cross the network once, already split into pieces that fit one task each.
"""

from __future__ import annotations

from bisect import bisect_right

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from flightlake.session import stage

BITS = 12
PIECE_BYTES = 64_000_000


def _below(keys: DataFrame, targets: list[float], slack: float) -> list[tuple[int, int, int]]:
    """(boundary, bytes below, rows below) for each target number of bytes; keys are 0 to 2**60 - 1."""
    done: dict[float, tuple[int, int, int]] = {}
    # interval -> (bytes, rows) below its start, with the targets inside
    spans, shift = {0: (0, 0, targets)}, 60
    while spans:
        shift -= BITS
        wanted = keys if shift == 60 - BITS else keys.where(F.shiftright("key", shift + BITS).isin(list(spans)))
        counted = wanted.groupBy(F.shiftright("key", shift).alias("bin")).agg(F.sum("size").alias("b"), F.count("*").alias("n")).collect()
        inner: dict[int, list[tuple[int, int, int]]] = {}
        for r in counted:  # at most 4096 bins for each wanted boundary
            inner.setdefault(r["bin"] >> BITS, []).append((r["bin"], r["b"], r["n"]))
        finer = {}
        for span, (size, rows, own) in spans.items():
            edges = [(span << BITS, size, rows)]
            for at, b, n in sorted(inner.get(span, [])):
                edges.append((at + 1, edges[-1][1] + b, edges[-1][2] + n))
            for t in own:
                k = min(bisect_right([e[1] for e in edges], t), len(edges) - 1)
                low, high = edges[k - 1] if k else edges[0], edges[k]
                near = min((low, high), key=lambda e: abs(e[1] - t))
                if abs(near[1] - t) <= slack or not shift:
                    done[t] = (near[0] << shift, near[1], near[2])
                else:
                    start = finer.setdefault(high[0] - 1, (low[1], low[2], []))
                    start[2].append(t)
        spans = finer
    return [done[t] for t in targets]


def _placed(key: str, cuts: list[tuple[int, int, int]], bits: int) -> list[Column]:
    """The shard of a key, and its piece inside the shard: the first `bits` bits of the key."""
    passed = [F.when(F.col(key) >= at, 1).otherwise(0) for at, _, _ in cuts]
    return [sum(passed, F.lit(0)).alias("shard"), F.shiftright(key, 60 - bits).alias("piece")]


def shard(documents: DataFrame, shards: int = 24, tolerance: float = 0.0005) -> DataFrame:
    """`documents` (doc_id, text, ...) with shard (0 to `shards` - 1) and slot (0, 1, ... without gaps in each shard).

    A row counts as the UTF-8 bytes of its text plus 8, a null text as 8. Each boundary between shards is within
    `tolerance` of a shard's even size, or within half a row where rows are larger than that. Rows that repeat a
    doc_id stay together. An empty table gives an empty result; existing columns shard and slot are replaced.
    """
    documents = documents.drop("shard", "slot")
    size = (F.coalesce(F.octet_length(F.col("text").cast("string")), F.lit(0)) + 8).cast("long")
    key = F.shiftrightunsigned(F.xxhash64("doc_id"), 4)
    keys = stage(documents.select(key.alias("key"), size.alias("size")), "keys")
    total = keys.agg(F.sum("size")).first()[0] or 0
    cuts = _below(keys, [total * k / shards for k in range(1, shards)], tolerance * total / shards) if total else []
    # pieces of a shard that one task can sort; their row counts give each piece its first slot
    bits = min(40, max(0, (int(total) // PIECE_BYTES).bit_length()))
    before = Window.partitionBy("shard").orderBy("piece").rowsBetween(Window.unboundedPreceding, -1)
    pieces = keys.select(*_placed("key", cuts, bits)).groupBy("shard", "piece").count()
    pieces = stage(pieces.select("shard", "piece", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("first")), "pieces")
    # the row travels as one value, so that no column of it can clash with those made here
    placed = documents.select(F.struct("*").alias("row"), key.alias("key")).select("row", "key", *_placed("key", cuts, bits))
    numbered = placed.withColumn("n", F.row_number().over(Window.partitionBy("shard", "piece").orderBy("key")))
    out = numbered.join(F.broadcast(pieces), ["shard", "piece"])
    return out.select(*[F.col("row").getField(c).alias(c) for c in documents.columns], "shard", (F.col("first") + F.col("n") - 1).alias("slot"))
