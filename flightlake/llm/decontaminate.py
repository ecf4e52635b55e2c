"""Benchmark decontamination by spaced seeds: word-hash windows that ignore chosen positions, then aligned comparison.

A plain n-gram match breaks at the first substituted word. A spaced seed hashes only some of the words in a window,
so a substitution on an ignored position does not hide the match. Every window of every text is hashed under each
mask and joined with the benchmark's seeds. Around each hit the item is laid over the text at the hit's offset and
the equal words are counted, over the whole item and in its densest stretch.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightlake.llm.sizing import small, without
from flightlake.session import stage

SPAN = 8
#: Word positions that each mask compares; the others may differ.
MASKS = ((0, 1, 3, 6, 7), (0, 2, 3, 5, 7), (0, 1, 4, 5, 7))
#: A text that has QUOTED_EQUAL of any QUOTED words in a row of an item quotes it, however long the item is.
QUOTED, QUOTED_EQUAL = 32, 26


def _words(df: DataFrame, *keep: str) -> DataFrame:
    """`keep` and h, the hashes of the words (runs of letters and digits, without case)."""
    words = df.select(*keep, F.array_remove(F.split(F.lower(F.col("text").cast("string")), r"[^\p{L}\p{N}]+"), "").alias("w"))
    return words.select(*keep, F.transform("w", lambda w: F.xxhash64(w)).alias("h"))


def _seeds(at: Column) -> Column:
    return F.array(*[F.xxhash64(F.lit(k), *[F.get("h", at + p) for p in mask]) for k, mask in enumerate(MASKS)])


def benchmark_overlaps(documents: DataFrame, benchmark: DataFrame, percent: int = 50) -> DataFrame:
    """One row per text and benchmark item that it holds: doc_id, item_id, matched, item_words.

    `documents` has doc_id and text, `benchmark` item_id and text; other columns are ignored. An item is held if at
    least `percent` % of its words, and `SPAN` at least, stand in the text in order, summed over the offsets at
    which a seed matched. Items and texts with fewer than `SPAN` words, null texts and null ids match nothing.
    Rows that repeat a doc_id or an item_id count once, with their best match.
    """
    items = stage(_words(benchmark.where("item_id is not null"), "item_id").where(F.size("h") >= SPAN), "items")
    # a start at every word: with wider steps, regular substitutions can keep in step and hide every seed
    starts = items.select("item_id", "h", F.explode(F.sequence(F.lit(0), F.size("h") - SPAN)).alias("j"))
    seeds = stage(starts.select("item_id", "j", F.explode(_seeds(F.col("j"))).alias("seed")).distinct(), "seeds")
    full = _words(documents.where("doc_id is not null"), "doc_id")
    # an outer explode, since an inner one first filters on the array's size and hashes all words again for that
    starts = F.when(F.size("h") >= SPAN, F.sequence(F.lit(0), F.size("h") - SPAN))
    windows = full.select("doc_id", "h", F.explode_outer(starts).alias("i")).where("i is not null")
    windows = windows.select("doc_id", "i", F.explode(_seeds(F.col("i"))).alias("seed"))
    hits = windows.join(small(seeds), "seed")
    laid = stage(hits.select("doc_id", "item_id", (F.col("i") - F.col("j")).alias("offset")).distinct(), "hits")
    wanted = stage(laid.select("doc_id").distinct(), "suspects")
    texts = _words(documents.join(small(wanted), "doc_id"), "doc_id")
    both = laid.join(texts, "doc_id").join(items.withColumnRenamed("h", "own"), "item_id")
    same = F.filter(F.sequence(F.lit(0), F.size("own") - 1), lambda k: F.get("own", k) == F.when(k + F.col("offset") >= 0, F.get("h", k + F.col("offset"))))
    equal = both.select("doc_id", "item_id", "offset", F.size("own").alias("item_words"), same.alias("same"))
    firsts = F.when(F.size("same") >= QUOTED_EQUAL, F.sequence(F.lit(0), F.size("same") - QUOTED_EQUAL))
    quoted = F.coalesce(F.exists(firsts, lambda k: F.get("same", k + (QUOTED_EQUAL - 1)) - F.get("same", k) < QUOTED), F.lit(False))
    matched = equal.select("doc_id", "item_id", "offset", "item_words", F.size("same").alias("n"), quoted.alias("quoted"))
    most = [F.max(c).alias(c) for c in ("item_words", "quoted")]
    once = matched.groupBy("doc_id", "item_id", "offset").agg(F.max("n").alias("n"), *most)
    # a repeated passage counts once, an interrupted one adds up: never more words than the item has
    total = once.where(f"n >= {SPAN // 2}").groupBy("doc_id", "item_id").agg(F.sum("n").alias("n"), *most)
    held = total.select("doc_id", "item_id", F.least("n", "item_words").cast("long").alias("matched"), F.col("item_words").cast("long").alias("item_words"), "quoted")
    return held.where((F.col("matched") >= SPAN) & (F.col("quoted") | (100 * F.col("matched") >= percent * F.col("item_words")))).drop("quoted")


def decontaminate(documents: DataFrame, benchmark: DataFrame, percent: int = 50) -> DataFrame:
    """`documents` without the rows whose text holds a benchmark item; rows with a null doc_id stay."""
    return without(documents, stage(benchmark_overlaps(documents, benchmark, percent).select("doc_id").distinct(), "contaminated"))
