"""Each corpus operator as a job over a folder of tables (documents, benchmark, conversations, embeddings), whole tables in."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightlake.llm import (
    chat,
    decontaminate,
    fill_middle,
    fingerprints,
    host_quality,
    language,
    licences,
    line_dedup,
    near_documents,
    packing,
    secret_scan,
    sharding,
    vector_codes,
)

TOKENIZER = "word_bpe_49k.json"


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with only the first of similar lines left."""
    return line_dedup.dedup_lines(table(spark, folder, "documents")).select("doc_id", "text", "n_lines", "n_dropped")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """The documents that hold a benchmark item, and which."""
    return decontaminate.benchmark_overlaps(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Measures and verdict of every document, weighed by its source."""
    out = host_quality.quality_verdicts(table(spark, folder, "documents"))
    first = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"]
    return out.select(*first, "source", "soft_failed", "shrunk_rate")


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """The secrets of every document, open and encoded."""
    return secret_scan.secret_spans(table(spark, folder, "documents"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of every document lies in the training sequences."""
    return packing.pack(table(spark, folder, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER))


def even_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place in 24 shards of equal bytes."""
    out = sharding.shard(table(spark, folder, "documents").select("doc_id", "text"), 24)
    size = (F.coalesce(F.octet_length("text"), F.lit(0)) + 8).cast("long")
    return out.select(
        "doc_id", size.alias("size"), F.crc32(F.coalesce(F.encode("text", "UTF-8"), F.encode(F.lit(""), "UTF-8"))).alias("text_crc32"),
        F.lit("bytes").alias("law"), "shard", F.col("slot").cast("long").alias("slot"), F.lit(None).cast("int").alias("grown_shard"),
    )


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near duplicates of every document, on shingles of four words."""
    return near_documents.near_duplicates(table(spark, folder, "documents"), words=4)


def predicted_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, by a model that a quarter of the documents is held out from."""
    documents = table(spark, folder, "documents")
    out = F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(4)) == 2
    model = language.train(documents.where(~out))
    found = language.identify(documents, model)
    return found.select("doc_id", out.alias("held_out"), "lang_pred", "score")


def licence_notices(spark: SparkSession, folder: str) -> DataFrame:
    """The known licences that documents state, and where."""
    return licences.licence_notices(table(spark, folder, "documents"))


def formatted_chats(spark: SparkSession, folder: str) -> DataFrame:
    """Every conversation with legal roles, rendered for training."""
    return chat.format_chats(table(spark, folder, "conversations"))


def fingerprint_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The fingerprint of every document, and the group of near fingerprints that it belongs to."""
    return fingerprints.near_fingerprints(table(spark, folder, "documents"))


def middle_examples(spark: SparkSession, folder: str) -> DataFrame:
    """How every document was arranged for filling in its middle, with digests of the example and of the text rebuilt from it."""
    examples = fill_middle.restored(fill_middle.fill_in_middle(table(spark, folder, "documents")))
    return examples.select("doc_id", "n", "form", "prefix_chars", "middle_chars", "output_sha256", F.col("text_sha256").alias("restored_sha256"))


def compressed_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The code of every embedding and its error, with a digest of the codebooks."""
    codes, books = vector_codes.compress(table(spark, folder, "embeddings"))
    digest = None if books is None else vector_codes.codebook_digest(books)
    return codes.select("vec_id", "code", "error", "label_error", F.lit(digest).cast("string").alias("codebooks_sha256"))
