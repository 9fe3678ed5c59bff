"""The corpus operators applied to the ``documents`` table, one function per result table.

Each function takes the session and the folder of the tables. Tokenizer files
are looked for in the folder that the environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from runstats.llm import (byte_bpe, centroid_clusters, class_model, exact_dedup, fuzzy_passages, jaccard_join,
                          license_scan, packing, quality_rules, repeated_text, sharding, token_alignment, token_counts)
from runstats.plans.tables import load

SHARDS = 16
SEQUENCE_TOKENS = 2048
TOKEN_LIMIT = 4096


def _documents(spark: SparkSession, tables: str) -> DataFrame:
    return load(spark, tables, "documents")


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def shard_assignment(spark: SparkSession, tables: str) -> DataFrame:
    """Shard and slot of every document in a uniform shuffle into 16 shards, counts at most one apart."""
    text = F.coalesce("text", F.lit(""))
    rows = _documents(spark, tables).select("doc_id", (F.octet_length(text) + 1).cast("long").alias("size"),
                                            F.crc32(text.cast("binary")).alias("text_crc32"))
    return sharding.shuffle_into_shards(rows, SHARDS).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def license_labels(spark: SparkSession, tables: str) -> DataFrame:
    """Licence phrases and short notices of every document, with their labels and spans."""
    found = _documents(spark, tables).select("doc_id", license_scan.scan_licenses("text").alias("l"))
    return found.select("doc_id", "l.n_words", F.col("l.n_phrases").alias("n_base"), "l.first_word", "l.last_word",
                        F.array_join("l.phrase_labels", ",").alias("base_labels"),
                        F.array_join("l.labels", ",").alias("labels"), "l.score", "l.spans")


def byte_bpe_round_trip(spark: SparkSession, tables: str) -> DataFrame:
    """Number and digest of every document's token ids, and the digest of the bytes they decode to."""
    ranks = tokenizer_file("byte_bpe_multi_50k.tiktoken")
    encoded = byte_bpe.encode(_documents(spark, tables).select("doc_id", "text"), ranks).drop("text")
    return encoded.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
                          F.sha2("ids", 256).alias("ids_sha256"),
                          F.sha2(byte_bpe.decode_ids("ids", ranks), 256).alias("decoded_sha256"))


def repeated_text_removal(spark: SparkSession, tables: str) -> DataFrame:
    """What remains of every document without the strings of 400 bytes that occur more than once."""
    cut = repeated_text.without_repeats(_documents(spark, tables).select("doc_id", "text"))
    n_bytes = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    return cut.select("doc_id", n_bytes.alias("n_bytes"), (n_bytes - F.octet_length("kept_bytes")).alias("n_removed"),
                      F.size("removed_spans").cast("long").alias("n_spans"), F.sha2("kept_bytes", 256).alias("kept_sha256"))


def document_token_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Tokens of every document, and whether they exceed a context of 4096."""
    n = token_counts.token_count("text", tokenizer_file("piece_bpe_32k.model"))
    return (_documents(spark, tables)
            .select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), n.alias("n_tokens"))
            .withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT))


def packed_sequences(spark: SparkSession, tables: str) -> DataFrame:
    """The place of every document's pieces in training sequences of 2048 tokens."""
    packed = packing.pack_documents(_documents(spark, tables), tokenizer_file("word_bpe_49k.json"), SEQUENCE_TOKENS,
                                    with_ids=False)
    return packed.select(F.col("id").alias("doc_id"), "piece", "start", "length", "ids_crc32",
                         F.col("sequence").alias("sequence_id"), "offset")


def near_duplicate_groups(spark: SparkSession, tables: str) -> DataFrame:
    """The group of near copies that every document belongs to, named by its smallest id."""
    return jaccard_join.near_duplicates(_documents(spark, tables)).drop("text_hash").withColumnRenamed("id", "doc_id")


def shared_passages(spark: SparkSession, tables: str) -> DataFrame:
    """Passages of 50 words or more that documents share, up to a quarter of their words changed."""
    found = fuzzy_passages.shared_passages(_documents(spark, tables))
    return found.withColumnsRenamed({"id": "doc_id", "other_id": "other_doc_id"})


def exact_duplicate_groups(spark: SparkSession, tables: str) -> DataFrame:
    """The group of equal texts that every document belongs to; the largest id stays."""
    groups = exact_dedup.duplicate_groups(_documents(spark, tables), keep="largest")
    return groups.select(F.col("id").alias("doc_id"), "keep_id", "group_size",
                         F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")


def quality_ledger(spark: SparkSession, tables: str) -> DataFrame:
    """Measurements, failed rules and the current policy's verdict for every document."""
    entries = quality_rules.ledger(_documents(spark, tables).select("doc_id", "text"))
    failed = F.col("failed_rules")
    return entries.select("doc_id", *[F.col(f"measures.{m}") for m in quality_rules.MEASURES if m != "n_lines"],
                          (~quality_rules.passes(failed, "base")).alias("base_failed"),
                          quality_rules.passes(failed, "v1").alias("kept"), failed)


def token_alignments(spark: SparkSession, tables: str) -> DataFrame:
    """How a byte-level and a SentencePiece tokenizer's tokens line up in every document."""
    aligned, _ = token_alignment.align_tokens(_documents(spark, tables), tokenizer_file("byte_bpe_50k.json"),
                                              tokenizer_file("piece_bpe_32k.model"))
    return aligned.withColumnRenamed("id", "doc_id")


def vector_clusters(spark: SparkSession, tables: str) -> DataFrame:
    """The nearest of 40 centroids for every embedding, after five rounds."""
    return centroid_clusters.cluster(load(spark, tables, "embeddings")).withColumnRenamed("id", "vec_id")


def class_model_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Log probability of every document by single words and by word classes; a tenth of them is held out."""
    number = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary"))
    return class_model.class_scores(_documents(spark, tables), number % 10 == 0).withColumnRenamed("id", "doc_id")
