"""Prepare the ``documents`` table for training: filter, de-duplicate, clean and pack.

``STAGES`` names the steps in order. Each takes the session, the documents
that the step before kept, and the folder of the tables; ``run`` writes every
step's result as Parquet under the checkpoint folder and reads it again for
the next one. All but the last return the columns of ``documents``, whatever
further ones it has and however they are named. An empty table stays empty.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from runstats.llm import exact_dedup, jaccard_join, packing, quality_rules, repeated_text
from runstats.llm.columns import unused
from runstats.llm.queries import SEQUENCE_TOKENS, tokenizer_file
from runstats.plans.tables import load
from runstats.session import scratch_path

#: Passages of so many bytes are removed where they recur: fifty words of four letters and a space each.
PASSAGE_BYTES = 250


def quality(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents that pass the current quality policy."""
    measures, failed = unused(docs, "measures", "failed")
    entries = quality_rules.ledger(docs, measures=measures, failed=failed)
    return entries.filter(quality_rules.passes(F.col(failed), "v1")).select(*[f"`{c}`" for c in docs.columns])


def exact_copies(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """One document of each group of equal texts: the one with the smallest id.

    Rows repeated with their id stay once.
    """
    groups = exact_dedup.duplicate_groups(docs)
    stays = F.col("id").eqNullSafe(F.col("keep_id"))
    copy_id, sha = unused(docs, "copy_id", "sha")
    dropped = groups.filter(~stays).select(F.col("id").alias(copy_id), F.col("text_sha256").alias(sha)).distinct()
    digest = F.sha2(F.coalesce("text", F.lit("")), 256)
    kept = docs.join(dropped, docs["doc_id"].eqNullSafe(F.col(copy_id)) & (digest == F.col(sha)), "left_anti")
    repeated = groups.filter(stays).groupBy("id", "text_sha256").count().filter("count > 1")
    return kept.dropDuplicates(["doc_id", "text"]) if repeated.limit(1).count() else kept


def near_copies(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """One document of each group of near copies: the one with the smallest id.

    Rows without an id stay, and so does an unrelated text that shares its id with a near copy.
    """
    groups = jaccard_join.near_duplicates(docs)
    copy_id, copy_hash = unused(docs, "copy_id", "copy_hash")
    dropped = (groups.filter("id <> component_id")
               .select(F.col("id").alias(copy_id), F.col("text_hash").alias(copy_hash)).distinct())
    same = (docs["doc_id"] == F.col(copy_id)) & (F.xxhash64(docs["text"]) == F.col(copy_hash))
    return docs.join(dropped, same, "left_anti")


def repeated_passages(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents without the passages of ``PASSAGE_BYTES`` or more that recur; a character cut in two goes as well."""
    removed, kept = unused(docs, "removed_spans", "kept_bytes")
    cut = repeated_text.without_repeats(docs, removed=removed, kept=kept, size=PASSAGE_BYTES)
    text = F.when(F.size(removed) == 0, F.col("text")).otherwise(repeated_text.whole_characters(kept))
    changed = {"text": text}
    if "n_chars" in docs.columns:
        changed["n_chars"] = F.when(F.size(removed) == 0, F.col("n_chars")).otherwise(F.length(text).cast("long"))
    return cut.withColumns(changed).select(*[f"`{c}`" for c in docs.columns])


def pack(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Token ids of every document's pieces with their place in training sequences."""
    packed = packing.pack_documents(docs, tokenizer_file("word_bpe_49k.json"), SEQUENCE_TOKENS)
    return packed.withColumnsRenamed({"id": "doc_id", "sequence": "sequence_id"})


STAGES = [
    ("quality rules", quality),
    ("exact dedup", exact_copies),
    ("near duplicates", near_copies),
    ("repeated passages", repeated_passages),
    ("packing", pack),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """All stages over the ``documents`` table; returns the packed pieces."""
    docs = load(spark, tables, "documents")
    for name, stage in STAGES:
        path = scratch_path(spark, name.replace(" ", "-"))
        stage(spark, docs, tables).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
