"""Exact de-duplication by sorting contents.

Texts are range-partitioned by sampled splitters and sorted, so equal texts
lie side by side and are found by comparing neighbours in full. The splitters
see a short key of each text (its first bytes and a hash), which keeps their
sample small. A text with more copies than a partition's share of the rows is
dealt out over several runs of copies, which are then joined by digest.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from runstats.session import cut_lineage

KEY_BYTES = 32


def duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text: Column | str = "text",
                     keep: str = "smallest") -> DataFrame:
    """One row per row of ``docs``: ``id, keep_id, group_size, text_sha256``.

    ``text`` may be any expression that normalises the text. Equal texts form
    a group and its smallest (or ``largest``) id stays. Null texts count as
    empty. Null ids are never chosen unless a group has no other; of repeated
    ids each row is counted.
    """
    spark = docs.sparkSession
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    pick = {"smallest": F.min, "largest": F.max}[keep]
    body = F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit("")).cast("binary")
    rows = docs.select(F.col(id_col).alias("id"), body.alias("body")).withColumn("hash", F.xxhash64("body"))

    share = docs.count() // partitions + 1
    counts = rows.groupBy("hash").agg(F.count("*").alias("n"))
    # at most one hash per partition has more than a partition's share
    hot = counts.filter(F.col("n") > share).select("hash", F.ceil(2 * F.col("n") / share).cast("int").alias("runs"))
    dealt = (rows.join(F.broadcast(hot), "hash", "left")
             .withColumn("run", F.when(F.isnotnull("runs"), F.pmod(F.xxhash64("id"), "runs")).otherwise(F.lit(0))))

    key = [F.substring("body", 1, KEY_BYTES).alias("head"), "hash", "run"]
    ordered = dealt.select("id", "body", *key).repartitionByRange(partitions, "head", "hash", "run")
    equal = Window.partitionBy("head", "hash", "run", "body")
    found = cut_lineage(ordered.select(
        "id", "run", pick("id").over(equal).alias("run_keep"), F.count("*").over(equal).alias("run_size"),
        F.sha2("body", 256).alias("text_sha256")))

    runs = found.groupBy("text_sha256", "run").agg(F.first("run_keep").alias("run_keep"), F.first("run_size").alias("run_size"))
    same = Window.partitionBy("text_sha256")
    groups = runs.select("text_sha256", "run", pick("run_keep").over(same).alias("keep_id"),
                         F.sum("run_size").over(same).alias("group_size"))
    return found.join(groups, ["text_sha256", "run"]).select("id", "keep_id", "group_size", "text_sha256")
