"""Parsed run documents: ``source string, id string, stats array<struct<id, state, utcTimeStamp>>``.

Rows equal in ``source`` are copies of one document, so every operator
first keeps one row per source.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from runstats.operators.events import ID, SEQ, SOURCE, STATE, TS


def unique_documents(docs: DataFrame) -> DataFrame:
    """One row per document (per ``source``)."""
    return docs.dropDuplicates([SOURCE])


def explode_events(docs: DataFrame) -> DataFrame:
    """One row per ``stats`` element, keeping both the document's and the event's id.

    NULL or empty ``stats`` give no row; elements with NULL fields are kept.
    """
    d = unique_documents(docs)
    ex = d.select(SOURCE, F.col(ID).alias("doc_id"), F.posexplode(F.col("stats")).alias("_pos", "_e"))
    return ex.select(SOURCE, "doc_id", F.col("_pos").cast("bigint").alias(SEQ), F.col("_e")[ID].alias("event_id"),
                     F.col("_e")[STATE].alias(STATE), F.col("_e")[TS].alias(TS))


KEYS = ("auto", "event", "document")


def run_key(key: str = "auto", event_id="event_id", doc_id="doc_id"):
    """Which id keys a run: ``auto`` takes the event's own id, else the document's;
    ``event`` and ``document`` force one level."""
    if key == "auto":
        return F.coalesce(F.col(event_id), F.col(doc_id))
    if key == "event":
        return F.col(event_id)
    if key == "document":
        return F.col(doc_id)
    raise ValueError(f"key must be one of {KEYS}, not {key!r}")


def flatten_events(docs: DataFrame, key: str = "auto") -> DataFrame:
    """The flat event table of the documents, keyed as ``key`` says (see :func:`run_key`).

    Elements without a key are left out; state and instant are kept as they
    are, NULLs included.
    """
    ex = explode_events(docs)
    k = run_key(key)
    return ex.where(k.isNotNull()).select(k.alias(ID), SOURCE, SEQ, STATE, TS)


def run_summary(docs: DataFrame) -> DataFrame:
    """Per document: the number of events and the first and last recorded state (by position)."""
    d = unique_documents(docs)
    stats = F.col("stats")
    return d.select(
        SOURCE, ID,
        F.when(stats.isNotNull(), F.size(stats)).cast("int").alias("n_events"),
        F.try_element_at(stats, F.lit(1))[STATE].alias("first_state"),
        F.try_element_at(stats, F.lit(-1))[STATE].alias("last_state"))


def run_counts(docs: DataFrame) -> DataFrame:
    """Number of distinct run keys among all events (NULL counting once) and of non-NULL keys."""
    ex = explode_events(docs).select(run_key().alias("_k"))
    keys = ex.groupBy("_k").agg(F.lit(1).alias("_one"))
    return keys.agg(F.count(F.lit(1)).cast("bigint").alias("n_runs"),
                    F.count("_k").cast("bigint").alias("n_with_id"))
