"""Queries over the parsed ``run_documents`` table and its union with collected events."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from runstats.model import DEFAULT_MODEL
from runstats.operators import events as ev
from runstats.operators import stats, steps
from runstats.plans.tables import load
from runstats.sources import documents as docs


def _docs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load(spark, tables_dir, "run_documents")


def explode_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per stats element, with document and event ids."""
    return docs.explode_events(_docs(spark, tables_dir))


def flatten_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents as a flat event table."""
    return docs.flatten_events(_docs(spark, tables_dir))


def run_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: event count, first and last state."""
    return docs.run_summary(_docs(spark, tables_dir))


def run_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct run keys in the documents, with and without NULL."""
    return docs.run_counts(_docs(spark, tables_dir))


def document_step_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The step statistics report over the documents' events."""
    events = docs.flatten_events(_docs(spark, tables_dir))
    return stats.step_report(steps.step_durations(events, DEFAULT_MODEL), DEFAULT_MODEL)


def union_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Collected events together with the documents' events, matched by column name."""
    collected = load(spark, tables_dir, "state_events")
    parsed = docs.flatten_events(_docs(spark, tables_dir)).withColumn(
        "received_at", F.lit(None).cast("timestamp"))
    return ev.union_events(collected, parsed).select(
        "id", "source", "seq", "state", "utcTimeStamp", "received_at")
