"""Queries and jobs over landed run files (the ``run_files`` table or a folder)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from runstats.plans.tables import load
from runstats.session import scratch_path
from runstats.sources import landed


def _files(spark, tables_dir) -> DataFrame:
    return load(spark, tables_dir, "run_files")


def json_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each run file parsed with the fixed run-document schema."""
    return landed.scan_run_files(_files(spark, tables_dir))


def json_scan_inferred(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each run file parsed with a schema inferred from the files."""
    return landed.scan_run_files_inferred(_files(spark, tables_dir))


def json_scan_glob(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The files a ``*.json`` folder read takes, newest version each."""
    return landed.glob_listing(_files(spark, tables_dir))


def _parsed(spark, tables_dir) -> DataFrame:
    return landed.parse_latest(_files(spark, tables_dir))


def ingest_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Status and event count of every considered file."""
    return landed.ingest_audit(_parsed(spark, tables_dir))


def quarantine_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected files with reason and content."""
    return landed.quarantine(_parsed(spark, tables_dir))


def land_run_files(files: DataFrame, out_dir: str, fields: tuple[str, ...] = ()) -> dict[str, str]:
    """Land run files once: write the event table, the per-file log and the quarantine.

    The parsed files are written first, so the three outputs come from one
    parse and the parse is not repeated per output.  ``fields`` names text
    fields of the documents that the event table carries, such as ``tenant``.
    """
    spark = files.sparkSession
    paths = {k: f"{out_dir}/{k}" for k in ("parsed", "events", "audit", "quarantine")}
    landed.parse_latest(files, fields=fields).write.mode("overwrite").parquet(paths["parsed"])
    parsed = spark.read.parquet(paths["parsed"])
    landed.accepted_events(parsed, fields).write.mode("overwrite").parquet(paths["events"])
    landed.run_log(parsed).write.mode("overwrite").parquet(paths["audit"])
    landed.quarantine(parsed).write.mode("overwrite").parquet(paths["quarantine"])
    return paths


def run_files_to_events(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Land the run_files table under ``out_dir`` and read the event table back."""
    out_dir = out_dir or scratch_path(spark, "landed")
    paths = land_run_files(_files(spark, tables_dir), out_dir)
    return spark.read.parquet(paths["events"])


def json_scan_tolerant(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted run documents only; rejected files are set aside, not failed on."""
    good, _ = landed.split_valid(_parsed(spark, tables_dir))
    return good.select(F.col("path").alias("source"), F.col("doc_id").alias("id"), "stats")
