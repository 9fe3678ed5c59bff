"""The report job over the ``run_files`` table, one function per report.

Each lands the files, writes the report as a table under the checkpoint
folder and reads it back, as ``python -m runstats.plans.reports`` does for a
folder of files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from runstats.operators import ranking, sequence
from runstats.plans.landing import land_run_files
from runstats.plans.reports import run_reports, write_report
from runstats.plans.tables import load
from runstats.session import scratch_path


def _report(spark: SparkSession, tables_dir: str, report: str, order: str = "slowest") -> DataFrame:
    out = scratch_path(spark, f"report-{report}-{order}")
    paths = run_reports(spark, load(spark, tables_dir, "run_files"), out, order, [report])
    return spark.read.parquet(paths[report])


def step_runtime_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Duration statistics of every default step."""
    return _report(spark, tables_dir, "step_runtime")


def slowest_per_step_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The slowest runs of every default step."""
    return _report(spark, tables_dir, "per_step", "slowest")


def fastest_per_step_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fastest runs of every default step."""
    return _report(spark, tables_dir, "per_step", "fastest")


def processing_span_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every run's time from the start to the end of processing."""
    return _report(spark, tables_dir, "span")


def slowest_runs_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The runs with the longest processing time."""
    return _report(spark, tables_dir, "runs", "slowest")


def fastest_runs_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The runs with the shortest processing time."""
    return _report(spark, tables_dir, "runs", "fastest")


def slowest_elapsed_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The runs with the longest time between their first and last event."""
    return _report(spark, tables_dir, "elapsed", "slowest")


def fastest_elapsed_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The runs with the shortest time between their first and last event."""
    return _report(spark, tables_dir, "elapsed", "fastest")


def discovered_step_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Duration statistics of the steps found in the events themselves."""
    return _report(spark, tables_dir, "discovered")


def slowest_runs_per_tenant(spark: SparkSession, tables_dir: str, order: str = "slowest", k: int = 5) -> DataFrame:
    """The runs of each tenant with the longest processing time; documents without a tenant are one more."""
    out = scratch_path(spark, "report-tenants")
    paths = land_run_files(load(spark, tables_dir, "run_files"), out, ("tenant",))
    totals = sequence.matched_span_totals_by(spark.read.parquet(paths["events"]), "tenant")
    return spark.read.parquet(write_report(
        ranking.top_runs_per_group(totals, "tenant", "processing_ms", order, k), f"{out}/tenants"))
