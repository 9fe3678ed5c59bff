"""Whole jobs: read a folder of run documents and write latency reports.

``run_reports`` is the command-line job of the library: given a folder and
``slowest`` or ``fastest`` it lands the files once (events, per-file audit,
quarantine of rejected files), then writes each requested report as a
Parquet table.  Every report reads the landed event table, so the JSON is
parsed once per job however many reports are written.

Reports (names are the output folder names):

``step_runtime``   min, max, mean and exact 10/50/90% percentiles per default step
``per_step``       the five slowest or fastest runs of each step, ties sharing a rank
``span``           each run's first PRE_PROCESSING to first PIPELINE_FINISHED
``runs``           the five runs with the largest or smallest accumulated span
``elapsed``        the five runs with the largest or smallest total elapsed time
``discovered``     statistics over steps discovered from the documents
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession, functions as F

from runstats.model import DEFAULT_MODEL
from runstats.operators import ranking, sequence, stats, steps
from runstats.plans.landing import land_run_files
from runstats.sources import landed

REPORTS = ("step_runtime", "per_step", "span", "runs", "elapsed", "discovered")
FORMATS = ("parquet", "json", "csv", "orc")


def write_report(df: DataFrame, path: str, format: str = "parquet", mode: str = "overwrite") -> str:
    """Write a report table in full (never cut to a preview) and return its folder."""
    if format not in FORMATS:
        raise ValueError(f"format must be one of {FORMATS}, not {format!r}")
    w = df.write.mode(mode).format(format)
    if format == "csv":
        w = w.option("header", True)
    w.save(path)
    return path


def step_runtime_report(events: DataFrame) -> DataFrame:
    rep = stats.step_report(steps.step_durations(events, DEFAULT_MODEL), DEFAULT_MODEL)
    return rep.select("step_no", "step", "min", "max", "mean", "percentile10", "percentile50",
                      "percentile90").orderBy("step_no")


def per_step_report(events: DataFrame, order: str, k: int = 5) -> DataFrame:
    top = ranking.top_per_step(steps.step_durations(events, DEFAULT_MODEL), order, k)
    return ranking.order_report(top, order)


def span_report(events: DataFrame) -> DataFrame:
    return sequence.span(events)


def runs_report(events: DataFrame, order: str, k: int = 5) -> DataFrame:
    return ranking.top_runs(sequence.matched_span_totals(events), "processing_ms", order, k)


def elapsed_report(events: DataFrame, order: str, k: int = 5) -> DataFrame:
    return ranking.top_runs(sequence.total_elapsed(events), "elapsed_ms", order, k)


def discovered_step_report(events: DataFrame) -> DataFrame:
    """Statistics of occurrence-aligned durations over steps discovered from the events."""
    found = steps.discover_steps(events).select(
        "step_no", F.concat_ws(" -> ", "from_state", "to_state").alias("step"), "from_state", "to_state")
    dur = steps.aligned_durations(events, found)
    rep = stats.grouped_report(dur, ["step_no"])
    out = found.join(rep, "step_no", "left")
    return out.select(F.col("step_no").cast("int"), "step", F.coalesce("n", F.lit(0)).cast("bigint").alias("n"),
                      F.col("min").cast("bigint"), F.col("max").cast("bigint"), F.col("mean").cast("double"),
                      "percentile10", "percentile50", "percentile90").orderBy("step_no")


def build_report(name: str, events: DataFrame, order: str) -> DataFrame:
    if name == "step_runtime":
        return step_runtime_report(events)
    if name == "per_step":
        return per_step_report(events, order)
    if name == "span":
        return span_report(events)
    if name == "runs":
        return runs_report(events, order)
    if name == "elapsed":
        return elapsed_report(events, order)
    if name == "discovered":
        return discovered_step_report(events)
    raise ValueError(f"unknown report {name!r}; choose from {REPORTS}")


def run_reports(spark: SparkSession, source, out_dir: str, order: str = "slowest",
                reports=REPORTS) -> dict[str, str]:
    """Land a folder (or a landed-files frame) once and write the chosen reports.

    ``order`` must be ``slowest`` or ``fastest``; anything else is an error
    before any data is read.  Returns the folder of every written table.
    """
    ranking.check_order(order)
    for r in reports:
        if r not in REPORTS:
            raise ValueError(f"unknown report {r!r}; choose from {REPORTS}")
    files = landed.read_landed_files(spark, source) if isinstance(source, str) else source
    paths = land_run_files(files, out_dir)
    events = spark.read.parquet(paths["events"])
    for r in reports:
        paths[r] = write_report(build_report(r, events, order), f"{out_dir}/{r}")
    return paths


def main(argv=None) -> None:
    """``python -m runstats.plans.reports -d DIR -o slowest|fastest --out OUT``."""
    p = argparse.ArgumentParser(description="Step latency reports over a folder of run documents.")
    p.add_argument("-d", "--directory", required=True, help="folder of run documents (*.json)")
    p.add_argument("-o", "--option", default="slowest", choices=ranking.ORDERS, help="slowest or fastest runs")
    p.add_argument("--out", required=True, help="folder for the report tables")
    p.add_argument("--reports", default=",".join(REPORTS), help="comma-separated report names")
    a = p.parse_args(argv)
    spark = SparkSession.builder.appName("runstats-reports").getOrCreate()
    paths = run_reports(spark, a.directory, a.out, a.option, [r for r in a.reports.split(",") if r])
    for name, path in paths.items():
        print(f"{name}\t{path}")


if __name__ == "__main__":
    main()
