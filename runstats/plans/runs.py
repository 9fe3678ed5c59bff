"""Run analytics over the collected ``state_events`` table.

Each function takes a session and the folder holding the tables and returns
a lazy DataFrame; nothing runs until the caller acts on it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from runstats import functions as fn
from runstats.model import DEFAULT_MODEL, PIPELINE_STATES, SPAN_END, SPAN_START
from runstats.operators import events as ev
from runstats.operators import ranking, sequence, stats, steps
from runstats.plans.reports import write_report
from runstats.plans.tables import load
from runstats.session import scratch_path

EVENT_TABLE = "state_events"


def _events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load(spark, tables_dir, EVENT_TABLE)


def _durations(spark, tables_dir) -> DataFrame:
    return steps.step_durations(_events(spark, tables_dir), DEFAULT_MODEL)


def _step_table(spark, tables_dir) -> DataFrame:
    """Every step of every model once."""
    table = load(spark, tables_dir, "step_model").select("model", F.col("step_no").cast("int"), "from_state", "to_state")
    return table.dropDuplicates(["model", "step_no"])


def filter_states(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows of the span's start and end states, unchanged."""
    return ev.filter_states(_events(spark, tables_dir), (SPAN_START, SPAN_END))


def first_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Earliest entry time of each run and state."""
    return ev.first_events(_events(spark, tables_dir), "earliest")


def first_events_by_position(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Entry time of the first-recorded event of each run and state."""
    return ev.first_events(_events(spark, tables_dir), "first")


def state_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per run with the earliest time of each of the twelve states."""
    return ev.state_matrix(_events(spark, tables_dir), PIPELINE_STATES)


def state_timeline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All entry times of each state of each run, in recorded order."""
    return ev.state_timeline(_events(spark, tables_dir))


def step_durations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per run and default step."""
    return _durations(spark, tables_dir)


def negative_step_durations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Step durations below zero."""
    return steps.negative_durations(_durations(spark, tables_dir))


def missing_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Step durations under the ``coarse`` model of the step_model table."""
    coarse = _step_table(spark, tables_dir).where(F.col("model") == "coarse")
    d = steps.table_durations(_events(spark, tables_dir), coarse)
    return d.select("id", "step_no", "from_state", "to_state", "duration_ms")


def step_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """n, min, max and mean of each default step."""
    return stats.step_stats(_durations(spark, tables_dir), DEFAULT_MODEL)


def step_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """n, min, max, mean and exact percentiles of each default step."""
    return stats.step_report(_durations(spark, tables_dir), DEFAULT_MODEL)


def step_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact 10th, 50th and 90th percentiles of each default step."""
    return stats.step_percentiles(_durations(spark, tables_dir), DEFAULT_MODEL)


def step_percentiles_ceil(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The exact percentiles rounded up to whole milliseconds."""
    return stats.ceil_percentiles(step_percentiles(spark, tables_dir))


def approx_step_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sketch-based percentiles of each default step."""
    return stats.approx_step_percentiles(_durations(spark, tables_dir), DEFAULT_MODEL)


def model_step_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Full statistics of every step of every model in the step_model table."""
    models = _step_table(spark, tables_dir)
    rep = stats.grouped_report(steps.table_durations(_events(spark, tables_dir), models), ["model", "step_no"])
    out = models.join(rep, ["model", "step_no"], "left")
    return out.select("model", F.col("step_no").cast("int"), "from_state", "to_state",
                      F.coalesce("n", F.lit(0)).cast("bigint").alias("n"), F.col("min").cast("bigint"),
                      F.col("max").cast("bigint"), F.col("mean").cast("double"),
                      "percentile10", "percentile50", "percentile90")


def fastest_per_step(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Five fastest runs of each default step, ties sharing a rank."""
    return ranking.top_per_step(_durations(spark, tables_dir), "fastest", 5)


def slowest_per_step(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Five slowest runs of each default step, ties sharing a rank."""
    return ranking.top_per_step(_durations(spark, tables_dir), "slowest", 5)


def top_steps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Five default steps with the largest mean, in step order."""
    return ranking.top_steps(step_stats(spark, tables_dir), "mean", "slowest", 5)


def span(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First PRE_PROCESSING to first PIPELINE_FINISHED per run."""
    return sequence.span(_events(spark, tables_dir))


def span_minutes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The processing span in minutes."""
    return span(spark, tables_dir).select("id", "span_ms", fn.to_minutes("span_ms").alias("span_minutes"))


def format_utc(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Span start and end instants as UTC text."""
    s = span(spark, tables_dir)
    return s.select("id", "start_ms", fn.format_utc("start_ms").alias("start_utc"), "end_ms",
                    fn.format_utc("end_ms").alias("end_utc"))


def transitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Neighbouring event pairs within each file."""
    return sequence.transitions(_events(spark, tables_dir))


def pair_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each PIPELINE_FINISHED matched to the latest earlier PRE_PROCESSING of its file."""
    return sequence.pair_spans(_events(spark, tables_dir))


def accumulated_span(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Matched spans summed per run over retries and files."""
    return sequence.accumulated_span(_events(spark, tables_dir))


def total_elapsed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per run, the sum over files of last minus first instant."""
    return sequence.total_elapsed(_events(spark, tables_dir))


def retried_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs with two or more matched spans."""
    return sequence.retried_runs(_events(spark, tables_dir))


def slowest_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Five runs with the largest accumulated span."""
    return ranking.top_runs(sequence.matched_span_totals(_events(spark, tables_dir)), "processing_ms", "slowest", 5)


def fastest_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Five runs with the smallest accumulated span; unfinished runs left out."""
    return ranking.top_runs(sequence.matched_span_totals(_events(spark, tables_dir)), "processing_ms", "fastest", 5)


def top_elapsed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Five runs with the largest total elapsed time."""
    return ranking.top_runs(total_elapsed(spark, tables_dir), "elapsed_ms", "slowest", 5)


def aligned_durations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Occurrence-aligned step durations within each file."""
    return steps.aligned_durations(_events(spark, tables_dir), DEFAULT_MODEL)


def discover_steps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Steps derived from the data by first appearance."""
    return steps.discover_steps(_events(spark, tables_dir))


def undeclared_states(spark: SparkSession, tables_dir: str) -> DataFrame:
    """State values outside the twelve pipeline states."""
    return ev.undeclared_states(_events(spark, tables_dir), PIPELINE_STATES)


def unfinished_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs that never reached DOCUMENT_PROCESSED."""
    return ev.unfinished_runs(_events(spark, tables_dir))


def approx_run_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct runs per state."""
    return ev.approx_run_counts(_events(spark, tables_dir))


def step_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Label and wide column name of every step of every model."""
    m = load(spark, tables_dir, "step_model").dropDuplicates(["model", "step_no"])
    return m.select("model", F.col("step_no").cast("int"),
                    fn.step_label("from_state", "to_state", "step_no").alias("label"),
                    fn.step_column_name("from_state", "to_state").alias("column_name"))


def step_latency_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per UTC day a step started and per default step: n, mean and exact median and 90th percentile.

    Shows latency trends and regressions over time; a run's step counts on
    the day its from-state was first entered.
    """
    d = steps.step_durations(_events(spark, tables_dir), DEFAULT_MODEL, with_start=True)
    d = d.where(F.col("duration_ms").isNotNull()).withColumn("day", fn.utc_day("start_ms"))
    rep = stats.grouped_report(d, ["day", "step_no", "step"], (0.5, 0.9))
    return rep.select("day", F.col("step_no").cast("int"), "step", F.col("n").cast("bigint"), "mean",
                      "percentile50", "percentile90")


def transition_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often each (from_state, to_state) neighbour pair occurs within files, in how many runs, and its mean gap.

    Pairs outside the normal order show how often runs retry, restart,
    skip a state or record events out of order.
    """
    t = sequence.transitions(_events(spark, tables_dir))
    return t.groupBy("from_state", "to_state").agg(
        F.count(F.lit(1)).alias("n_transitions"), F.countDistinct("id").alias("n_runs"),
        F.avg("gap_ms").alias("mean_gap_ms"))


def step_durations_wide(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per run with one duration column per default step, named ``FROM____TO``."""
    return steps.step_durations_wide(_events(spark, tables_dir), DEFAULT_MODEL)


def ordered_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five slowest runs of each step, sorted by step, then duration descending, then run id."""
    return ranking.order_report(slowest_per_step(spark, tables_dir), "slowest")


def report_roundtrip(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the step statistics report as a Parquet table and read it back, whole."""
    path = write_report(step_report(spark, tables_dir), out_dir or scratch_path(spark, "step-report"))
    return spark.read.parquet(path)


def discovered_state_matrix(spark: SparkSession, tables_dir: str, pick: str = "earliest") -> DataFrame:
    """One row per run and one column per state found in the data: the ``earliest`` or the ``first`` recorded time."""
    return ev.state_matrix(_events(spark, tables_dir), None, pick=pick)


def peak_concurrency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The most documents that were in each state at once, and when, to plan capacity."""
    return sequence.peak_concurrency(_events(spark, tables_dir))


def state_paths(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The different paths of documents through the states, how often and how fast each is taken."""
    return sequence.state_paths(_events(spark, tables_dir))
