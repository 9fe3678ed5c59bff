"""Physical plan shape: pruning, pushdown, bounded top-k and no Python evaluation."""

import pytest

from folders import data_dir
from runstats.plans import documents, employees, landing, runs, shared

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF",
                "MapInArrow", "FlatMapCoGroupsInPandas")
BATCH_QUERIES = [(m, n) for m, names in [
    (runs, ["filter_states", "first_events", "first_events_by_position", "state_matrix", "state_timeline",
            "step_durations", "negative_step_durations", "step_stats", "step_percentiles", "approx_step_percentiles",
            "fastest_per_step", "slowest_per_step", "top_steps", "span", "format_utc", "transitions", "pair_spans",
            "accumulated_span", "total_elapsed", "retried_runs", "slowest_runs", "fastest_runs", "top_elapsed",
            "aligned_durations", "discover_steps", "undeclared_states", "unfinished_runs", "approx_run_counts"]),
    (documents, ["explode_events", "flatten_events", "run_summary", "run_counts", "document_step_stats",
                 "union_runs"]),
    (landing, ["json_scan", "json_scan_glob", "ingest_audit", "quarantine_documents"]),
    (employees, ["employee_division", "employee_manager", "table_contract_violations", "third_highest_salary",
                 "third_highest_per_division", "unresolved_references"]),
    (shared, ["project_events", "shared_events_step_stats", "shared_events_span", "shared_third_highest"]),
] for n in names]


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("module,name", BATCH_QUERIES, ids=[n for _, n in BATCH_QUERIES])
def test_no_python_evaluation(spark, module, name):
    p = plan(getattr(module, name)(spark, f"{data_dir()}/sf0.001"))
    assert not [n for n in PYTHON_NODES if n in p], name


def test_per_step_top_k_is_limited_before_the_shuffle(spark):
    p = plan(runs.slowest_per_step(spark, f"{data_dir()}/sf0.001"))
    assert "WindowGroupLimit" in p and "Partial" in p


def test_global_top_k_is_a_bounded_sort(spark):
    for f in (runs.slowest_runs, runs.top_elapsed, employees.third_highest_salary):
        assert "TakeOrderedAndProject" in plan(f(spark, f"{data_dir()}/sf0.001")), f.__name__


def test_scan_reads_only_needed_columns_and_pushes_filters(spark):
    df = runs.span(spark, f"{data_dir()}/sf0.001")
    p = df._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<id:string,state:string,utcTimeStamp:bigint>" in p
    assert "PushedFilters: [IsNotNull(state), IsNotNull(utcTimeStamp)]" in p


def test_state_matrix_is_one_aggregation(spark):
    p = plan(runs.state_matrix(spark, f"{data_dir()}/sf0.001"))
    assert p.count("Exchange") == 1 and "partial_min" in p


def test_per_file_windows_are_split_by_segment(spark):
    for f in (runs.transitions, runs.pair_spans, runs.aligned_durations):
        p = plan(f(spark, f"{data_dir()}/sf0.001"))
        assert "_segment" in p and "hashpartitioning(id" in p, f.__name__
        windows = [line for line in p.splitlines() if "Window [" in line and "seq" in line]
        assert windows and all("_segment" in w for w in windows), f.__name__


def test_copies_collapse_before_the_first_shuffle(spark):
    """Between every scan of the events and the first exchange above it sits a map-side aggregate."""
    p = plan(runs.transitions(spark, f"{data_dir()}/sf0.001"))
    lines = p.splitlines()
    scans = [i for i, line in enumerate(lines) if "FileScan" in line]
    assert scans
    for i in scans:
        depth = lines[i].index("FileScan")
        passed = []
        for line in reversed(lines[:i]):
            op = line.lstrip(" :+-*()0123456789")
            if not op or line.index(op) >= depth:
                continue
            depth = line.index(op)
            if op.startswith("Exchange"):
                break
            passed.append(op)
        assert any("Aggregate" in op for op in passed), passed


def test_neighbours_of_ordinary_files_need_no_window(spark):
    """Only files of several segments are sorted for a window; the others are put in order in their own row."""
    p = runs.transitions(spark, f"{data_dir()}/sf0.001")._jdf.queryExecution().optimizedPlan().toString()
    ordinary, long = p.split("\n:- ", 1)[1].split("\n+- ", 1)
    assert "sort_array" in ordinary and "Window" not in ordinary
    assert "Window" in long
