"""Approximate queries against exact brute-force answers and their stated error bounds."""

import duckdb
import pytest

from folders import data_dir
from runstats.operators.stats import approx_step_percentiles
from runstats.plans import runs


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_approx_run_counts_within_five_percent(spark, scale):
    tables = f"{data_dir()}/{scale}"
    exact = dict(duckdb.sql(
        f"SELECT state, count(DISTINCT id) FROM read_parquet('{tables}/state_events.parquet') "
        "WHERE state IS NOT NULL AND utcTimeStamp IS NOT NULL GROUP BY state").fetchall())
    got = {r.state: r.approx_runs for r in runs.approx_run_counts(spark, tables).collect()}
    assert set(got) == set(exact)
    for s, n in exact.items():
        assert abs(got[s] - n) <= max(0.05 * n, 1), (s, got[s], n)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_approx_percentiles_rank_bound(spark, scale):
    tables = f"{data_dir()}/{scale}"
    durations = {}
    for r in runs.step_durations(spark, tables).where("duration_ms IS NOT NULL").collect():
        durations.setdefault(r.step_no, []).append(r.duration_ms)
    got = {r.step_no: r for r in runs.approx_step_percentiles(spark, tables).collect()}
    assert len(got) == 11
    for step, values in durations.items():
        values.sort()
        n = len(values)
        for p, name in ((0.1, "percentile10"), (0.5, "percentile50"), (0.9, "percentile90")):
            v = getattr(got[step], name)
            positions = [i for i, x in enumerate(values) if x == v]
            assert positions, (step, name, v)
            assert min(abs(i - p * (n - 1)) for i in positions) <= 0.01 * n, (step, name)


@pytest.mark.parametrize("n", [1, 2, 7, 60, 99, 100, 250])
def test_approx_percentiles_take_the_nearest_position(spark, n):
    durations = spark.range(n).selectExpr("1 AS step_no", "id AS duration_ms")
    row = approx_step_percentiles(durations).where("step_no = 1").first()
    for p, name in ((0.1, "percentile10"), (0.5, "percentile50"), (0.9, "percentile90")):
        assert abs(row[name] - p * (n - 1)) <= max(0.5, 0.01 * n) + 1e-9, (n, name, row[name])
