"""Concurrency, paths, tenants and step tables against plain walks over made-up events."""

import random
from collections import Counter, defaultdict

import pytest

from runstats.model import DEFAULT_MODEL
from runstats.operators import ranking, sequence, steps

SCHEMA = "id string, source string, seq long, state string, utcTimeStamp long"


@pytest.fixture(scope="module")
def rows():
    r = random.Random(4)
    out = []
    for f in range(60):
        at = r.randrange(3000)
        # most files share an id, and one state takes most of the time
        name = "shared" if f % 3 else f"r{f}"
        for seq in range(r.choice([1, 2, 5, 40])):
            out.append((name, f"f{f}", seq, r.choice(["BUSY", "BUSY", "BUSY", "NEW", "DONE"]), at))
            at += r.choice([0, 1, 7, 400, -30])
    return out + out[:50] + [("x", "fx", 0, None, 5), ("x", "fx", 1, "NEW", None)]


def walks(rows):
    files = defaultdict(list)
    for i, source, seq, state, ts in set(rows):
        if state is not None and ts is not None:
            files[i, source].append((seq, ts, state))
    return {k: sorted(v) for k, v in files.items()}


@pytest.mark.parametrize("range_bits", [3, 22])
def test_peak_concurrency(spark, rows, range_bits):
    stays = [(a[2], a[1], b[1]) for f in walks(rows).values() for a, b in zip(f, f[1:]) if b[1] > a[1]]
    expected = {}
    for state in {s for s, _, _ in stays}:
        own = [(a, b) for s, a, b in stays if s == state]
        n, at = max((sum(a <= t < b for a, b in own), -t) for t, _ in own)
        expected[state] = n, -at
    found = sequence.peak_concurrency(spark.createDataFrame(rows, SCHEMA), range_bits).collect()
    assert {r.state: (r.peak, r.peak_at_ms) for r in found} == expected


def test_overlapping_stays(spark):
    stays = [(100, 200), (150, 300), (200, 250)]
    rows = [("r", f"f{i}", k, s, t) for i, (a, b) in enumerate(stays) for k, (s, t) in enumerate([("S", a), ("E", b)])]
    assert [tuple(r) for r in sequence.peak_concurrency(spark.createDataFrame(rows, SCHEMA)).collect()] == [("S", 2, 150)]


def test_state_paths(spark, rows):
    files, elapsed, runs = Counter(), Counter(), defaultdict(set)
    for (i, _), f in walks(rows).items():
        path = " -> ".join(s for _, _, s in f)
        files[path] += 1
        elapsed[path] += f[-1][1] - f[0][1]
        runs[path].add(i)
    found = sequence.state_paths(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {tuple(r) for r in found} == {(p, n, len(runs[p]), elapsed[p] / n) for p, n in files.items()}


def test_totals_and_ranks_per_field(spark):
    rows = [(i, f"{t}{i}{k}", n, s, at, t) for t, size in (("a", 3), (None, 2)) for i in ("p", "q") for k in range(size)
            for n, (s, at) in enumerate([("S", 10), ("E", 10 + size + k)])]
    totals = sequence.matched_span_totals_by(spark.createDataFrame(rows, SCHEMA + ", tenant string"), "tenant", "S", "E")
    top = ranking.top_runs_per_group(totals, "tenant", "processing_ms", k=1).collect()
    assert {tuple(r) for r in top} == {("a", 1, "p", 12), (None, 1, "p", 5)}


def test_step_table_needs_no_job_to_build(spark):
    events = spark.createDataFrame([("r", "f", 0, "A", 5), ("r", "f", 1, "B", 9), ("q", "g", 0, "A", 1)], SCHEMA)
    table = spark.createDataFrame([("m", 1, "A", "B"), ("m", 2, "B", "NEVER"), ("n", 1, "B", "A")],
                                  "model string, step_no int, from_state string, to_state string")
    spark.sparkContext.setJobGroup("build", "")
    built = steps.table_durations(events, table)
    assert not spark.sparkContext.statusTracker().getJobIdsForGroup("build")
    assert {(r.model, r.step_no, r.id, r.duration_ms) for r in built.collect()} == {
        ("m", 1, "r", 4), ("m", 2, "r", None), ("n", 1, "r", -4), ("m", 1, "q", None), ("m", 2, "q", None), ("n", 1, "q", None)}


def test_wide_durations_back_to_rows(spark, rows):
    events = spark.createDataFrame([("r", "f", k, s, k * k) for k, s in enumerate(DEFAULT_MODEL.states)], SCHEMA)
    back = steps.durations_by_column(steps.step_durations_wide(events)).collect()
    assert {tuple(r) for r in back} == {("r", s.plain_label, 2 * s.step_no - 1) for s in DEFAULT_MODEL.steps}
