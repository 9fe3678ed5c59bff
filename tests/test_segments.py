"""Segmented per-file windows agree with a plain sequential walk, however small the segments."""

import random

import pytest
from pyspark.sql import functions as F

from runstats.model import StepModel
from runstats.operators import sequence, steps

STATES = ["PRE_PROCESSING", "PIPELINE_FINISHED", "NEW", "OCR_FINISHED"]


@pytest.fixture()
def long_files(spark, monkeypatch):
    monkeypatch.setattr(sequence, "SEGMENT_BITS", 2)
    rnd = random.Random(7)  # made-up long files with random states
    rows = [(f"id{f % 3}", f"file{f}.json", i, rnd.choice(STATES), rnd.randint(0, 1000))
            for f in range(6) for i in range(40)]
    rows += rows[:30]  # exact copies
    df = spark.createDataFrame(rows, "id string, source string, seq bigint, state string, utcTimeStamp bigint")
    ordered = sorted(set(rows), key=lambda r: (r[0], r[1], r[2], r[4], r[3]))
    return df, ordered


def test_transitions(long_files):
    df, ev = long_files
    want = sorted((b[0], b[1], b[2], a[3], b[3], b[4] - a[4])
                  for a, b in zip(ev, ev[1:]) if (a[0], a[1]) == (b[0], b[1]))
    assert sorted(tuple(r) for r in sequence.transitions(df).collect()) == want


def test_pair_spans(long_files):
    df, ev = long_files
    want, last = [], {}
    for r in ev:
        if r[3] == "PRE_PROCESSING":
            last[(r[0], r[1])] = r[4]
        elif r[3] == "PIPELINE_FINISHED":
            s = last.get((r[0], r[1]))
            want.append((r[0], r[1], r[2], s, r[4], None if s is None else r[4] - s))
    got = [tuple(r) for r in sequence.pair_spans(df).collect()]
    assert sorted(got, key=repr) == sorted(want, key=repr)


def test_occurrences(long_files):
    df, ev = long_files
    want, n = [], {}
    for r in ev:
        k = (r[0], r[1], r[3])
        n[k] = n.get(k, 0) + 1
        want.append(r + (n[k],))
    assert sorted(tuple(r) for r in sequence.occurrences(df).collect()) == sorted(want)


def test_events_are_shuffled_once_for_their_neighbours(spark):
    events = spark.createDataFrame([("a", "a.json", 0, "NEW", 1)], "id string, source string, seq long, state string, utcTimeStamp long")
    local = sequence.file_events(events).withColumn("_n", F.row_number().over(sequence._segment_window()))
    plan = local._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1


def test_aligned_durations(long_files):
    df, ev = long_files
    df = df.union(df.sparkSession.createDataFrame(  # made-up short files beside the long ones
        [("id0", "short.json", i, STATES[i % 2], 10 * i) for i in range(3)], df.schema))
    ev = ev + [("id0", "short.json", i, STATES[i % 2], 10 * i) for i in range(3)]
    times = {}
    for r in ev:
        times.setdefault((r[0], r[1], r[3]), []).append(r[4])
    want = sorted((i, f, 1, j + 1, b - a) for i, f, s in times if s == STATES[0]
                  for j, (a, b) in enumerate(zip(times[i, f, s], times.get((i, f, STATES[1]), []))))
    got = steps.aligned_durations(df, StepModel.from_pairs([(STATES[0], STATES[1])])).drop("step").collect()
    assert sorted(tuple(r) for r in got) == want


def test_short_files_are_shuffled_once_for_their_aligned_durations(spark):
    # made-up files
    rows = [(f"id{f}", f"{f}.json", i, s, i) for f in range(50) for i, s in enumerate(STATES)]
    df = spark.createDataFrame(rows, "id string, source string, seq long, state string, utcTimeStamp long")
    segments = sequence.file_segments(df)
    assert segments.count() == 50 and segments.where("_long").isEmpty()
    found = steps.aligned_durations(df, StepModel.from_pairs([(STATES[0], STATES[1])]))
    branches = found._jdf.queryExecution().optimizedPlan().children()
    first = branches.apply(0).toString()
    assert first.count("Aggregate [") == 1 and "Join" not in first and "Window" not in first
