"""Hand-worked expectations on small, made-up runs."""

import pytest

from runstats.model import DEFAULT_MODEL, PIPELINE_STATES
from runstats.operators import events as ev
from runstats.operators import ranking, sequence, stats, steps

EVENT_SCHEMA = "id string, source string, seq bigint, state string, utcTimeStamp bigint"
MULT = [1, 2, 3, 4, 5, 5, 10]


def complete_runs(spark):
    """Seven made-up complete runs; step k of run r lasts 100 * k * m(r) ms."""
    rows = []
    for r, m in enumerate(MULT, start=1):
        for k, state in enumerate(PIPELINE_STATES):
            rows.append((f"run-{r}", f"run-{r}.json", k, state, 1670000000000 + 1000000 * r + 50 * m * k * (k + 1)))
    return spark.createDataFrame(rows, EVENT_SCHEMA)


def test_complete_runs_step_statistics(spark):
    d = steps.step_durations(complete_runs(spark))
    assert d.count() == 77
    rep = {r.step_no: r for r in stats.step_report(d).collect()}
    assert len(rep) == 11
    for k in range(1, 12):
        r = rep[k]
        assert (r.n, r.min, r.max) == (7, 100 * k, 1000 * k)
        assert r.mean == pytest.approx(3000 * k / 7)
        assert r.percentile10 == pytest.approx(160 * k)
        assert r.percentile50 == pytest.approx(400 * k)
        assert r.percentile90 == pytest.approx(700 * k)
    ceil = {r.step_no: r for r in stats.ceil_percentiles(stats.step_percentiles(d)).collect()}
    assert [ceil[k].percentile90 for k in range(1, 12)] == [700 * k for k in range(1, 12)]


def test_complete_runs_rankings(spark):
    d = steps.step_durations(complete_runs(spark))
    fast = ranking.top_per_step(d, "fastest", 5).collect()
    slow = ranking.top_per_step(d, "slowest", 5).collect()
    assert len(fast) == 66 and len(slow) == 55
    assert sorted((r.id, r.rank) for r in fast if r.step_no == 3) == [
        ("run-1", 1), ("run-2", 2), ("run-3", 3), ("run-4", 4), ("run-5", 5), ("run-6", 5)]
    assert sorted((r.id, r.rank) for r in slow if r.step_no == 3) == [
        ("run-3", 5), ("run-4", 4), ("run-5", 2), ("run-6", 2), ("run-7", 1)]


def test_complete_runs_spans_and_top_runs(spark):
    e = complete_runs(spark)
    span = {r.id: r.span_ms for r in sequence.span(e).collect()}
    acc = {r.id: r.processing_ms for r in sequence.accumulated_span(e).collect()}
    el = {r.id: r.elapsed_ms for r in sequence.total_elapsed(e).collect()}
    for r, m in enumerate(MULT, start=1):
        assert span[f"run-{r}"] == acc[f"run-{r}"] == 4200 * m
        assert el[f"run-{r}"] == 6600 * m
    slow = [r.id for r in ranking.top_runs(sequence.accumulated_span(e), "processing_ms", "slowest").collect()]
    fast = [r.id for r in ranking.top_runs(sequence.accumulated_span(e), "processing_ms", "fastest").collect()]
    assert slow == ["run-7", "run-5", "run-6", "run-4", "run-3"]
    assert fast == ["run-1", "run-2", "run-3", "run-4", "run-5"]
    found = [(r.from_state, r.to_state) for r in steps.discover_steps(e).orderBy("step_no").collect()]
    assert found == [(s.from_state, s.to_state) for s in DEFAULT_MODEL.steps]


def test_invariants_on_complete_runs(spark):
    """Steps C to I add up to the span; all steps add up to the elapsed time."""
    e = complete_runs(spark)
    d = steps.step_durations(e).groupBy("id").agg(
        {"duration_ms": "sum"}).withColumnRenamed("sum(duration_ms)", "all_steps")
    el = sequence.total_elapsed(e)
    assert d.join(el, "id").where("all_steps != elapsed_ms").count() == 0
    c_to_i = steps.step_durations(e).where("step_no BETWEEN 3 AND 9").groupBy("id").sum("duration_ms")
    sp = sequence.span(e)
    assert c_to_i.join(sp, "id").where("`sum(duration_ms)` != span_ms").count() == 0


# Made-up irregular runs: S = PRE_PROCESSING, E = PIPELINE_FINISHED, N = NEW, in file order.
IRREGULAR = {
    "clean": [("S", 100), ("E", 150)],
    "retry": [("S", 100), ("E", 150), ("S", 200), ("E", 280)],
    "restart": [("S", 100), ("S", 130), ("E", 150)],
    "double_end": [("S", 100), ("E", 150), ("E", 170)],
    "no_end": [("N", 0), ("S", 100)],
    "no_start": [("N", 0), ("E", 150)],
    "single": [("N", 0)],
    "unordered": [("S", 200), ("S", 100), ("E", 150)],
    "negative": [("S", 200), ("E", 150)],
}
NAMES = {"S": "PRE_PROCESSING", "E": "PIPELINE_FINISHED", "N": "NEW"}
#          span(earliest), accumulated, total elapsed
EXPECTED = {
    "clean": (50, 50, 50), "retry": (50, 130, 180), "restart": (50, 20, 50), "double_end": (50, 120, 70),
    "no_end": (None, None, 100), "no_start": (None, None, 150), "single": (None, None, None),
    "unordered": (50, 50, -50), "negative": (-50, -50, -50),
}


def irregular_runs(spark, with_copies=True):
    rows = []
    for rid, evs in IRREGULAR.items():
        for i, (s, t) in enumerate(evs):
            rows.append((rid, f"{rid}.json", i, NAMES[s], t))
    if with_copies:
        rows += rows[:5]  # exact copies count once
        rows.append(("retry", "retry.json", 9, None, 999))  # no state: ignored
        rows.append(("retry", "retry.json", 10, "PIPELINE_FINISHED", None))  # no instant: ignored
    return spark.createDataFrame(rows, EVENT_SCHEMA)


def test_irregular_runs(spark):
    e = irregular_runs(spark)
    span = {r.id: r.span_ms for r in sequence.span(e).collect()}
    acc = {r.id: r.processing_ms for r in sequence.accumulated_span(e).collect()}
    el = {r.id: r.elapsed_ms for r in sequence.total_elapsed(e).collect()}
    for rid, (s, a, t) in EXPECTED.items():
        assert span[rid] == s, rid
        assert acc[rid] == a, rid
        assert el.get(rid) == t, rid
    pairs = sorted((r.id, r.span_ms) for r in sequence.pair_spans(e).collect())
    assert ("double_end", 50) in pairs and ("double_end", 70) in pairs
    assert ("no_start", None) in pairs
    retried = {r.id: (r.n_pairs, r.processing_ms, r.span_ms) for r in sequence.retried_runs(e).collect()}
    assert retried == {"retry": (2, 130, 50), "double_end": (2, 120, 50)}


def test_first_recorded_versus_earliest(spark):
    e = irregular_runs(spark)
    first = {(r.id, r.state): r.utcTimeStamp for r in ev.first_events(e, "first").collect()}
    earliest = {(r.id, r.state): r.utcTimeStamp for r in ev.first_events(e, "earliest").collect()}
    assert first[("unordered", "PRE_PROCESSING")] == 200
    assert earliest[("unordered", "PRE_PROCESSING")] == 100


def test_one_id_in_two_files(spark):
    rows = [("x", "a.json", 0, "PRE_PROCESSING", 100), ("x", "a.json", 1, "PIPELINE_FINISHED", 150),
            ("x", "b.r2.json", 0, "PRE_PROCESSING", 200), ("x", "b.r2.json", 1, "PIPELINE_FINISHED", 280)]
    e = spark.createDataFrame(rows, EVENT_SCHEMA)
    assert sequence.span(e).first().span_ms == 50
    assert sequence.accumulated_span(e).first().processing_ms == 130
    assert sequence.total_elapsed(e).first().elapsed_ms == 130


def test_missing_state_gives_null_durations(spark):
    from runstats.model import StepModel
    model = StepModel.from_pairs([("NEW", "PRE_PROCESSING"), ("DOCUMENT_PROCESSED", "ARCHIVED")])
    d = steps.step_durations(complete_runs(spark), model)
    assert d.where("step_no = 2").where("duration_ms IS NOT NULL").count() == 0
    st = {r.step_no: r for r in stats.step_report(d, model).collect()}
    assert st[2].n == 0 and st[2].min is None and st[2].percentile50 is None
    assert st[1].n == 7


def test_aligned_durations_pair_occurrences(spark):
    e = irregular_runs(spark, with_copies=False)
    from runstats.model import StepModel
    model = StepModel.from_pairs([("PRE_PROCESSING", "PIPELINE_FINISHED")])
    got = sorted((r.id, r.occurrence, r.duration_ms) for r in steps.aligned_durations(e, model).collect())
    assert ("retry", 1, 50) in got and ("retry", 2, 80) in got
    assert ("unordered", 1, -50) in got
    assert not [g for g in got if g[0] in ("no_end", "no_start", "single")]


def test_transitions_within_files(spark):
    e = irregular_runs(spark)
    t = sequence.transitions(e)
    per_file = {r.id: r["count"] for r in t.groupBy("id").count().collect()}
    assert per_file["retry"] == 3 and "single" not in per_file


def test_bad_order_option_is_an_error(spark):
    d = steps.step_durations(complete_runs(spark))
    with pytest.raises(ValueError):
        ranking.top_per_step(d, "medium")


def test_matrix_over_states_found_and_first_recorded(spark):
    e = spark.createDataFrame([
        ("a", "a.json", 0, "QUEUED", 50), ("a", "a.json", 1, "QUEUED", 20), ("a", "a.json", 2, "own state", 70),
        ("b", "b.json", 0, "own state", 5), ("b", "b.json", 1, None, 6)], EVENT_SCHEMA)
    for pick, queued in (("earliest", 20), ("first", 50)):
        found = ev.state_matrix(e, states=None, pick=pick)
        assert found.columns == ["id", "QUEUED", "own state"]
        assert sorted(map(tuple, found.collect())) == [("a", queued, 70), ("b", None, 5)]
        listed = ev.state_matrix(e, ["own state", "QUEUED", "absent"], pick=pick)
        assert {tuple(r) for r in listed.collect()} == {("a", 70, queued, None), ("b", 5, None, None)}
    with pytest.raises(ValueError):
        ev.state_matrix(e, pick="last")


def test_matrix_of_states_that_differ_in_case_alone(spark, scratch):
    states = ["DONE", "Done", "done", "done_2", "ID"]
    e = spark.createDataFrame([("a", "a.json", i, s, i) for i, s in enumerate(states)], EVENT_SCHEMA)
    ev.state_matrix(e, states=None).write.parquet(f"{scratch}/matrix")
    found = spark.read.parquet(f"{scratch}/matrix")
    assert found.columns == ["id", "DONE", "Done_3", "ID_2", "done_4", "done_2"]
    assert [tuple(r) for r in found.collect()] == [("a", 0, 1, 4, 2, 3)]


def test_ordered_report_is_in_order(spark):
    rows = ranking.order_report(
        ranking.top_per_step(steps.step_durations(complete_runs(spark)), "slowest", 5).repartition(5), "slowest").collect()
    assert len(rows) == 55
    order = [(r.step_no, -r.duration_ms, r.id) for r in rows]
    assert order == sorted(order)
