"""Step durations: how long each run spent between two states.

A run is an id over all its files; a state's time is its earliest instant
in the run (see :func:`runstats.operators.events.state_matrix`).  A step's
duration is ``time(to) - time(from)``; it is NULL when either state is
missing and negative values are kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from runstats.functions import label_from_column
from runstats.model import DEFAULT_MODEL, StepModel
from runstats.operators.events import ID, SEQ, SOURCE, STATE, TS, first_events, state_matrix, valid_events
from runstats.operators.sequence import file_segments, occurrences

def step_durations_wide(events: DataFrame, model: StepModel = DEFAULT_MODEL) -> DataFrame:
    """One row per run and one duration column per step, named ``FROM____TO``."""
    pos = {s: f"_s{i}" for i, s in enumerate(model.states)}
    m = entry_times(events, model)
    return m.select(ID, *[(F.col(pos[s.to_state]) - F.col(pos[s.from_state])).alias(s.column_name)
                          for s in model.steps])


def durations_by_column(wide: DataFrame) -> DataFrame:
    """Wide durations (:func:`step_durations_wide`) as rows ``id, step, duration_ms``, labelled by their column names."""
    columns = [c for c in wide.columns if c != ID]
    rows = wide.unpivot([F.col(f"`{ID}`")], [F.col(f"`{c}`") for c in columns], "_column", "duration_ms")
    return rows.select(ID, label_from_column("_column").alias("step"), "duration_ms")


def entry_times(events: DataFrame, model: StepModel = DEFAULT_MODEL) -> DataFrame:
    """One row per run with the first entry time of each of the model's states, in columns named by their position."""
    states = list(model.states)
    return state_matrix(events, states, [f"_s{i}" for i in range(len(states))])


def step_durations(events: DataFrame, model: StepModel = DEFAULT_MODEL, with_states: bool = False,
                   with_start: bool = False) -> DataFrame:
    """Long table ``(id, step_no, step, duration_ms)``: one row per run and step.

    NULL durations are kept, so every run has one row per step.  The wide
    matrix is unpivoted with ``inline`` over an array of structs, which keeps
    the whole computation in one aggregation plus a projection.
    """
    return durations_between(entry_times(events, model), model, with_states, with_start)


def durations_between(times: DataFrame, model: StepModel = DEFAULT_MODEL, with_states: bool = False,
                      with_start: bool = False) -> DataFrame:
    """The rows of :func:`step_durations` from the :func:`entry_times` of runs."""
    pos = {s: f"_s{i}" for i, s in enumerate(model.states)}
    rows = []
    for s in model.steps:
        fields = [F.lit(s.step_no).alias("step_no"), F.lit(s.label).alias("step")]
        if with_states:
            fields += [F.lit(s.from_state).alias("from_state"), F.lit(s.to_state).alias("to_state")]
        if with_start:
            fields.append(F.col(pos[s.from_state]).alias("start_ms"))
        fields.append((F.col(pos[s.to_state]) - F.col(pos[s.from_state])).alias("duration_ms"))
        rows.append(F.struct(*fields))
    return times.select(ID, F.inline(F.array(*rows)))


def table_durations(events: DataFrame, step_table: DataFrame) -> DataFrame:
    """Durations of the steps of a table, for every run: the table's columns, ``id`` and ``duration_ms``.

    ``step_table`` needs ``from_state`` and ``to_state``; any number of models
    may share it.  It reaches the runs as one value within the query, so no job
    runs while the query is built.  The events are aggregated once: to the first
    entry time of each state, then to one map of them per run.
    """
    times = first_events(events).groupBy(ID).agg(
        F.map_from_entries(F.collect_list(F.struct(STATE, TS))).alias("_times"))
    listed = step_table.agg(F.collect_list(F.struct(*step_table.columns)).alias("_steps")).scalar()
    rows = times.select(ID, "_times", F.inline(listed))
    return rows.select(*step_table.columns, ID, (
        F.try_element_at("_times", F.col("to_state")) - F.try_element_at("_times", F.col("from_state"))).alias("duration_ms"))


def negative_durations(durations: DataFrame) -> DataFrame:
    """Durations where time runs backwards."""
    return durations.where(F.col("duration_ms") < 0)


def aligned_durations(events: DataFrame, model: StepModel | DataFrame = DEFAULT_MODEL) -> DataFrame:
    """Pair the j-th occurrence of a step's to-state with the j-th of its from-state, per file.

    ``model`` is a :class:`StepModel` or a frame of ``(step_no, step,
    from_state, to_state)``.  An ordinary file is one row with its events, so
    its pairs are formed in place and the events are shuffled once.  Long
    files are paired by :func:`_aligned_in_long_files`.  An occurrence without
    a partner gives no row.  No pair is formed across files or runs.
    """
    if isinstance(model, StepModel):
        listed = F.array(*[F.struct(F.lit(s.step_no).alias("step_no"), F.lit(s.label).alias("step"),
                                    F.lit(s.from_state).alias("from_state"), F.lit(s.to_state).alias("to_state"))
                           for s in model.steps])
        # A literal model is a short list: broadcasting it is bounded by its length.
        steps = F.broadcast(model.to_frame(events.sparkSession))
    else:
        # A derived step list reaches the files as one value within the query.
        steps = model.select("step_no", "step", "from_state", "to_state")
        listed = steps.agg(F.collect_list(F.struct(*steps.columns)).alias("_steps")).scalar()
    segments = file_segments(events)
    files = segments.where(~F.col("_long")).select(ID, SOURCE, F.sort_array("_events").alias("_e"))
    states = F.array_distinct(F.col("_e")[STATE])
    times = F.transform(states, lambda s: F.transform(F.filter("_e", lambda e: e[STATE] == s), lambda e: e[TS]))
    files = files.select(ID, SOURCE, F.map_from_arrays(states, times).alias("_times"))
    both = files.select(ID, SOURCE, "_times", F.inline(listed)).select(
        ID, SOURCE, "step_no", "step", F.try_element_at("_times", F.col("from_state")).alias("_from"),
        F.try_element_at("_times", F.col("to_state")).alias("_to"))
    both = both.where(F.col("_from").isNotNull() & F.col("_to").isNotNull())
    # the longer list's occurrences without a partner end in NULL
    gaps = F.zip_with("_from", "_to", lambda a, b: b - a)
    pairs = both.select(ID, SOURCE, "step_no", "step", F.posexplode(gaps).alias("_at", "duration_ms"))
    pairs = pairs.where(F.col("duration_ms").isNotNull()).select(
        ID, SOURCE, F.col("step_no").cast("int"), "step", (F.col("_at") + 1).alias("occurrence"), "duration_ms")
    rest = segments.where("_long").select(ID, SOURCE, F.inline("_events"))
    return pairs.unionByName(_aligned_in_long_files(rest, steps))


def _aligned_in_long_files(events: DataFrame, steps: DataFrame) -> DataFrame:
    """The pairs of :func:`aligned_durations` in files of any length, which no task holds whole.

    Occurrences are numbered per ``(id, source, state)`` in file order.  Each
    event is tagged with the steps it starts or ends, and one aggregation on
    ``(id, source, step_no, occurrence)`` puts the two ends of every pair side
    by side.
    """
    ends = steps.select("step_no", "step", F.inline(F.array(
        F.struct(F.col("from_state").alias(STATE), F.lit(0).alias("_end")),
        F.struct(F.col("to_state").alias(STATE), F.lit(1).alias("_end")))))
    tagged = occurrences(events).select(ID, SOURCE, STATE, TS, "occurrence").join(ends, STATE)
    pairs = tagged.groupBy(ID, SOURCE, "step_no", "step", "occurrence").agg(
        F.min(F.when(F.col("_end") == 0, F.col(TS))).alias("_from"),
        F.min(F.when(F.col("_end") == 1, F.col(TS))).alias("_to"))
    pairs = pairs.where(F.col("_from").isNotNull() & F.col("_to").isNotNull())
    return pairs.select(ID, SOURCE, F.col("step_no").cast("int"), "step", F.col("occurrence").cast("int"),
                        (F.col("_to") - F.col("_from")).alias("duration_ms"))


def discover_steps(events: DataFrame) -> DataFrame:
    """Derive a chain of steps from the data.

    States are ordered by first appearance, the smallest ``(source, seq)``
    over their events (ties by state text), and neighbours are paired.  The
    first aggregation reduces the events to one row per distinct state, so
    the final numbering runs over a list as long as the state vocabulary.
    """
    ev = valid_events(events)
    first = ev.groupBy(STATE).agg(F.min(F.struct(SOURCE, SEQ)).alias("_first"))
    w = Window.orderBy(F.col("_first")[SOURCE], F.col("_first")[SEQ], STATE)
    numbered = first.select(STATE, F.row_number().over(w).alias("_k"), F.lead(STATE).over(w).alias("_next"))
    return numbered.where(F.col("_next").isNotNull()).select(
        F.col("_k").cast("int").alias("step_no"), F.col(STATE).alias("from_state"), F.col("_next").alias("to_state"))

