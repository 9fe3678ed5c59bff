"""The flat event table and the operators that read it directly.

Every run analytic starts from an *event table* with the columns

    id string, source string, seq bigint, state string, utcTimeStamp bigint

``source`` is the file an event was recorded in and ``seq`` its position in
that file's ``stats`` array; ``(id, source, seq)`` locates an event.  Any
table with a run key, a state and an instant can be mapped onto this schema
with :func:`as_events`.

Two cleaning rules recur:

* an event needs a state and an instant (:func:`valid_events`);
* rows equal in all five columns are one event (:func:`distinct_events`).

Aggregates that only take minima or maxima do not need the second rule,
because repeating a row cannot change a minimum; they skip the extra shuffle.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, functions as F

from runstats.model import FINAL_STATE, PIPELINE_STATES, SPAN_END, SPAN_START

ID, SOURCE, SEQ, STATE, TS = "id", "source", "seq", "state", "utcTimeStamp"
EVENT_COLUMNS = (ID, SOURCE, SEQ, STATE, TS)


def as_events(df: DataFrame, id, state, ts, source=None, seq=None, source_name: str = "table",
              ts_name: str = TS) -> DataFrame:
    """Project any table onto the event schema.

    ``id``, ``state`` and ``ts`` (epoch milliseconds) are column names or
    expressions.  Without a ``source`` column every row gets the constant
    ``source_name``; without ``seq`` the position is NULL.
    """

    def c(x):
        return F.col(x) if isinstance(x, str) else x

    return df.select(
        c(id).alias(ID),
        (c(source) if source is not None else F.lit(source_name)).alias(SOURCE),
        (c(seq).cast("bigint") if seq is not None else F.lit(None).cast("bigint")).alias(SEQ),
        c(state).cast("string").alias(STATE),
        c(ts).cast("bigint").alias(ts_name),
    )


def valid_events(events: DataFrame) -> DataFrame:
    """Events that have both a state and an instant."""
    return events.where(F.col(STATE).isNotNull() & F.col(TS).isNotNull())


def distinct_events(events: DataFrame) -> DataFrame:
    """Valid events with exact copies collapsed to one row."""
    return valid_events(events).select(*EVENT_COLUMNS).dropDuplicates(list(EVENT_COLUMNS))


def filter_states(events: DataFrame, states=(SPAN_START, SPAN_END)) -> DataFrame:
    """Rows whose state equals one of ``states`` exactly (case and spaces count)."""
    return events.where(F.col(STATE).isin(list(states)))


def first_events(events: DataFrame, pick: str = "earliest") -> DataFrame:
    """One entry time per ``(id, state)``.

    ``earliest`` takes the smallest instant; ``first`` takes the event
    recorded first, by ``(source, seq)``, breaking ties by the smaller instant.
    """
    return valid_events(events).groupBy(ID, STATE).agg(_entry_time(pick).alias(TS))


def _entry_time(pick: str, where: Column | None = None) -> Column:
    """The aggregate that picks one entry time, of the events that meet ``where``."""
    only = (lambda c: c) if where is None else (lambda c: F.when(where, c))
    if pick == "earliest":
        return F.min(only(F.col(TS)))
    if pick == "first":
        return F.min(only(F.struct(SOURCE, SEQ, TS)))[TS]
    raise ValueError(f"pick must be 'earliest' or 'first', not {pick!r}")


def state_matrix(events: DataFrame, states=PIPELINE_STATES, names=None, pick: str = "earliest") -> DataFrame:
    """One row per run with one entry time of each listed state, picked as in :func:`first_events`.

    Each state becomes one conditional ``min``, computed in a single
    aggregation with map-side partial aggregation, so a run with very many
    events is reduced before the shuffle.  Events in other states still give
    their run a row.  ``names`` overrides the output column names (positional
    names avoid clashes when state text is not a valid column name).

    With ``states=None`` every state found in the events gets a column named
    by its text, in sorted order; finding them takes a job of its own. Tables
    cannot hold names that differ in case alone, so of such states each after
    the first gets a number behind its text (:func:`distinct_names`).
    """
    if states is None:
        found = first_events(events, pick).groupBy(ID).pivot(STATE).agg(F.min(TS))
        return found.toDF(*distinct_names(found.columns))
    states = list(states)
    names = list(names) if names is not None else states
    ev = valid_events(events)
    aggs = [_entry_time(pick, F.col(STATE) == F.lit(s)).alias(n) for s, n in zip(states, names)]
    return ev.groupBy(ID).agg(*aggs)


def distinct_names(names: list[str]) -> list[str]:
    """The names, where one equals an earlier one but for case with the first free number from 2 on behind it."""
    given, taken, out = {n.lower() for n in names}, set(), []
    for name in names:
        new, k = name, 2
        while new.lower() in taken or (k > 2 and new.lower() in given):
            new, k = f"{name}_{k}", k + 1
        taken.add(new.lower())
        out.append(new)
    return out


def state_timeline(events: DataFrame) -> DataFrame:
    """All entry times of each state of each run, in recorded order.

    The list is ordered by ``(source, seq, utcTimeStamp)``.  Within one
    ``(id, state)`` group, ``(source, seq, utcTimeStamp)`` identifies an event,
    so a set of those structs drops exact copies in the same (map-side
    partial) aggregation that gathers the list.
    """
    ev = valid_events(events)
    lst = F.sort_array(F.collect_set(F.struct(SOURCE, SEQ, TS)))
    return ev.groupBy(ID, STATE).agg(F.transform(lst, lambda e: e[TS]).alias("ts_list"))


def union_events(*frames: DataFrame) -> DataFrame:
    """Union all rows, matching columns by name and filling absent ones with NULL."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)


def undeclared_states(events: DataFrame, declared=PIPELINE_STATES) -> DataFrame:
    """State values outside ``declared`` with their event and run counts.

    NULL is one more undeclared value.  Exact copies count once.
    """
    ev = events.select(*EVENT_COLUMNS).dropDuplicates(list(EVENT_COLUMNS))
    und = ev.where(F.col(STATE).isNull() | ~F.col(STATE).isin(list(declared)))
    return und.groupBy(STATE).agg(F.count(F.lit(1)).alias("n_events"), F.countDistinct(ID).alias("n_runs"))


def approx_run_counts(events: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate number of distinct runs that entered each state.

    HyperLogLog++ sketches merge map-side, so no run list is ever gathered.
    """
    ev = valid_events(events)
    return ev.groupBy(STATE).agg(F.approx_count_distinct(ID, rsd).alias("approx_runs"))


def unfinished_runs(events: DataFrame, final_state: str = FINAL_STATE) -> DataFrame:
    """Runs that never reached ``final_state``, with their last event.

    The last event has the greatest instant, ties broken by the greatest
    source, then seq, then state.
    """
    ev = distinct_events(events)
    last = F.max(F.struct(TS, SOURCE, SEQ, STATE))
    agg = ev.groupBy(ID).agg(
        F.count(F.lit(1)).alias("n_events"),
        F.max((F.col(STATE) == F.lit(final_state)).cast("int")).alias("_done"),
        last.alias("_last"),
    )
    return agg.where(F.col("_done") == 0).select(
        ID, "n_events", F.col("_last")[STATE].alias("last_state"), F.col("_last")[TS].alias("last_ms"))
