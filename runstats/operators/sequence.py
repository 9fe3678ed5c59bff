"""Measures that follow the recorded order of events within one file.

The events of one ``(id, source)`` pair are a file's events; their order is
``seq``, then ``utcTimeStamp``, then ``state``.  Nothing crosses files or
runs.  Results over several files of a run are added per run afterwards.

Order-dependent windows run per *segment*: a file is cut into segments of
``2 ** SEGMENT_BITS`` consecutive positions (``seq >> SEGMENT_BITS``) and the
window is partitioned by ``(id, source, segment)``.  Events are first gathered
as one set per segment.  That removes exact copies map-side, so even a very
large group of copies is reduced before any shuffle, names the file once for
all its events, and leaves them where the windows need them.  What a window
needs from earlier segments (the previous event, the latest start, how many
occurrences came before) is taken from a one-row-per-segment summary, so a
single file holding a large share of all events is spread over many tasks.
Ordinary files have one segment and the carry-over step finds nothing to do.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from runstats.model import SPAN_END, SPAN_START
from runstats.operators.events import EVENT_COLUMNS, ID, SEQ, SOURCE, STATE, TS, valid_events

SEGMENT_BITS = 16
SEGMENT = "_segment"


def file_order() -> list[Column]:
    """Sort keys of events within a file."""
    return [F.col(SEQ), F.col(TS), F.col(STATE)]


def _order_key() -> Column:
    return F.struct(SEQ, TS, STATE)


def file_events(events: DataFrame) -> DataFrame:
    """Valid, de-duplicated events that have a run, a file and a position, with their file segment."""
    ev = valid_events(events).where(F.col(ID).isNotNull() & F.col(SOURCE).isNotNull() & F.col(SEQ).isNotNull())
    segments = ev.groupBy(ID, SOURCE, F.shiftright(F.col(SEQ), SEGMENT_BITS).alias(SEGMENT)).agg(
        F.collect_set(_order_key()).alias("_events"))
    return segments.select(ID, SOURCE, SEGMENT, F.inline("_events")).select(*EVENT_COLUMNS, SEGMENT)


def file_segments(events: DataFrame) -> DataFrame:
    """One row per file segment: its events as the set ``_events``, and whether the file is ``_long``, that is has others.

    Each segment but number 0 also sends number 0 a mark, so long files are
    told in the aggregation that gathers the events, without a second one.
    """
    ev = valid_events(events).where(F.col(ID).isNotNull() & F.col(SOURCE).isNotNull() & F.col(SEQ).isNotNull())
    segment, event = F.shiftright(F.col(SEQ), SEGMENT_BITS), _order_key()
    first = F.lit(0).cast("bigint")
    row = lambda segment, event, is_long: F.struct(segment.alias(SEGMENT), event.alias("_event"), F.lit(is_long).alias("_long"))
    marked = ev.select(ID, SOURCE, F.inline(F.when(segment == 0, F.array(row(segment, event, False))).otherwise(
        F.array(row(segment, event, True), row(first, F.when(segment == 0, event), True)))))
    return marked.groupBy(ID, SOURCE, SEGMENT).agg(F.collect_set("_event").alias("_events"), F.bool_or("_long").alias("_long"))


def _segment_window(*extra) -> Window:
    return Window.partitionBy(ID, SOURCE, *extra, SEGMENT).orderBy(*file_order())


def _segments_before(*extra) -> Window:
    """Earlier segments of the same file, for carrying values across segment boundaries."""
    return (Window.partitionBy(ID, SOURCE, *extra).orderBy(SEGMENT)
            .rowsBetween(Window.unboundedPreceding, -1))


def _followers(events: DataFrame) -> DataFrame:
    """Each event that has a predecessor in its file, with the predecessor's state and instant ``_prev``.

    An ordinary file's events are in one row already, so they are put in order
    there and no task sorts all of its events at once.
    """
    segments = file_segments(events)
    files = segments.where(~F.col("_long")).select(ID, SOURCE, F.sort_array("_events").alias("_e"))
    pairs = F.transform("_e", lambda e, i: F.struct(
        e[SEQ].alias(SEQ), e[STATE].alias(STATE), e[TS].alias(TS),
        F.get("_e", i - 1)[STATE].alias("from_state"), F.get("_e", i - 1)[TS].alias("_prev")))
    near = files.select(ID, SOURCE, F.inline(pairs)).where(F.col("_prev").isNotNull())
    rest = segments.where("_long").select(ID, SOURCE, SEGMENT, F.inline("_events"))
    return near.unionByName(_followers_in_long_files(rest))


def _followers_in_long_files(ev: DataFrame) -> DataFrame:
    """The rows of :func:`_followers` in files of several segments, which no task holds whole."""
    w = _segment_window()
    local = ev.select(ID, SOURCE, SEQ, STATE, TS, SEGMENT,
                      F.lag(STATE).over(w).alias("from_state"), F.lag(TS).over(w).alias("_prev"))
    # The first event of a segment follows the last event of the previous
    # segment.  The per-segment summary is taken from the windowed rows, which
    # are already clustered by segment, so it adds no shuffle of the events.
    last = local.groupBy(ID, SOURCE, SEGMENT).agg(F.max(_order_key()).alias("_last"))
    carry = last.select(ID, SOURCE, SEGMENT, F.last("_last", ignorenulls=True).over(_segments_before()).alias("_c"))
    carry = carry.where(F.col("_c").isNotNull())
    t = local.join(carry, [ID, SOURCE, SEGMENT], "left").select(
        ID, SOURCE, SEQ, STATE, TS, F.coalesce("from_state", F.col("_c")[STATE]).alias("from_state"),
        F.coalesce("_prev", F.col("_c")[TS]).alias("_prev"))
    return t.where(F.col("_prev").isNotNull())


def transitions(events: DataFrame) -> DataFrame:
    """Each event that has a predecessor in its file, with the predecessor's state and the gap."""
    return _followers(events).select(
        ID, SOURCE, SEQ, "from_state", F.col(STATE).alias("to_state"), (F.col(TS) - F.col("_prev")).alias("gap_ms"))


def peak_concurrency(events: DataFrame, range_bits: int = 22) -> DataFrame:
    """Per state, the most files that were in it at one instant, and the first instant when they were.

    A file is in a state from an event up to, but not including, the next
    event's instant; stays that end when or before they start do not count.
    Every start adds one and every end takes one away, and the peak is the
    largest running sum.  Changes at one instant are added up map-side.  The
    running sum is taken per state and time range of ``2 ** range_bits``
    milliseconds, so even a state that holds most stays is spread over many
    tasks; what is in progress when a range begins comes from the totals of
    the ranges before it.
    """
    stays = _followers(events).where(F.col(TS) > F.col("_prev"))
    changes = stays.select(F.col("from_state").alias(STATE), F.inline(F.array(
        F.struct(F.col("_prev").alias("_at"), F.lit(1).alias("_d")), F.struct(F.col(TS).alias("_at"), F.lit(-1).alias("_d")))))
    changes = changes.groupBy(STATE, F.shiftright("_at", range_bits).alias("_range"), "_at").agg(F.sum("_d").alias("_d"))
    inside = Window.partitionBy(STATE, "_range").orderBy("_at").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    running = changes.select(STATE, "_range", "_at", "_d", F.sum("_d").over(inside).alias("_n"))
    # One row per range: its own highest running sum, the first instant of it, and what remains at its end.
    highest = running.groupBy(STATE, "_range").agg(F.max(F.struct("_n", (-F.col("_at")).alias("_neg_at"))).alias("_top"),
                                                   F.sum("_d").alias("_left"))
    before = Window.partitionBy(STATE).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    peaks = highest.select(STATE, (F.col("_top._n") + F.coalesce(F.sum("_left").over(before), F.lit(0))).alias("_n"), "_top._neg_at")
    return peaks.groupBy(STATE).agg(F.max(F.struct("_n", "_neg_at")).alias("_p")).select(
        STATE, F.col("_p._n").alias("peak"), (-F.col("_p._neg_at")).alias("peak_at_ms"))


def state_paths(events: DataFrame) -> DataFrame:
    """The different state sequences of files, how many files and runs take each, and their mean elapsed time.

    A file's path is one text, so its events meet in one row; gathering them
    as a set drops exact copies map-side.  Counting goes over paths and runs
    first, so a path that most files take is reduced before the shuffle.
    """
    ev = valid_events(events).where(F.col(ID).isNotNull() & F.col(SOURCE).isNotNull() & F.col(SEQ).isNotNull())
    files = ev.groupBy(ID, SOURCE).agg(F.sort_array(F.collect_set(_order_key())).alias("_e"))
    taken = files.select(ID, F.array_join(F.col("_e")[STATE], " -> ").alias("path"),
                         (F.element_at("_e", -1)[TS] - F.element_at("_e", 1)[TS]).alias("_elapsed"))
    runs = taken.groupBy("path", ID).agg(F.count(F.lit(1)).alias("_files"), F.sum("_elapsed").alias("_elapsed"))
    return runs.groupBy("path").agg(F.sum("_files").alias("n_files"), F.count(F.lit(1)).alias("n_runs"),
                                    (F.sum("_elapsed") / F.sum("_files")).alias("mean_elapsed_ms"))


def pair_spans(events: DataFrame, start: str = SPAN_START, end: str = SPAN_END) -> DataFrame:
    """Match each ``end`` event to the latest ``start`` event before it in its file.

    A backward as-of match written as a running ``last(..., ignorenulls)``
    over the file's start and end events.  One start may serve several ends;
    an end with no earlier start gets NULL ``start_ms`` and ``span_ms``.
    """
    ev = file_events(events.where(F.col(STATE).isin(start, end)))
    is_start = F.col(STATE) == F.lit(start)
    w = _segment_window().rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = ev.select(ID, SOURCE, SEQ, STATE, TS, SEGMENT,
                      F.last(F.when(is_start, F.col(TS)), ignorenulls=True).over(w).alias("start_ms"))
    # An end with no start earlier in its segment takes the latest start of
    # earlier segments, from a one-row-per-segment summary of the windowed rows.
    seg = local.groupBy(ID, SOURCE, SEGMENT).agg(F.max(F.when(is_start, _order_key())).alias("_ls"))
    carry = seg.select(ID, SOURCE, SEGMENT, F.last("_ls", ignorenulls=True).over(_segments_before()).alias("_c"))
    carry = carry.where(F.col("_c").isNotNull()).select(ID, SOURCE, SEGMENT, F.col("_c")[TS].alias("_carry"))
    ends = local.where(F.col(STATE) == F.lit(end)).join(carry, [ID, SOURCE, SEGMENT], "left")
    p = ends.select(ID, SOURCE, SEQ, TS, F.coalesce("start_ms", "_carry").alias("start_ms"))
    return p.select(ID, SOURCE, SEQ, "start_ms", F.col(TS).alias("end_ms"),
                    (F.col(TS) - F.col("start_ms")).alias("span_ms"))


def occurrences(events: DataFrame) -> DataFrame:
    """Number each state's events 1, 2, ... per file in file order: adds ``occurrence``."""
    ev = file_events(events)
    local = ev.withColumn("_rn", F.row_number().over(_segment_window(STATE)))
    counts = local.groupBy(ID, SOURCE, STATE, SEGMENT).agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(ID, SOURCE, STATE, SEGMENT,
                            F.sum("_n").over(_segments_before(STATE)).alias("_off")).where(F.col("_off") > 0)
    out = local.join(offsets, [ID, SOURCE, STATE, SEGMENT], "left")
    return out.select(*EVENT_COLUMNS, (F.col("_rn") + F.coalesce("_off", F.lit(0))).cast("bigint").alias("occurrence"))


def run_ids(events: DataFrame) -> DataFrame:
    """Distinct ids that have at least one valid event."""
    return valid_events(events).select(ID).distinct()


def matched_span_totals(events: DataFrame, start: str = SPAN_START, end: str = SPAN_END) -> DataFrame:
    """Per run with at least one matched span: the sum of its matched spans."""
    pairs = pair_spans(events, start, end).where(F.col("start_ms").isNotNull())
    return pairs.groupBy(ID).agg(F.sum("span_ms").cast("bigint").alias("processing_ms"))


def matched_span_totals_by(events: DataFrame, field: str, start: str = SPAN_START, end: str = SPAN_END) -> DataFrame:
    """The sums of :func:`matched_span_totals` per ``field`` and run, for a column that is the same in all of a file."""
    # The field travels as part of the file's name, so it needs no join.
    named = events.withColumn(SOURCE, F.struct(F.col(field).alias("_field"), F.col(SOURCE).alias("_file")))
    pairs = pair_spans(named, start, end).where(F.col("start_ms").isNotNull())
    return pairs.groupBy(F.col(SOURCE)["_field"].alias(field), ID).agg(F.sum("span_ms").cast("bigint").alias("processing_ms"))


def accumulated_span(events: DataFrame, start: str = SPAN_START, end: str = SPAN_END,
                     unmatched=None) -> DataFrame:
    """Sum of the matched start-to-end spans of each run, over retries and files.

    Every id with a valid event gets a row; ``processing_ms`` is NULL when no
    end was matched to a start, unless ``unmatched`` gives a value for that
    case (``0`` reproduces a plain running total).
    """
    out = run_ids(events).join(matched_span_totals(events, start, end), ID, "left")
    if unmatched is not None:
        out = out.withColumn("processing_ms", F.coalesce("processing_ms", F.lit(unmatched).cast("bigint")))
    return out.select(ID, F.col("processing_ms").cast("bigint"))


def total_elapsed(events: DataFrame) -> DataFrame:
    """Per run, the sum over its files of last minus first instant in file order.

    The sum of consecutive gaps in a file telescopes to its last minus its
    first instant, so no window is needed: two partial aggregations take the
    first and last event of each file, then add the files of each run.  Exact
    copies cannot change either end, and a file counts only when its first
    and last events differ, that is when it holds two or more events.
    """
    ev = valid_events(events)
    key = _order_key()
    per_file = ev.groupBy(ID, SOURCE).agg(F.min(key).alias("_first"), F.max(key).alias("_last"))
    per_file = per_file.where(F.col("_first") != F.col("_last")).select(
        ID, (F.col("_last")[TS] - F.col("_first")[TS]).alias("_elapsed"))
    return per_file.groupBy(ID).agg(F.sum("_elapsed").cast("bigint").alias("elapsed_ms"))


def span(events: DataFrame, start: str = SPAN_START, end: str = SPAN_END) -> DataFrame:
    """Per run, the earliest ``end`` instant minus the earliest ``start`` instant.

    One aggregation with two conditional minima; each side is NULL when the
    run never entered that state.
    """
    ev = valid_events(events)
    agg = ev.groupBy(ID).agg(
        F.min(F.when(F.col(STATE) == F.lit(start), F.col(TS))).alias("start_ms"),
        F.min(F.when(F.col(STATE) == F.lit(end), F.col(TS))).alias("end_ms"))
    return agg.select(ID, "start_ms", "end_ms", (F.col("end_ms") - F.col("start_ms")).alias("span_ms"))


def retried_runs(events: DataFrame, start: str = SPAN_START, end: str = SPAN_END, min_pairs: int = 2) -> DataFrame:
    """Runs that completed the start-to-end span at least ``min_pairs`` times."""
    pairs = pair_spans(events, start, end).where(F.col("start_ms").isNotNull())
    per_run = pairs.groupBy(ID).agg(F.count(F.lit(1)).alias("n_pairs"), F.sum("span_ms").alias("processing_ms"))
    retried = per_run.where(F.col("n_pairs") >= min_pairs)
    sp = span(events.where(F.col(STATE).isin(start, end)), start, end).select(ID, "span_ms")
    return retried.join(sp, ID, "left").select(
        ID, "n_pairs", F.col("processing_ms").cast("bigint"), "span_ms")
