"""Results do not depend on the session time zone or on the number of shuffle partitions."""

import pytest

from folders import data_dir
from runstats.plans import runs, shared

QUERIES = {
    "format_utc": runs.format_utc,
    "step_latency_by_day": runs.step_latency_by_day,
    "step_report": runs.step_report,
    "transitions": runs.transitions,
    "pair_spans": runs.pair_spans,
    "aligned_durations": runs.aligned_durations,
    "project_events": shared.project_events,
}


def rows(df):
    return sorted(tuple(str(x) for x in r) for r in df.collect())


@pytest.mark.parametrize("name", sorted(QUERIES))
def test_same_result_under_other_settings(spark, name):
    tables = f"{data_dir()}/sf0.01"
    conf = spark.conf
    before = {k: conf.get(k) for k in ("spark.sql.session.timeZone", "spark.sql.shuffle.partitions")}
    try:
        base = rows(QUERIES[name](spark, tables))
        for tz, parts in (("America/New_York", "3"), ("Asia/Kolkata", "17")):
            conf.set("spark.sql.session.timeZone", tz)
            conf.set("spark.sql.shuffle.partitions", parts)
            assert rows(QUERIES[name](spark, tables)) == base, (name, tz, parts)
    finally:
        for k, v in before.items():
            conf.set(k, v)
