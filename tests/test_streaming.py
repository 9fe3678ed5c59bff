"""Streaming jobs over small made-up waves of events, with a stop and restart between waves."""

import datetime as dt
from runstats.plans import ingest

# Made-up events arriving in two waves.
T0 = dt.datetime(2026, 9, 1, 12, 0, 0)


def ev(i, state, ts, arrived_s, rid="r1", src="r1.json"):
    return (rid, src, i, state, ts, T0 + dt.timedelta(seconds=arrived_s))


WAVE_1 = [ev(0, "NEW", 1_000, 1), ev(1, "QUEUED_FOR_PROCESSING", 2_000, 2), ev(3, "PIPELINE_FINISHED", 9_000, 3),
          ev(2, "PRE_PROCESSING", 5_000, 9_000)]  # a late copy below arrives earlier
WAVE_2 = [ev(2, "PRE_PROCESSING", 5_000, 4),  # re-sent copy with the earlier arrival
          ev(0, "PRE_PROCESSING", 500, 5, rid="r2", src="r2.json"),
          ev(1, "PIPELINE_FINISHED", 800, 4 * 86400, rid="r2", src="r2.json"),  # four days late
          ev(2, "PRE_PROCESSING", 4_000, 6, src="r1.retry.json"),  # a later file with an earlier start
          ev(5, None, 7, 7)]


def test_incremental_ingest_replaces_and_removes_versions(spark, scratch):
    # Made-up run files; one newer version is deliberately truncated.
    doc = '{"id": "%s", "stats": [{"state": "NEW", "utcTimeStamp": %d}]}'
    rows = [("a.json", T0, doc % ("a", 1)), ("b.json", T0, doc % ("b", 2))]
    later = [("a.json", T0 + dt.timedelta(hours=1), doc % ("a2", 3)),  # newer version replaces a
             ("b.json", T0 + dt.timedelta(hours=1), '{"id": "b", "stats": ['),  # newer version rejected
             ("a.json", T0, doc % ("a", 1))]  # old row delivered again
    for wave in (rows, later):
        spark.createDataFrame(wave, ingest.LANDED_FILE_SCHEMA).write.mode("append").parquet(f"{scratch}/in")
        stream = spark.readStream.schema(ingest.LANDED_FILE_SCHEMA).parquet(f"{scratch}/in")
        ingest.start_incremental_ingest(stream, f"{scratch}/out", f"{scratch}/ck", available_now=True).awaitTermination()
    led = ingest.RunFileLedger(f"{scratch}/out")
    assert [(r.id, r.source) for r in led.current_events(spark).collect()] == [("a2", "a.json")]
    assert [r.source for r in led.current_quarantine(spark).collect()] == ["b.json"]
