"""Reading a folder of run files: name rules, versions and file statuses."""

import json
import os
import re

from runstats.plans.landing import land_run_files
from runstats.plans.reports import run_reports
from runstats.sources import landed

DOC = {"id": "run-1", "stats": [{"id": "run-1", "state": "PRE_PROCESSING", "utcTimeStamp": 100},
                                {"id": "run-1", "state": "PIPELINE_FINISHED", "utcTimeStamp": 150}]}

# Made-up file contents covering each status.
CASES = {
    "ok.json": (json.dumps(DOC, indent=2), "ok"),
    "extra.json": (json.dumps({**DOC, "id": "run-2", "tenant": "t1", "notes": "x" * 5000,
                               "stats": [{**e, "id": "run-2", "worker": "w"} for e in DOC["stats"]]}), "ok"),
    "int_id.json": ('{"id": 7, "stats": [{"id": 7, "state": "NEW", "utcTimeStamp": 5}]}', "ok"),
    "no_doc_id.json": ('{"stats": [{"id": "run-3", "state": "NEW", "utcTimeStamp": 5}]}', "ok"),
    "empty_stats.json": ('{"id": "run-4", "stats": []}', "ok"),
    "truncated.json": ('{"id": "run-5", "stats": [{"id": "run-5", "sta', "corrupt"),
    "bad_ts.json": ('{"id": "run-6", "stats": [{"id": "run-6", "state": "NEW", "utcTimeStamp": "soon"}]}', "corrupt"),
    "two_docs.json": ('{"id": "a", "stats": []}{"id": "b", "stats": []}', "corrupt"),
    "no_stats.json": ('{"id": "run-7"}', "missing_stats"),
    "no_ts.json": ('{"id": "run-8", "stats": [{"id": "run-8", "state": "NEW"}]}', "bad_event"),
    "no_ids.json": ('{"stats": [{"state": "NEW", "utcTimeStamp": 5}]}', "missing_id"),
    "empty.json": ("", "corrupt"),
}
SKIPPED = {"notes.txt": json.dumps(DOC), "UPPER.JSON": json.dumps(DOC), "_hidden.json": json.dumps(DOC),
           ".dot.json": json.dumps(DOC)}


def write_folder(root):
    day = os.path.join(root, "landing", "runs", "2026", "09", "01")
    os.makedirs(day)
    for name, (content, _) in CASES.items():
        with open(os.path.join(day, name), "w") as fh:
            fh.write(content)
    for name, content in SKIPPED.items():
        with open(os.path.join(day, name), "w") as fh:
            fh.write(content)
    return root


def test_folder_read_takes_only_visible_json_names(spark, scratch):
    files = landed.read_landed_files(spark, write_folder(scratch))
    assert sorted(r.path.rsplit("/", 1)[1] for r in files.collect()) == sorted(CASES)


def test_folder_read_opens_each_file_once(spark, scratch):
    files = landed.read_landed_files(spark, write_folder(scratch))
    scans = re.findall(r"FileScan (\w+).*ReadSchema: (\S*)", files._jdf.queryExecution().sparkPlan().toString())
    # the second scan only tells which files have bytes; binary files need not be opened for that
    assert [kind for kind, _ in scans] == ["binaryFile"] * 2
    assert sum("content" in schema for _, schema in scans) == 1


def test_file_statuses(spark, scratch):
    files = landed.read_landed_files(spark, write_folder(scratch))
    audit = {r.source.rsplit("/", 1)[1]: (r.status, r.n_events)
             for r in landed.ingest_audit(landed.parse_latest(files)).collect()}
    assert {name: status for name, (status, _) in audit.items()} == {name: status for name, (_, status) in CASES.items()}
    assert audit["ok.json"] == ("ok", 2)
    assert audit["empty_stats.json"] == ("ok", 0)
    assert audit["truncated.json"] == ("corrupt", None)


def test_events_of_accepted_files_only(spark, scratch):
    paths = land_run_files(landed.read_landed_files(spark, write_folder(scratch)), f"{scratch}/out")
    ev = spark.read.parquet(paths["events"])
    ids = sorted({r.id for r in ev.collect()})
    assert ids == ["7", "run-1", "run-2", "run-3"]
    q = spark.read.parquet(paths["quarantine"])
    assert {r.status for r in q.collect()} >= {"corrupt", "missing_stats", "bad_event", "missing_id"}


def test_newest_version_wins(spark):
    # Made-up file versions; the last one is deliberately cut off.
    rows = [("a.json", "2026-09-01 00:00:00", '{"id": "x", "stats": [{"state": "NEW", "utcTimeStamp": 1}]}'),
            ("a.json", "2026-09-02 00:00:00", '{"id": "y", "stats": [{"state": "NEW", "utcTimeStamp": 2}]}'),
            ("a.json", "2026-09-02 00:00:00", '{"id": "y", "stats": [{"state": "NEW", "utcTimeStamp": 2}]}'),
            ("b.json", "2026-09-02 00:00:00", '{"id": "z", "stats": [{"state": "NEW", "utcTimeStamp": 3}]}'),
            ("b.json", "2026-09-03 00:00:00", '{"id": "z", "stats": [')]
    df = spark.createDataFrame(rows, "path string, modified_at string, content string").selectExpr(
        "path", "cast(modified_at as timestamp) modified_at", "content")
    ev = landed.land_events(df).collect()
    assert [(r.id, r.source, r.utcTimeStamp) for r in ev] == [("y", "a.json", 2)]


def test_report_job_rejects_unknown_order(spark, scratch):
    import pytest
    with pytest.raises(ValueError):
        run_reports(spark, write_folder(scratch), f"{scratch}/out", "medium")


def test_report_job_writes_tables(spark, scratch):
    paths = run_reports(spark, write_folder(scratch), f"{scratch}/out", "slowest")
    span = {r.id: r.span_ms for r in spark.read.parquet(paths["span"]).collect()}
    assert span["run-1"] == 50 and span["run-2"] == 50 and span["7"] is None
    assert spark.read.parquet(paths["step_runtime"]).count() == 11


def test_read_runs_fixed_and_inferred(spark, scratch):
    from runstats.sources.documents import flatten_events
    folder = write_folder(scratch)
    runs = landed.read_runs(spark, folder)
    good, bad = landed.split_valid(runs.withColumnRenamed("source", "path"))
    assert good.count() == 5 and bad.count() >= 6
    inferred = landed.read_runs(spark, folder, infer_schema=True)
    assert "stats" in inferred.columns and "tenant" in inferred.columns
    docs = spark.createDataFrame(
        [("f.json", "outer", [("inner", "NEW", 1), (None, "QUEUED_FOR_PROCESSING", 2)])],
        "source string, id string, stats array<struct<id:string,state:string,utcTimeStamp:bigint>>")
    assert [r.id for r in flatten_events(docs, "auto").orderBy("seq").collect()] == ["inner", "outer"]
    assert [r.id for r in flatten_events(docs, "event").collect()] == ["inner"]
    assert [r.id for r in flatten_events(docs, "document").collect()] == ["outer", "outer"]


def test_unused_fields_do_not_matter(spark):
    """Long texts and repeated keys in fields that are not read; files made up for the test."""
    from datetime import datetime

    event = '{"id": 1e22, "state": "NEW", "utcTimeStamp": 5}'
    run = '{"id": "r", "stats": [%s]' % event
    contents = {"long": '%s, "notes": "%s"}' % (run, "x" * 20_500_000), "twice": run + ', "a": 1, "a": 2}',
                "joined": run + "}" + run + "}", "listed": run + "}," + run + "}", "sneaky": run + '},"x":{"a":1}',
                "number": "5", "array": "[" + run + "}]", "text_stats": '{"id": "r", "stats": "x"}', "null": "null"}
    files = spark.createDataFrame([(f"{k}.json", datetime(2026, 1, 1), v) for k, v in contents.items()],
                                  "path string, modified_at timestamp, content string")
    found = {r.path[:-5]: r for r in landed.parse_latest(files).drop("content").collect()}
    assert {k for k, r in found.items() if r.status == "ok"} == {"long", "twice"}
    assert {r.status for k, r in found.items() if k not in ("long", "twice")} == {"corrupt"}
    assert found["twice"].stats[0].id == "1" + "0" * 22


def statuses(spark, contents):
    """Parsed rows by name, for contents made up for a test."""
    from datetime import datetime

    files = spark.createDataFrame([(f"{k}.json", datetime(2026, 1, 1), v) for k, v in contents.items()],
                                  "path string, modified_at timestamp, content string")
    return {r.path[:-5]: r for r in landed.parse_latest(files).drop("content").collect()}


def test_only_strict_json_is_accepted(spark):
    run = '{"id": "r", "stats": [%s]%s}'
    event = '{"state": "NEW", "utcTimeStamp": 5%s}'
    bad = {"quotes": "{'id': 'r', 'stats': []}", "nan": run % ("", ', "x": NaN'), "infinite": run % ("", ', "x": -Infinity'),
           "event_nan": run % (event % ', "x": NaN', ""), "zeros": run % ("", ', "x": 007'), "trailing": run % ("", "") + " x",
           "element": run % (event % "" + ", 7", ""), "null_element": run % ("null", ""), "nested": run % ("[1]", ""),
           "object": '{"id": "r", "stats": {"state": "NEW"}}', "flag_id": '{"id": true, "stats": []}',
           "state": run % ('{"state": 1, "utcTimeStamp": 5}', ""), "half": run % ('{"state": "NEW", "utcTimeStamp": 5.5}', "")}
    # nothing else in an event matters, however long or often it is there
    good = {"long": run % (event % ', "note": "%s"' % ("x" * 20_500_000), ""), "twice": run % (event % ', "a": 1, "a": [2]', "")}
    found = statuses(spark, bad | good)
    assert {k: r.status for k, r in found.items()} == dict.fromkeys(bad, "corrupt") | dict.fromkeys(good, "ok")
    assert found["twice"].stats == [(None, "NEW", 5)]


def test_number_ids_become_decimal_text(spark):
    numbers = {"7": "7", "-12": "-12", "1e30": "1" + "0" * 30, "1e-12": "0.000000000001", "12.5e-1": "1.25", "-2.5E+3": "-2500",
               "12345678901234567890123456789012345678901": "12345678901234567890123456789012345678901", "7.5": "7.5"}
    run = '{"id": %s, "stats": [{"id": %s, "state": "NEW", "utcTimeStamp": 5}, {"state": "NEW", "utcTimeStamp": 6}]}'
    found = statuses(spark, {n: run % (n, n) for n in numbers})
    assert {n: (r.status, r.doc_id, [e.id for e in r.stats]) for n, r in found.items()} == {
        n: ("ok", text, [text, None]) for n, text in numbers.items()}


def test_run_log_of_a_folder(spark, scratch):
    folder = write_folder(scratch)
    with open(f"{folder}/a b+c%20.json", "w"):
        pass
    paths = run_reports(spark, folder, f"{scratch}/out", "fastest", ("span",))
    log = {r.source.rsplit("/", 1)[1]: (r.n_bytes, r.status, r.n_events) for r in spark.read.parquet(paths["audit"]).collect()}
    assert log.pop("a b+c%20.json") == (0, "corrupt", None)
    assert set(log) == set(CASES) and log["empty.json"] == (0, "corrupt", None)
    assert all(n == len(CASES[name][0].encode()) for name, (n, _, _) in log.items())
    assert log["ok.json"][1:] == ("ok", 2)


def test_missing_folder_is_an_error(spark, scratch):
    import pytest
    from pyspark.errors import AnalysisException
    with pytest.raises(AnalysisException):
        run_reports(spark, f"{scratch}/nothing-here", f"{scratch}/out", "slowest")
