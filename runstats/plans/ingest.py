"""Incremental landing of run files: keep the event table current as files arrive.

Input is a stream of landed-file rows (``path, modified_at, content``), for
example a file source over a landing folder or a change feed of a files
table, in any number of batches.  Each micro-batch is parsed with the same
rules as a one-off landing and logged, keyed by its epoch, as

``files``       path, modified_at, status of every version seen
``events``      the events of accepted versions, tagged with their version
``quarantine``  rejected versions with their reason and content

The current event table takes, for every path, its newest version: a newer
version replaces every event of an older one, and removes them when it is
rejected.  Because the winner is chosen by ``modified_at`` rather than by
arrival, versions may arrive out of order, and processing a row again after
a restart changes nothing.  Progress is the streaming checkpoint.
:func:`compact` writes the merged table for readers that want one folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.streaming import StreamingQuery

from runstats.operators.events import ID, SEQ, SOURCE, STATE, TS
from runstats.sources import landed
from runstats.streaming.changelog import Changelog

LANDED_FILE_SCHEMA = "path string, modified_at timestamp, content string"


class RunFileLedger:
    """The three change logs of an incremental landing under one folder."""

    def __init__(self, out_dir: str):
        self.out_dir = out_dir.rstrip("/")
        self.files = Changelog(f"{self.out_dir}/files")
        self.events = Changelog(f"{self.out_dir}/events")
        self.quarantine = Changelog(f"{self.out_dir}/quarantine")

    def apply(self, batch: DataFrame, epoch_id: int) -> None:
        """Parse one batch of landed-file rows and log it under ``epoch_id``."""
        parsed = landed.parse_latest(batch).persist()
        ev = parsed.where(F.col("status") == "ok").select(
            "path", "modified_at", "doc_id", F.posexplode("stats").alias("_pos", "_e"))
        self.events.write(ev.select(
            F.coalesce(F.col("_e")[ID], F.col("doc_id")).alias(ID), F.col("path").alias(SOURCE),
            F.col("_pos").cast("bigint").alias(SEQ), F.col("_e")[STATE].alias(STATE), F.col("_e")[TS].alias(TS),
            "modified_at"), epoch_id)
        self.quarantine.write(landed.quarantine(parsed), epoch_id)
        # last, so that a version counts only once its events are there
        self.files.write(parsed.select("path", "modified_at", "status"), epoch_id)
        parsed.unpersist()

    def winners(self, spark: SparkSession) -> DataFrame:
        """Per path, the newest version seen and the first epoch that logged it."""
        files = self.files.read(spark, "path string, modified_at timestamp, status string")
        # A maximum over (modified_at, -epoch) aggregates map-side, so a path
        # with very many versions is reduced before the shuffle.
        best = F.max(F.struct("modified_at", (-F.col("epoch")).alias("_neg_epoch"), "status"))
        win = files.groupBy("path").agg(best.alias("_w"))
        return win.select("path", F.col("_w.modified_at").alias("modified_at"), F.col("_w.status").alias("status"),
                          (-F.col("_w._neg_epoch")).alias("epoch"))

    def current_events(self, spark: SparkSession) -> DataFrame:
        """Events of every path's newest version, when that version was accepted."""
        win = self.winners(spark).where(F.col("status") == "ok").select(
            F.col("path").alias(SOURCE), "modified_at", "epoch")
        ev = self.events.read(spark, "id string, source string, seq bigint, state string, utcTimeStamp bigint, "
                                     "modified_at timestamp")
        return ev.join(win, [SOURCE, "modified_at", "epoch"], "left_semi").select(ID, SOURCE, SEQ, STATE, TS)

    def current_quarantine(self, spark: SparkSession) -> DataFrame:
        """Rejected versions that are still the newest of their path."""
        win = self.winners(spark).where(F.col("status") != "ok").select(
            F.col("path").alias(SOURCE), "modified_at", "epoch")
        q = self.quarantine.read(spark, "source string, modified_at timestamp, status string, content string")
        return q.join(win, [SOURCE, "modified_at", "epoch"], "left_semi").drop("epoch")


def start_incremental_ingest(stream: DataFrame, out_dir: str, checkpoint: str,
                             available_now: bool = False) -> StreamingQuery:
    """Start landing a stream of run-file rows into the ledger under ``out_dir``."""
    ledger = RunFileLedger(out_dir)
    w = stream.select("path", "modified_at", "content").writeStream.option("checkpointLocation", checkpoint)
    w = w.queryName("incremental_run_ingest").foreachBatch(ledger.apply)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="30 seconds")
    return w.start()


def compact(spark: SparkSession, out_dir: str) -> str:
    """Write the current event table to ``<out_dir>/current`` and return its folder."""
    path = f"{out_dir.rstrip('/')}/current"
    RunFileLedger(out_dir).current_events(spark).write.mode("overwrite").parquet(path)
    return path
