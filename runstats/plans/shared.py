"""The run operators applied to other tables: product events and the customer directory.

These show that nothing in the library is tied to run documents: any table
with a key, a state and an instant is an event table, and any table with an
id, a name, a group and a salary is an employee table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from runstats.functions import wall_clock_ms
from runstats.model import StepModel
from runstats.operators import events as ev
from runstats.operators import sequence, stats, steps, tables
from runstats.plans.tables import load

# The product funnel of the events table, in order.
FUNNEL_STATES = ("signup", "view", "click", "purchase")
FUNNEL_MODEL = StepModel.chain(FUNNEL_STATES)


def project_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The events table on the run event schema, with ``ts_ms`` wall-clock milliseconds."""
    e = load(spark, tables_dir, "events")
    return ev.as_events(e, id="user_id", state="event_type", ts=wall_clock_ms("ts"), seq="event_id",
                        source_name="events", ts_name="ts_ms")


def _funnel_events(spark, tables_dir) -> DataFrame:
    e = load(spark, tables_dir, "events").where(F.col("user_id").isNotNull())
    return ev.as_events(e, id="user_id", state="event_type", ts=wall_clock_ms("ts"), seq="event_id",
                        source_name="events")


def shared_events_step_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Step statistics over the funnel signup, view, click, purchase."""
    d = steps.step_durations(_funnel_events(spark, tables_dir), FUNNEL_MODEL)
    return stats.step_report(d, FUNNEL_MODEL)


def shared_events_span(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Time from first view to first purchase per user."""
    return sequence.span(_funnel_events(spark, tables_dir), "view", "purchase")


def shared_third_highest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Third highest balance among customers, with nation, region and the 'manager' customer."""
    cust = load(spark, tables_dir, "customer")
    emp = cust.select(
        F.col("c_custkey").alias("employee_id"), F.col("c_name").alias("employee_name"),
        F.col("c_nationkey").alias("division_id"),
        F.when(F.col("c_custkey") >= 10, F.floor(F.col("c_custkey") / 10)).cast("bigint").alias("manager_id"),
        F.col("c_acctbal").alias("salary"))
    nation = load(spark, tables_dir, "nation")
    region = load(spark, tables_dir, "region")
    div = nation.join(region, nation.n_regionkey == region.r_regionkey).select(
        F.col("n_nationkey").alias("division_id"), F.col("n_name").alias("division_name"),
        F.col("r_name").alias("division_region"))
    out = tables.nth_highest_salary(emp, div, 3)
    return out.select("name", F.col("salary").cast("double"), "division", "region",
                      F.col("manager_id").cast("bigint"), "manager_name")
