"""Top-k reports: per step, per run, and over the step statistics.

Per-group top-k is written as ``rank() <= k`` with a literal ``k`` so that
Spark plans a ``WindowGroupLimit`` that trims every partition to its local
top-k before the shuffle; a step holding most of the rows never moves more
than its local leaders.  Global top-k is ``orderBy(...).limit(k)``, which
plans as a ``TakeOrderedAndProject`` (a bounded heap per task).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

ORDERS = ("slowest", "fastest")


def check_order(order: str) -> str:
    """Validate a ``slowest`` / ``fastest`` option."""
    if order not in ORDERS:
        raise ValueError(f"order must be one of {ORDERS}, not {order!r}")
    return order


def _direction(col: str, order: str):
    check_order(order)
    return F.col(col).desc() if order == "slowest" else F.col(col).asc()


def top_per_step(durations: DataFrame, order: str = "slowest", k: int = 5) -> DataFrame:
    """The ``k`` slowest or fastest runs of each step; ties share a rank.

    NULL durations never rank, in either direction.  A step can return more
    than ``k`` rows when durations tie.
    """
    w = Window.partitionBy("step_no").orderBy(_direction("duration_ms", order))
    ranked = durations.where(F.col("duration_ms").isNotNull()).withColumn("rank", F.rank().over(w))
    return ranked.where(F.col("rank") <= F.lit(k)).select(
        "id", F.col("step_no").cast("int"), "step", "duration_ms", F.col("rank").cast("int"))


def top_runs(totals: DataFrame, by: str, order: str = "slowest", k: int = 5, key: str = "id") -> DataFrame:
    """The ``k`` runs with the largest or smallest ``by``, ties broken by ``key``.

    Rows with a NULL measure are left out.  Never more than ``k`` rows; a
    ``position`` column numbers them from 1.
    """
    sort = [_direction(by, order), F.col(key).asc()]
    top = totals.where(F.col(by).isNotNull()).orderBy(*sort).limit(k)
    # The window runs over at most k rows.
    return top.select(F.row_number().over(Window.orderBy(*sort)).cast("int").alias("position"), key, by)


def top_runs_per_group(totals: DataFrame, group: str, by: str, order: str = "slowest", k: int = 5, key: str = "id") -> DataFrame:
    """The ``k`` runs with the largest or smallest ``by`` of each group, NULL being a group too, ties broken by ``key``.

    Never more than ``k`` rows a group; ``position`` numbers them from 1.
    """
    w = Window.partitionBy(group).orderBy(_direction(by, order), F.col(key).asc())
    ranked = totals.where(F.col(by).isNotNull()).withColumn("position", F.row_number().over(w).cast("int"))
    return ranked.where(F.col("position") <= F.lit(k)).select(group, "position", key, by)


def top_steps(stats: DataFrame, by: str = "mean", order: str = "slowest", k: int = 5) -> DataFrame:
    """The ``k`` steps with the largest (or smallest) statistic, listed in step order."""
    sort = [_direction(by, order), F.col("step_no").asc()]
    top = stats.where(F.col(by).isNotNull()).orderBy(*sort).limit(k)
    return top.select("step_no", "step", by).orderBy("step_no")


def order_report(df: DataFrame, order: str | None = None, by: str = "duration_ms") -> DataFrame:
    """Sort a per-step report by step, then by the measure in the chosen direction, then id."""
    keys = [F.col("step_no").asc()]
    if order is not None:
        keys.append(_direction(by, order))
    if "id" in df.columns:
        keys.append(F.col("id").asc())
    return df.orderBy(*keys)
