"""Duration statistics per step: count, min, max, mean and percentiles.

Count, min, max and mean are algebraic and aggregate map-side.  Exact
percentiles are holistic: a single group (a step has as many durations as
there are runs) may hold a large share of all rows, so they are computed
without gathering a group's values in one task:

1. count each distinct ``(group, value)``; repeated values collapse map-side;
2. count per coarse bucket (``value >> bucket_bits``) and take running
   totals over the buckets of each group, a table of a few thousand rows per
   group for millisecond durations;
3. locate the bucket holding each wanted rank, then rank the distinct values
   inside those buckets only, at most ``2 ** bucket_bits`` per window.

The value at 0-based position ``p * (n - 1)`` is interpolated linearly
between its two neighbours, the definition used by Spark's ``percentile``
and SQL's ``percentile_cont``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from runstats.functions import ceil_ms
from runstats.model import DEFAULT_MODEL, StepModel

DEFAULT_PERCENTILES = (0.1, 0.5, 0.9)


def _pct_name(p: float) -> str:
    return f"percentile{round(p * 100):d}"


def exact_percentiles(df: DataFrame, group_cols, value_col: str, percentiles=DEFAULT_PERCENTILES,
                      bucket_bits: int = 16) -> DataFrame:
    """Exact interpolated percentiles of a bigint column per group.

    Returns one row per group that has a non-NULL value, with one double
    column ``percentileNN`` per requested fraction.
    """
    g = list(group_cols)
    ps = list(percentiles)
    vals = df.where(F.col(value_col).isNotNull()).select(*g, F.col(value_col).cast("bigint").alias("_v"))
    counts = vals.groupBy(*g, "_v").agg(F.count(F.lit(1)).alias("_c")).withColumn(
        "_b", F.shiftright("_v", bucket_bits))
    buckets = counts.groupBy(*g, "_b").agg(F.sum("_c").alias("_bc"))
    wb = Window.partitionBy(*g).orderBy("_b").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    buckets = buckets.select(*g, "_b", "_bc", F.sum("_bc").over(wb).alias("_cum"),
                             F.sum("_bc").over(Window.partitionBy(*g)).alias("_n"))
    # For every group, the ranks to look up: floor and ceiling of p * (n - 1).
    targets = F.array(*[
        F.struct(F.lit(i).alias("i"), F.lit(side).alias("side"),
                 (F.floor if side == 0 else F.ceil)(F.lit(p) * (F.col("_n") - 1)).cast("bigint").alias("r"))
        for i, p in enumerate(ps) for side in (0, 1)])
    hit = buckets.select(*g, "_b", "_n", (F.col("_cum") - F.col("_bc")).alias("_before"),
                         F.filter(targets, lambda t: (t["r"] >= F.col("_cum") - F.col("_bc")) & (t["r"] < F.col("_cum")))
                         .alias("_t"))
    hit = hit.where(F.size("_t") > 0)
    # Only the buckets that hold a wanted rank are expanded to their values.
    inside = counts.join(hit, [*g, "_b"])
    wv = Window.partitionBy(*g, "_b").orderBy("_v").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    inside = inside.select(*g, "_v", "_n", "_t", (F.col("_before") + F.sum("_c").over(wv)).alias("_upto"),
                           "_c")
    picked = inside.select(*g, "_v", "_n", F.explode(F.filter(
        "_t", lambda t: (t["r"] >= F.col("_upto") - F.col("_c")) & (t["r"] < F.col("_upto")))).alias("t"))
    picked = picked.select(*g, "_n", F.col("t.i").alias("i"), F.col("t.side").alias("side"), "_v")
    # One row per group: the floor and ceiling neighbour of every position.
    ends = picked.groupBy(*g).agg(F.max("_n").alias("_n"), *[
        F.min(F.when((F.col("i") == i) & (F.col("side") == side), F.col("_v"))).alias(f"_v{i}_{side}")
        for i in range(len(ps)) for side in (0, 1)])
    out = []
    for i, p in enumerate(ps):
        pos = F.lit(float(p)) * (F.col("_n") - 1)
        lo_pos, hi_pos = F.floor(pos), F.ceil(pos)
        lo, hi = F.col(f"_v{i}_0"), F.col(f"_v{i}_1")
        value = F.when((lo_pos == hi_pos) | (lo == hi), lo.cast("double")).otherwise(
            (hi_pos - pos) * lo + (pos - lo_pos) * hi)
        out.append(value.alias(_pct_name(p)))
    return ends.select(*g, *out)


def _all_steps(spark, model: StepModel) -> DataFrame:
    # The model is a short literal list, so it is broadcast with a known size.
    return F.broadcast(model.to_frame(spark).select("step_no", "step"))


def step_stats(durations: DataFrame, model: StepModel = DEFAULT_MODEL) -> DataFrame:
    """n, min, max and mean of each step's non-NULL durations; every step of the model appears."""
    agg = durations.where(F.col("duration_ms").isNotNull()).groupBy("step_no").agg(
        F.count(F.lit(1)).alias("n"), F.min("duration_ms").alias("min"), F.max("duration_ms").alias("max"),
        F.avg("duration_ms").alias("mean"))
    out = _all_steps(durations.sparkSession, model).join(agg, "step_no", "left")
    return out.select(F.col("step_no").cast("int"), "step", F.coalesce("n", F.lit(0)).cast("bigint").alias("n"),
                      F.col("min").cast("bigint"), F.col("max").cast("bigint"), F.col("mean").cast("double"))


def step_percentiles(durations: DataFrame, model: StepModel = DEFAULT_MODEL,
                     percentiles=DEFAULT_PERCENTILES) -> DataFrame:
    """Exact interpolated percentiles of each step's non-NULL durations."""
    pct = exact_percentiles(durations, ["step_no"], "duration_ms", percentiles)
    out = _all_steps(durations.sparkSession, model).join(pct, "step_no", "left")
    return out.select(F.col("step_no").cast("int"), "step", *[_pct_name(p) for p in percentiles])


def step_report(durations: DataFrame, model: StepModel = DEFAULT_MODEL,
                percentiles=DEFAULT_PERCENTILES) -> DataFrame:
    """Count, min, max, mean and exact percentiles of every step."""
    stats = step_stats(durations, model)
    pct = exact_percentiles(durations, ["step_no"], "duration_ms", percentiles)
    return stats.join(pct, "step_no", "left").select(
        "step_no", "step", "n", "min", "max", "mean", *[_pct_name(p) for p in percentiles])


def ceil_percentiles(pct: DataFrame, percentiles=DEFAULT_PERCENTILES) -> DataFrame:
    """Round percentile columns up to whole milliseconds (see :func:`runstats.functions.ceil_ms`)."""
    names = [_pct_name(p) for p in percentiles]
    return pct.select(*[ceil_ms(c).alias(c) if c in names else F.col(c) for c in pct.columns])


def approx_step_percentiles(durations: DataFrame, model: StepModel = DEFAULT_MODEL,
                            percentiles=DEFAULT_PERCENTILES, accuracy: int = 10000) -> DataFrame:
    """Approximate percentiles from mergeable quantile sketches.

    Each returned value is one of the step's durations, the nearest to the
    exact position ``p * (n - 1)`` up to ``n / 100``.  A sketch is asked for a
    share of ``n``, so for small steps, where one position is more than that,
    the share that means the nearest position is chosen by ``n``.
    """
    names = [_pct_name(p) for p in percentiles]
    sizes = range(1, 100)
    shares = [share for p in percentiles for share in (*(p + (0.5 - p) / n for n in sizes), p)]
    agg = durations.where(F.col("duration_ms").isNotNull()).groupBy("step_no").agg(
        F.percentile_approx("duration_ms", shares, accuracy).alias("_q"),
        F.least(F.count(F.lit(1)), F.lit(len(sizes) + 1)).cast("int").alias("_n"))
    out = _all_steps(durations.sparkSession, model).join(agg, "step_no", "left")
    return out.select(F.col("step_no").cast("int"), "step",
                      *[F.col("_q")[F.col("_n") - 1 + i * (len(sizes) + 1)].cast("bigint").alias(n)
                        for i, n in enumerate(names)])


def grouped_report(durations: DataFrame, group_cols, percentiles=DEFAULT_PERCENTILES) -> DataFrame:
    """n, min, max, mean and exact percentiles per arbitrary group (no row for empty groups)."""
    g = list(group_cols)
    d = durations.where(F.col("duration_ms").isNotNull())
    agg = d.groupBy(*g).agg(F.count(F.lit(1)).alias("n"), F.min("duration_ms").alias("min"),
                            F.max("duration_ms").alias("max"), F.avg("duration_ms").alias("mean"))
    pct = exact_percentiles(d, g, "duration_ms", percentiles)
    return agg.join(pct, g, "left")
