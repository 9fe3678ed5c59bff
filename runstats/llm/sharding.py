"""A uniform shuffle of rows into shards of exact sizes.

First the number of rows that go from each partition to each shard is drawn,
as a uniform shuffle would have it. Then every partition permutes its rows and
deals them out by its counts, the rows are exchanged, and each shard permutes
what it got. Only the counts pass through the driver.
"""

from __future__ import annotations

import json

import numpy as np
from pyspark.sql import DataFrame, Window, functions as F

from runstats.session import cut_lineage


def draw_counts(rows: list[int], shards: int, seed: int) -> np.ndarray:
    """Rows from each partition (row) to each shard (column) in a uniform shuffle into near-equal shards.

    Each row first picks a shard at random. Shards with too many rows then
    give up random ones, which are dealt at random to those with too few. No
    step tells rows apart, so every assignment with these sizes is as likely,
    and the counts follow the multivariate hypergeometric law. The rows moved
    are about the square root of all.
    """
    rng = np.random.default_rng(seed)
    rows = np.asarray(rows, np.int64)
    total = int(rows.sum())
    wanted = total // shards + (rng.permutation(shards) < total % shards)
    counts = rng.multinomial(rows, np.full(shards, 1 / shards)) if len(rows) else np.zeros((0, shards), np.int64)
    extra = counts.sum(0) - wanted
    moved = []
    for s in np.flatnonzero(extra > 0):
        given = rng.choice(int(counts[:, s].sum()), int(extra[s]), replace=False, shuffle=False)
        partition = np.searchsorted(np.cumsum(counts[:, s]), given, "right")
        np.subtract.at(counts[:, s], partition, 1)
        moved.append(partition)
    moved = rng.permutation(np.concatenate(moved)) if moved else np.zeros(0, np.int64)
    np.add.at(counts, (moved, np.repeat(np.arange(shards), np.maximum(-extra, 0))), 1)
    return counts


def shuffle_into_shards(rows: DataFrame, shards: int, seed: int = 0, rows_per_run: int = 1 << 20) -> DataFrame:
    """``rows`` with ``shard`` (0 to ``shards`` - 1) and ``slot`` (its place there, gapless from 0).

    Shard sizes differ by one row at most. Repeated rows and nulls are rows
    like any other; existing columns named ``shard`` or ``slot`` are replaced.
    No rows give an empty result. A shard is permuted in runs of about
    ``rows_per_run`` rows, so no task holds a whole shard. The same seed gives
    the same result while the input's partitions stay the same.
    """
    payload = F.struct(*[F.col(f"`{c}`") for c in rows.columns if c not in ("shard", "slot")]).alias("row")
    # the random order within the partition, fixed by the checkpoint
    permuted = cut_lineage(rows.select(payload, F.rand(seed).alias("order"), F.rand(seed + 1).alias("key"))
                           .sortWithinPartitions("order")
                           .select("row", "key", F.monotonically_increasing_id().alias("at")))
    placed = permuted.select("row", "key", F.shiftright("at", 33).alias("partition"),
                             F.col("at").bitwiseAND(F.lit((1 << 33) - 1)).alias("place"))
    sizes = sorted(placed.groupBy("partition").count().collect())
    counts = draw_counts([n for _, n in sizes], shards, seed)
    bounds = [{"partition": p, "bounds": b} for (p, _), b in zip(sizes, np.cumsum(counts, 1).tolist(), strict=True)]
    dealt = F.from_json(F.lit(json.dumps(bounds)), "array<struct<partition bigint, bounds array<bigint>>>")
    matrix = rows.sparkSession.range(1).select(F.inline(dealt))

    runs = max(1, int(counts.sum()) // shards // rows_per_run)
    exchanged = (placed.join(matrix, "partition")
                 .select("row", "key", "partition", "place",
                         F.size(F.filter("bounds", lambda b: b <= F.col("place"))).alias("shard"),
                         F.floor(F.col("key") * runs).cast("int").alias("run")))
    before = Window.partitionBy("shard").orderBy("run").rowsBetween(Window.unboundedPreceding, -1)
    starts = (exchanged.groupBy("shard", "run").agg(F.count("*").alias("n"))
              .select("shard", "run", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start")))
    own = Window.partitionBy("shard", "run").orderBy("key", "partition", "place")
    return (exchanged.withColumn("number", F.row_number().over(own)).join(starts, ["shard", "run"])
            .select("row.*", "shard", (F.col("start") + F.col("number") - 1).alias("slot")))
