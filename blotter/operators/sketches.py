"""Frequent items per group with a Count-Min sketch (Cormode and
Muthukrishnan, 2005), built from native hash expressions.

For each group the sketch is ``depth`` rows of ``width`` counters; an item
adds one to counter ``h_i(item) mod width`` in every row.  The sketch is a
grouped count over (group, row, bucket): the input is reduced map-side to
at most groups x depth x width counters before any shuffle, however skewed
the items are.  An item's estimate is the minimum of its counters, which
never undercounts and, with probability at least ``1 - delta`` per item,
overcounts by at most ``epsilon`` times the group's rows
(``width = ceil(e / epsilon)``, ``depth = ceil(ln(1 / delta))``).

Estimates are looked up for each distinct (group, item) candidate by an
equi-join with the counters; the counter table has a proven size bound
(groups x depth x width rows), which is what makes it safe to broadcast.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def sketch_shape(epsilon: float, delta: float) -> tuple[int, int]:
    return math.ceil(math.e / epsilon), math.ceil(math.log(1.0 / delta))


def _bucket(item, row: int, width: int):
    return F.pmod(F.xxhash64(F.lit(row), item), F.lit(width))


def _probe_array(item, depth: int, width: int):
    return F.array(*[F.struct(F.lit(i).alias("r"), _bucket(item, i, width).alias("b"))
                     for i in range(depth)])


def heavy_hitters(df: DataFrame, group: str, item: str, min_share: float,
                  epsilon: float = 0.0005, delta: float = 0.001,
                  broadcast_limit_rows: int = 2_000_000) -> DataFrame:
    """Items whose estimated count reaches ``min_share`` of their group's
    rows, with the estimate and the group's exact row count.

    Every item at or above the share is returned (estimates never
    undercount); an item is returned only if its true count is at least
    ``min_share - epsilon`` of the group, with probability ``1 - delta``.

    Only items whose first-row counter already reaches the share can
    qualify, and a group has at most ``1 / min_share`` such counters, so
    the distinct-candidate step sees only the rows hashing to them.
    """
    width, depth = sketch_shape(epsilon, delta)
    rows = df.where(F.col(item).isNotNull()).select(group, item)
    hashed = rows.select(group, F.explode(_probe_array(F.col(item), depth, width)).alias("h"))
    counters = (hashed.groupBy(group, F.col("h.r").alias("r"), F.col("h.b").alias("b"))
                      .agg(F.count(F.lit(1)).alias("c")))
    totals = rows.groupBy(group).agg(F.count(F.lit(1)).alias("group_rows"))
    groups = totals.count()
    small = groups * depth * width <= broadcast_limit_rows

    def sized(df_: DataFrame) -> DataFrame:
        return F.broadcast(df_) if small else df_

    heavy_first = (counters.where(F.col("r") == 0).join(totals, group)
                           .where(F.col("c") >= F.lit(min_share) * F.col("group_rows"))
                           .select(group, F.col("b").alias("b0")))
    candidates = (rows.withColumn("b0", _bucket(F.col(item), 0, width))
                      .join(sized(heavy_first), [group, "b0"], "left_semi")
                      .select(group, item).distinct())
    probes = (candidates.select(group, item,
                                F.explode(_probe_array(F.col(item), depth, width)).alias("h"))
                        .select(group, item, F.col("h.r").alias("r"), F.col("h.b").alias("b")))
    estimates = (probes.join(sized(counters), [group, "r", "b"])
                       .groupBy(group, item).agg(F.min("c").alias("est")))
    return (estimates.join(totals, group)
                     .where(F.col("est") >= F.lit(min_share) * F.col("group_rows"))
                     .select(group, item, F.col("est").alias("est_records"),
                             F.col("group_rows")))
