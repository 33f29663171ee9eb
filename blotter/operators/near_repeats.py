"""Offenses that follow another of the same type nearby and soon after.

The city is cut into square cells whose diagonal is the distance limit, and
time into spans of the time limit.  Two offenses of one cell are always near
enough, so within a cell only the latest earlier time matters and no pairs
are formed.  What remains are the few offenses that nothing in their own
cell precedes; only these are compared with the offenses around.  For that,
place and time are cut into blocks twice as long as the limits, so that each
of them is sent to few blocks.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from blotter.session import scratch_path

PLACED = "primary_type string, yr int, t bigint, x double, y double, cx bigint, cy bigint, span bigint"


def in_reached_blocks(rows: DataFrame, blocks: Sequence[tuple[str, float, float, float]]) -> DataFrame:
    """``rows`` once for every block within reach.  ``blocks`` gives columns,
    how far each reaches down and up, and the length of its blocks."""
    for column, down, up, size in blocks:
        first, last = F.floor((F.col(column) - down) / size), F.floor((F.col(column) + up) / size)
        rows = rows.withColumn(f"{column}_block", F.explode(F.sequence(first, last)))
    return rows


def near_repeats(organized: DataFrame, feet: float = 1000, days: int = 14) -> DataFrame:
    """Per offense type and year: offenses, those with an earlier one of their
    type at most ``feet`` away and at most ``days`` times 24 hours before, and
    their share.

    ``organized`` has ``timestamp``, ``primary_type`` and coordinates in feet.
    Rows without finite coordinates are left out, and rows equal in these
    four columns are one offense.  Both limits are included.
    """
    spark, path = organized.sparkSession, scratch_path(organized.sparkSession, "offenses")
    length, side = days * 86_400_000_000, feet / math.sqrt(2) * (1 - 1e-12)
    x, y = F.col("x_coordinate").cast("double"), F.col("y_coordinate").cast("double")
    finite = (F.abs(x) < float("inf")) & (F.abs(y) < float("inf"))  # false for NaN, which Spark orders last
    t = F.unix_micros(F.col("timestamp").cast("timestamp"))
    (organized.where(finite).select("primary_type", F.year("timestamp").alias("yr"), t.alias("t"), x.alias("x"), y.alias("y")).distinct()
              .withColumn("cx", F.floor(F.col("x") / side)).withColumn("cy", F.floor(F.col("y") / side))
              .withColumn("span", F.floor(F.col("t") / length)).write.parquet(path))
    offenses = spark.read.schema(PLACED).parquet(path)

    cell = ["cx", "cy", "span"]
    earlier = Window.partitionBy("primary_type", *cell).orderBy("t").rangeBetween(Window.unboundedPreceding, -1)
    last = offenses.groupBy(F.col("primary_type").alias("type"), "cx", "cy", (F.col("span") + 1).alias("span")).agg(F.max("t").alias("last"))
    own = offenses.withColumn("before", F.max("t").over(earlier)).alias("o")
    in_cell = own.join(last.alias("l"), [F.col("primary_type").eqNullSafe(F.col("type")), *(F.col(f"o.{c}") == F.col(f"l.{c}") for c in cell)], "left")
    latest = F.greatest("before", "last")
    judged = in_cell.select("o.*", F.coalesce(F.col("t") - latest <= length, F.lit(False)).alias("near"))

    reach = feet * (1 + 1e-9)  # above any rounding of the distance below
    blocks = [("x", reach, reach, 2 * feet), ("y", reach, reach, 2 * feet), ("t", length, 0, 2 * length)]
    alone = in_reached_blocks(judged.where("NOT near").select("primary_type", "yr", "t", "x", "y"), blocks).alias("a")
    others = in_reached_blocks(offenses.select("primary_type", "t", "x", "y"), [(c, 0, 0, size) for c, *_, size in blocks]).alias("b")
    gone = F.col("a.t") - F.col("b.t")
    apart = F.pow(F.col("a.x") - F.col("b.x"), 2) + F.pow(F.col("a.y") - F.col("b.y"), 2)
    found = alone.join(others, [
        F.col("a.primary_type").eqNullSafe(F.col("b.primary_type")), *(F.col(f"a.{c}_block") == F.col(f"b.{c}_block") for c, *_ in blocks),
        gone > 0, gone <= length, apart <= feet * feet], "left_semi").select("primary_type", "yr", "t", "x", "y").distinct()

    counts = (judged.select("primary_type", "yr", F.lit(1).alias("one"), F.col("near").cast("int").alias("near"))
                    .union(found.select("primary_type", "yr", F.lit(0), F.lit(1)))
                    .groupBy("primary_type", "yr").agg(F.sum("one").alias("offenses"), F.sum("near").alias("near_repeats")))
    return counts.withColumn("share", F.col("near_repeats") / F.col("offenses"))
