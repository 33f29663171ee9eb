"""Deal rows into shards that all have the mixture of the whole.

Rows are shuffled by a seeded hash and ranked within their source.  Sorted
by rank as a fraction of the source's size, the sources interleave in
proportion, and any contiguous cut holds them in proportion too.  Ranks come
from counts per hash range plus a rank inside the range, so that no source,
however large, is ranked in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _ranked(rows: DataFrame, within: list[str], place: Column, order: list[str], ranges: int, name: str) -> DataFrame:
    """Add the 0-based rank by ``place`` (0 to below 1, which must agree with
    ``order``) within equal ``within`` columns, and their number of rows."""
    cut = rows.withColumn("_range", F.least(F.floor(place * ranges), F.lit(ranges - 1)))
    counts = cut.groupBy(*within, "_range").agg(F.count(F.lit(1)).alias("_n"))
    group = Window.partitionBy(*within)
    before = (counts.withColumn("_before", F.sum("_n").over(group.orderBy("_range")) - F.col("_n"))
                    .withColumn(f"{name}_of", F.sum("_n").over(group)).drop("_n"))
    inside = Window.partitionBy(*within, "_range").orderBy(*order)
    return (cut.join(before, [*within, "_range"])
               .withColumn(name, F.col("_before") + F.row_number().over(inside) - 1)
               .drop("_range", "_before"))


def interleave(rows: DataFrame, source: str = "source", key: str = "doc_id", shards: int = 8, seed: int = 7,
               rows_per_range: int = 20_000) -> DataFrame:
    """Add ``shard`` (0 to ``shards - 1``) and ``slot`` (0 upwards, without gaps).

    Shards differ by one row at most, in all and, but for rounding, in each
    source.  Rows without a source form one of their own.  Rows that repeat
    are all dealt out; existing columns ``shard`` and ``slot`` are replaced.  The rows are read several times: hand in a stored
    table, with narrow columns if the texts are to be joined later.
    """
    total = rows.count()
    ranges = total // rows_per_range + 1
    named = rows.withColumns({
        "_source": F.coalesce(F.concat(F.lit("="), F.col(source).cast("string")), F.lit("")),
        "_hash": F.xxhash64(F.lit(seed), F.col(key))})
    place = F.shiftrightunsigned("_hash", 11) / F.lit(float(1 << 53))
    ordered = named.withColumn("_shuffled", place)
    ties = ["_hash", *(c for c in rows.columns if c != source)]
    ranked = _ranked(ordered, ["_source"], F.col("_shuffled"), ["_shuffled", *ties], ranges, "_rank")
    mixed = ranked.withColumn("_place", (F.col("_rank") + 0.5) / F.col("_rank_of")).withColumn("_all", F.lit(0))
    placed = _ranked(mixed, ["_all"], F.col("_place"), ["_place", "_source", *ties], ranges, "_at")
    exact = F.expr(f"((_at + 1) * {shards} - 1) div {max(total, 1)}")
    return (placed.withColumn("shard", exact.cast("int"))
                  .withColumn("slot", F.col("_at") - F.expr(f"(cast(shard as bigint) * {total}) div {shards}"))
                  .select(*(c for c in rows.columns if c not in ("shard", "slot")), "shard", "slot"))
