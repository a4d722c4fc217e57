"""Interval overlap detection without enumerating the overlapping pairs.

Intervals in a group are assigned positions in start order. The later intervals that overlap a given one,
those that start before it ends, then form a contiguous range of positions ending at ``reach``. A single
sweep-line pass over starts and ends yields every range and overlap count. The lowest overlapping id is a
range minimum query, solved as in a segment tree: each range decomposes into a few aligned power-of-two
blocks, each position belongs to one block per level, and the two are equi-joined on the block. An
interval with k overlaps produces about log k rows instead of k.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlake.operators.joins import lookup
from wardlake.operators.ordered import running
from wardlake.sources import materialize

# For one tree level, emit the block containing the interval's position, and the blocks at either end of
# its overlap range that are not covered by a larger block within that range.
_BLOCKS_SQL = """
    stack(3,
          false, shiftright(position, level),
          true, CASE WHEN low < high AND low % 2 = 1 THEN low END,
          true, CASE WHEN low < high AND high % 2 = 1 THEN high - 1 END) AS (is_reach, block)
"""


def _sweep_intervals(intervals: DataFrame) -> DataFrame:
    """Return overlapping intervals with ``n_overlaps``, ``position`` and ``reach``, the end of their overlap range."""
    events = intervals.selectExpr(
        "*", "stack(2, start, 1, 0, end, 0, 1) AS (time, opens, closes)"
    ).drop("start", "end")
    running_counts = running(
        events,
        ["key"],
        ["time", "opens", "id"],
        sums={"opened": "opens", "closed": "closes"},
    )
    return (
        running_counts.groupBy("key", "id")
        .agg(
            F.min("time").alias("start"),
            F.max("time").alias("end"),
            F.min("opened").alias("position"),
            F.max("opened").alias("reach"),
            (F.max("opened") - F.min("closed") - 1).alias("n_overlaps"),
        )
        .filter("n_overlaps > 0")
    )


def find_overlaps(
    intervals: DataFrame, key: str, row_id: str, start: str, end: str
) -> DataFrame:
    """Return intervals that overlap another with the same key, with ``n_overlaps`` and the ``lowest_overlap`` id.

    Intervals must be half-open and non-empty, keys non-null, and ids unique.
    """
    overlapping = materialize(
        _sweep_intervals(
            intervals.select(key, row_id, start, end).toDF("key", "id", "start", "end")
        )
    )
    depths = overlapping.groupBy("key").agg(
        F.length(F.bin(F.max(F.col("reach") - F.col("position")))).alias("levels")
    )
    blocks = materialize(
        lookup(overlapping, depths, "key")
        .withColumn("level", F.explode(F.sequence(F.lit(0), F.col("levels") - 1)))
        .selectExpr(
            "*",
            "shiftright(position, level) + 1 AS low",
            "shiftright(reach + 1, level) AS high",
        )
        .selectExpr("key", "id", "level", _BLOCKS_SQL)
        .filter(F.isnotnull("block"))
    )
    # Flip is_reach so each range joins to the lowest id positioned in its blocks, and each position to
    # the lowest id whose range covers it.
    block_keys = ["key", "level", "block"]
    block_mins = blocks.groupBy(
        *block_keys, (~F.col("is_reach")).alias("is_reach")
    ).agg(F.min("id").alias("other"))
    min_ids = (
        lookup(blocks, block_mins, [*block_keys, "is_reach"])
        .groupBy("id")
        .agg(F.min("other").alias("other"))
    )
    result = overlapping.join(min_ids, "id").select(
        "id", "key", "start", "end", "n_overlaps", "other"
    )
    return result.toDF(row_id, key, start, end, "n_overlaps", "lowest_overlap")
