"""Gaps-and-islands operations on ordered values."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    lag,
    least,
    lit,
    pmod,
    row_number,
    sequence,
)


def consecutive_gaps(
    df: DataFrame, keys: Sequence[str], position_col: str, span: int
) -> DataFrame:
    """Return the ``gap`` between each pair of consecutive rows in a group, ordered by the integer ``position_col``.

    Each group is split into ranges of ``span`` positions that are sorted independently, and gaps
    between ranges use only each range's minimum and maximum. Equal positions are deduplicated
    before sorting and added back as gaps of 0. Null positions are ignored.
    """
    position = col(position_col)
    counts = (
        df.filter(position.isNotNull())
        .groupBy(*keys, position_col)
        .agg(count("*").alias("_rows"))
        .withColumn("_range", position - pmod(position, span))
    )
    prev_position = lag(position).over(
        Window.partitionBy(*keys, "_range").orderBy(position)
    )
    inner_gaps = counts.select(*keys, (position - prev_position).alias("gap"))

    ranges = counts.groupBy(*keys, "_range").agg(
        F.min(position).alias("_first"), F.max(position).alias("_last")
    )
    prev_range_end = lag("_last").over(Window.partitionBy(*keys).orderBy("_range"))
    boundary_gaps = ranges.select(*keys, (col("_first") - prev_range_end).alias("gap"))

    zero_gaps = repeat_rows(counts.filter(col("_rows") > 1), col("_rows") - 1).select(
        *keys, lit(0).alias("gap")
    )
    return (
        inner_gaps.unionByName(boundary_gaps)
        .unionByName(zero_gaps)
        .filter(col("gap").isNotNull())
    )


def repeat_rows(df: DataFrame, times: Column, block_rows: int = 100_000) -> DataFrame:
    """Repeat each row ``times`` times (at least 1). Large counts are split into blocks and rebalanced across tasks."""
    blocks = df.withColumn("_left", explode(sequence(times, lit(1), lit(-block_rows))))
    copy_index = explode(sequence(lit(1), least("_left", lit(block_rows))))
    return (
        blocks.hint("rebalance").withColumn("_copy", copy_index).drop("_left", "_copy")
    )


def run_key(keys: Sequence[str], position: Column) -> Column:
    """Return a grouping key for each run of consecutive, distinct integer positions in a group.

    The key increases with each run. Intended for groups whose size is bounded by a date range,
    such as one row per day for a channel.
    """
    return position - row_number().over(Window.partitionBy(*keys).orderBy(position))
