"""Exact ranking without sorting a whole group in one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, shiftright

from viewtide.operators.joins import splittable_join

DIGIT_BITS = 22


def top_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    limit: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``limit`` rows of each group, with a 1-based row number in ``rank_col``.

    For limits up to ``spark.sql.optimizer.windowGroupLimitThreshold``, Spark also applies the limit
    before the shuffle, so each task emits at most ``limit`` rows per group, regardless of group size.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(col(rank_col) <= limit)


def first_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the first row of each group."""
    return top_per_group(df, keys, order_by, 1, "_place").drop("_place")


def competition_rank(
    df: DataFrame, keys: Sequence[str], value_col: str, rank_col: str, bits: int = 64
) -> DataFrame:
    """Add ``rank_col``: 1 plus the number of rows in the group with a higher value, or null for a null value.

    ``value_col`` must hold integers of at most ``bits`` bits. Ties are aggregated into counts, which are
    summed digit by digit as in a radix sort, so no window partition exceeds ``2 ** DIGIT_BITS`` rows.
    """
    counts = (
        df.filter(col(value_col).isNotNull())
        .groupBy(*keys, value_col)
        .agg(count("*").alias("_rows"))
    )
    ranks = _count_rows_above(counts, keys, value_col, bits).select(
        *keys, value_col, (col("_above") + 1).alias(rank_col)
    )
    return splittable_join(df, ranks, [*keys, value_col], "left")


def _count_rows_above(
    counts: DataFrame, keys: Sequence[str], value_col: str, bits: int
) -> DataFrame:
    """For each distinct value in a group, sum ``_rows`` over the group's higher values."""

    def count_above_within(*partition_cols: str) -> Column:
        desc_window = Window.partitionBy(*partition_cols).orderBy(desc(value_col))
        return F.sum("_rows").over(
            desc_window.rowsBetween(Window.unboundedPreceding, 0)
        ) - col("_rows")

    if bits <= DIGIT_BITS:
        return counts.select(
            *keys, value_col, count_above_within(*keys).alias("_above")
        )

    prefix = f"_prefix_{bits}"
    counts = counts.withColumn(prefix, shiftright(value_col, DIGIT_BITS))
    prefix_counts = counts.groupBy(*keys, prefix).agg(F.sum("_rows").alias("_rows"))
    offsets = _count_rows_above(prefix_counts, keys, prefix, bits - DIGIT_BITS)
    return splittable_join(
        counts.withColumn("_near", count_above_within(*keys, prefix)),
        offsets,
        [*keys, prefix],
    ).select(*keys, value_col, (col("_above") + col("_near")).alias("_above"))
