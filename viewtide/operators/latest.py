"""Operators for selecting the latest records from daily readings."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import struct

from viewtide.operators.joins import splittable_join


def last_date_read(readings: DataFrame) -> Column:
    """Return the table's maximum ``date_read`` as a scalar subquery."""
    return readings.agg(F.max("date_read")).scalar()


def max_row_per_key(
    df: DataFrame, keys: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Return one row per key with the maximum ``order_cols``, compared left to right with nulls lowest."""
    return (
        df.groupBy(*keys)
        .agg(F.max(struct(*order_cols)).alias("_greatest"))
        .select(*keys, "_greatest.*")
    )


def rows_on_latest_date(readings: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return all rows on each key's latest ``date_read``, including ties.

    Uses an aggregate and a semi join, because a rank window would sort a key's entire history
    in one task.
    """
    latest_dates = readings.groupBy(*keys).agg(F.max("date_read").alias("date_read"))
    return splittable_join(readings, latest_dates, [*keys, "date_read"], "left_semi")
