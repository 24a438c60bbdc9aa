"""Mergeable quantile sketches stored as DataFrames: DDSketch (Masson, Rim and Lee, 2019).

A sketch counts values in buckets whose widths grow geometrically, and sketches merge by summing their
counts. Results are therefore independent of partitioning and merge order, and the sketch of a large
group can be built by as many tasks as it has buckets (a few thousand at most).
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, isnotnull, log, percentile, when


def build_sketches(
    df: DataFrame, keys: Sequence[str], value_column: str, relative_error: float
) -> DataFrame:
    """Sketch a non-negative column as ``keys, bucket, count``. A bucket is within ``relative_error`` of its values."""
    gamma = (1 + relative_error) / (1 - relative_error)
    bucket_value = F.pow(gamma, ceil(log(value_column) / math.log(gamma))) * (
        1 - relative_error
    )
    return df.groupBy(
        *keys, when(col(value_column) == 0, 0.0).otherwise(bucket_value).alias("bucket")
    ).count()


def merge_sketches(sketches: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Roll up sketches to the coarser grouping ``keys`` by summing their bucket counts."""
    return sketches.groupBy(*keys, "bucket").agg(F.sum("count").alias("count"))


def estimate_quantiles(probabilities: Sequence[float], min_values: int = 1) -> Column:
    """Aggregate a sketch into its quantiles at ``probabilities``; null with fewer than ``min_values`` non-null values."""
    n_values = F.sum(when(isnotnull("bucket"), col("count")))
    return when(
        n_values >= min_values, percentile("bucket", list(probabilities), col("count"))
    )
