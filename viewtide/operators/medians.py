"""Exact grouped medians that scale to groups of any size."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, percentile_approx, when

from viewtide.operators.joins import splittable_join


def grouped_median(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    alias: str,
    accuracy: int = 4_000,
) -> DataFrame:
    """Return the exact median of ``value_col`` per group, averaging the middle two values for an even count.

    Nulls are ignored and all-null groups are omitted. ``df`` is scanned twice.

    Spark's ``median`` holds all values of a group in one task's memory. Here a mergeable sketch,
    whose rank error is at most ``1 / accuracy``, first finds lower and upper bounds for each median.
    Values outside the bounds are only counted, and just the narrow range between them is sorted.
    ``accuracy`` controls the width of that range and never changes the result.
    """
    values = df.select(*keys, col(value_col).cast("double").alias("_value")).filter(
        col("_value").isNotNull()
    )
    margin = min(3 / accuracy, 0.5)
    bounds = values.groupBy(*keys).agg(
        percentile_approx("_value", [0.5 - margin, 0.5 + margin], accuracy).alias(
            "_bracket"
        )
    )
    bucket = (
        when(col("_value") < col("_bracket")[0], float("-inf"))
        .when(col("_value") > col("_bracket")[1], float("inf"))
        .otherwise(col("_value"))
    )
    counts = (
        splittable_join(values, bounds, keys)
        .groupBy(*keys, bucket.alias("_cell"))
        .agg(count("*").alias("_rows"))
    )

    running_window = Window.partitionBy(*keys).orderBy("_cell")
    group_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return (
        counts.withColumns(
            {
                "_through": F.sum("_rows").over(running_window),
                "_half": F.sum("_rows").over(group_window) / 2,
            }
        )
        .filter(col("_half").between(col("_through") - col("_rows"), col("_through")))
        .groupBy(*keys)
        .agg(avg("_cell").alias(alias))
    )
