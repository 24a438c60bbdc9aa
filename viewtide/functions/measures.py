"""Shared measure definitions that keep reports consistent."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, try_divide, when


def views_per_video() -> Column:
    """Return ``view_count / video_count`` rounded half away from zero to a whole number; null without videos."""
    return F.round(try_divide("view_count", "video_count")).alias(
        "view_count_per_video"
    )


def latest_non_null(column: str) -> Column:
    """Aggregate ``column`` to its latest non-null value by ``date_read``, breaking ties by the greatest value."""
    dated_value = when(col(column).isNotNull(), struct("date_read", column))
    return F.max(dated_value)[column].alias(column)


def overflow_safe_sum(count: Column) -> Column:
    """Sum 64-bit counts exactly as decimals to avoid overflow, then cast to double for use in ratios."""
    return F.sum(count.cast("decimal(20,0)")).cast("double")
