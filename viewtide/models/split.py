"""Time-based split shared by the video models: train on settled (older) videos and score the new ones."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, datediff, lit

from viewtide.functions.utc import utc_date
from viewtide.operators.latest import last_date_read

SETTLED_DAYS = 28


def is_settled(videos: DataFrame) -> Column:
    """Check whether ``published_at`` is at least ``SETTLED_DAYS`` before the latest date in ``videos``. Never null."""
    return coalesce(
        datediff(last_date_read(videos), utc_date("published_at")) >= SETTLED_DAYS,
        lit(False),
    )
