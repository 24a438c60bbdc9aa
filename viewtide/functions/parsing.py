"""Parsers that convert string fields in captures to typed columns. Invalid values become null instead of raising."""

from pyspark.sql import Column
from pyspark.sql.functions import expr

from viewtide.functions.utc import SECONDS_PER_DAY, SECONDS_PER_HOUR

_DIGITS_PATTERN = r"\A\d+\z"
_DATETIME_PREFIX_PATTERN = r"\A\d{4}-\d\d-\d\dT\d\d:\d\d"
_SECONDS_PATTERN = r":\d\d(\.\d+)?"
_UTC_OFFSET_PATTERN = r"(Z|[+-]\d\d(:?\d\d)?)\z"
_DURATION_PATTERN = r"\AP(?:(\d+)D)?(?:T(?:(\d+)H)?(?:(\d+)M)?(?:(\d+)S)?)?\z"
_DURATION_UNIT_SECONDS = (SECONDS_PER_DAY, SECONDS_PER_HOUR, 60, 1)


def parse_count(col_name: str) -> Column:
    """Parse a digit string as a bigint; null if it overflows or contains signs, spaces or separators."""
    return expr(
        f"CASE WHEN {col_name} RLIKE r'{_DIGITS_PATTERN}' THEN try_cast({col_name} AS bigint) END"
    )


def parse_timestamp(col_name: str) -> Column:
    """Parse an ISO-8601 timestamp with ``Z`` or a UTC offset, at microsecond precision."""
    return expr(f"""
        try_cast(CASE
            WHEN {col_name} RLIKE r'{_DATETIME_PREFIX_PATTERN}{_SECONDS_PATTERN}{_UTC_OFFSET_PATTERN}' THEN {col_name}
            WHEN {col_name} RLIKE r'{_DATETIME_PREFIX_PATTERN}{_UTC_OFFSET_PATTERN}' THEN regexp_replace({col_name}, r'{_DATETIME_PREFIX_PATTERN}', '$0:00')
        END AS timestamp_ltz)
    """)


def parse_duration_seconds(col_name: str) -> Column:
    """Parse an ISO-8601 duration ``PnDTnHnMnS`` into seconds, as a double to avoid overflow."""
    seconds_expr = " + ".join(
        f"double('0' || regexp_extract({col_name}, r'{_DURATION_PATTERN}', {group})) * {unit_seconds}"
        for group, unit_seconds in enumerate(_DURATION_UNIT_SECONDS, start=1)
    )
    return expr(
        f"CASE WHEN {col_name} RLIKE r'{_DURATION_PATTERN}' THEN {seconds_expr} END"
    )
