"""Column expressions for parsing and escaping capture and bronze file names.

A capture is named ``<kind>-<phrase>-<yyyy-MM-dd>-<HHmmss>.json`` and its bronze copy drops the
time. Phrases may contain dashes and digits, so the date and time are always parsed from the end.
"""

from pyspark.sql import Column
from pyspark.sql.functions import expr, regexp_extract, regexp_replace, substring_index

from viewtide.schemas import KINDS

_CAPTURE_NAME_PATTERN = rf"(?s)\A(?:{'|'.join(KINDS)})-(.+)-((?!0000)\d\d\d\d-\d\d-\d\d)-(\d\d)(\d\d)(\d\d)\.json\z"
_BRONZE_DATE_PATTERN = r"-(\d{4}-\d\d-\d\d)\.json\z"

# Characters that are unsafe in a path, and leading characters that make Spark treat a file as hidden.
_ESCAPES = {"%": "%25", "/": "%2F", ":": "%3A"}
_LEADING_ESCAPES = {".": "%2E", "_": "%5F"}


def extract_kind(name_col: str) -> Column:
    """Extract the ``<kind>`` prefix from a capture or bronze file name."""
    return substring_index(name_col, "-", 1)


def extract_capture_time(folder_col: str, name_col: str) -> Column:
    """Extract the UTC timestamp from a capture file name; null if it is invalid or its kind differs from the folder."""
    return expr(f"""
        CASE WHEN substring_index({name_col}, '-', 1) = {folder_col} AND {name_col} RLIKE r'{_CAPTURE_NAME_PATTERN}'
             THEN try_cast(regexp_replace({name_col}, r'{_CAPTURE_NAME_PATTERN}', '$2T$3:$4:$5Z') AS timestamp_ltz) END
    """)


def extract_capture_phrase(name_col: str) -> Column:
    """Extract the search phrase from a capture file name, without normalizing it."""
    return regexp_extract(name_col, _CAPTURE_NAME_PATTERN, 1)


def bronze_name(name_col: str) -> Column:
    """Convert a capture file name to its bronze name by removing the time suffix."""
    return regexp_replace(name_col, r"-\d{6}\.json\z", ".json")


def extract_bronze_date(name_col: str) -> Column:
    """Extract the date from a bronze file name; null if it is missing or invalid."""
    return regexp_extract(name_col, _BRONZE_DATE_PATTERN, 1).try_cast("date")


def escape_file_name(name_expr: str) -> Column:
    """Percent-encode a file name for storage, preventing hidden files and path traversal."""
    for char, escaped in _ESCAPES.items():
        name_expr = f"replace({name_expr}, '{char}', '{escaped}')"
    for char, escaped in _LEADING_ESCAPES.items():
        name_expr = f"regexp_replace({name_expr}, '^[{char}]', '{escaped}')"
    return expr(name_expr)


def unescape_file_name(name_expr: str) -> Column:
    """Decode a file name encoded by ``escape_file_name``."""
    for char, escaped in reversed((_ESCAPES | _LEADING_ESCAPES).items()):
        name_expr = f"replace({name_expr}, '{escaped}', '{char}')"
    return expr(name_expr)
