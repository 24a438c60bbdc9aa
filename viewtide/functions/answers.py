"""Strict parsing of API responses: one JSON object per file, with an ``items`` array.

``from_json`` alone is too permissive to distinguish valid files from corrupt ones. It ignores content
after the first value and often continues past a syntax error. Each body is therefore parsed as the first
element of a ``pair`` array, followed by a sentinel that the parser reaches only if the body is complete.
Any error reported in the corrupt record column, ``flaw``, invalidates the result.
"""

import uuid

from pyspark.sql import Column
from pyspark.sql.functions import expr

from viewtide.schemas import HEADER_FIELDS

_STRICT_JSON_OPTIONS = "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false', 'columnNameOfCorruptRecord', 'flaw')"
# Randomly generated to avoid collisions with the content of a body.
_END_SENTINEL = f"end_{uuid.uuid4().hex}"
_IS_COMPLETE_SQL = f"it.flaw IS NULL AND size(it.pair) = 2 AND get(it.pair, 0) IS NOT NULL AND get(it.pair, 1).{_END_SENTINEL}"
_HEADER_FIELDS = [f"{field} {data_type}" for field, data_type in HEADER_FIELDS.items()]


def parse_response(body: str, item_fields: str) -> Column:
    """Parse ``body`` into a struct of ``header`` and ``items``; null unless it is exactly one complete JSON object.

    ``items`` uses the schema in the DDL field list ``item_fields``, and is null if there is no such array.
    Values of the wrong type become null, and non-object elements keep their position in the array.
    """
    strict_result = _let(
        _strict_parse_sql(body, *_HEADER_FIELDS, f"items array<struct<{item_fields}>>"),
        f"if({_IS_COMPLETE_SQL}, {_response_struct_sql('it.pair[0]', 'it.pair[0].items')}, NULL)",
    )
    # A type mismatch also marks the record as corrupt. For the few files that fail, fall back to
    # validating only the syntax and then parsing each item separately.
    is_valid = _let(_strict_parse_sql(body), _IS_COMPLETE_SQL)
    fallback_result = _let(
        f"from_json({body}, '{', '.join(_HEADER_FIELDS)}, items array<string>')",
        _response_struct_sql(
            "it", f"transform(it.items, item -> from_json(item, '{item_fields}'))"
        ),
    )
    return expr(f"coalesce({strict_result}, if({is_valid}, {fallback_result}, NULL))")


def _let(value: str, result: str) -> str:
    """Build SQL that evaluates ``value`` once and binds it to ``it`` in ``result``."""
    return f"transform(array({value}), it -> {result})[0]"


def _strict_parse_sql(body: str, *fields: str) -> str:
    """Build SQL that parses ``body`` and the sentinel into ``pair``, with any corrupt record in ``flaw``."""
    element_ddl = ", ".join([*fields, f"{_END_SENTINEL} boolean"])
    wrapped_body = f"""'{{"pair":[' || {body} || ',{{"{_END_SENTINEL}":true}}]}}'"""
    return f"from_json({wrapped_body}, 'pair array<struct<{element_ddl}>>, flaw string', {_STRICT_JSON_OPTIONS})"


def _response_struct_sql(document: str, items: str) -> str:
    header = ", ".join(f"{document}.{field} AS {field}" for field in HEADER_FIELDS)
    return f"struct(struct({header}) AS header, {items} AS items)"
