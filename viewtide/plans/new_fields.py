"""Schema evolution: detect undeclared fields in captures and map them to silver columns."""

import hashlib
import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    coalesce,
    concat,
    explode,
    inline,
    lit,
    map_entries,
    map_keys,
    transform,
    try_element_at,
)
from pyspark.sql.types import StructType

from viewtide.functions.answers import parse_response
from viewtide.schemas import ITEM_SCHEMAS, SILVER_SCHEMAS

# Nested item objects to scan for new fields, and the keys intentionally excluded from silver.
EXTENSIBLE_OBJECTS = {
    "search": ("snippet",),
    "channels": ("statistics", "topicDetails", "contentDetails"),
    "videos": ("snippet",),
}
EXCLUDED_FIELDS = ("title", "description", "thumbnails", "localized")
# Above this limit the keys are assumed to be data, not field names, and the merge fails before widening the table.
MAX_NEW_FIELDS = 500

# All declared silver columns, plus the columns used to partition and union the tables.
_RESERVED_COLUMNS = {
    "added_in",
    "kind",
    *re.findall(r"(\w+) \w+", ", ".join(SILVER_SCHEMAS.values())),
}
_CAMEL_CASE = re.compile(r"[a-z][A-Za-z0-9]*")


def parse_extensible_items(kind: str) -> Column:
    """Parse the items in ``body``, reading extensible objects as maps. Non-string values become JSON text."""
    return parse_response(
        "body",
        ", ".join(f"{name} map<string, string>" for name in EXTENSIBLE_OBJECTS[kind]),
    )["items"]


def find_new_fields(files_df: DataFrame, kind: str) -> list[str]:
    """Return the paths of undeclared fields in valid files, such as ``snippet.defaultAudioLanguage``."""
    declared_schema = StructType.fromDDL(ITEM_SCHEMAS[kind])

    def get_unknown_paths(parent: str) -> Column:
        known_keys = lit([*declared_schema[parent].dataType.names, *EXCLUDED_FIELDS])
        unknown_keys = array_except(coalesce(map_keys(parent), array()), known_keys)
        return transform(unknown_keys, lambda key: concat(lit(f"{parent}."), key))

    path_col = explode(concat(*map(get_unknown_paths, EXTENSIBLE_OBJECTS[kind])))
    path_rows = (
        files_df.select(inline(parse_extensible_items(kind)))
        .select(path_col)
        .distinct()
        .take(MAX_NEW_FIELDS + 1)
    )
    if len(path_rows) > MAX_NEW_FIELDS:
        raise ValueError(
            f"the {kind} captures have more than {MAX_NEW_FIELDS} unknown fields"
        )
    return sorted(path for (path,) in path_rows)


def get_new_field_mapping(schema: StructType) -> dict[str, str]:
    """Map the path of each new field in a silver schema to its column name."""
    return {
        field.metadata["field_path"]: field.name
        for field in schema
        if "field_path" in field.metadata
    }


def field_column(item: Column, path: str) -> Column:
    """Extract a new field from an item of ``parse_extensible_items``, using the last value for duplicate keys."""
    parent, _, key = path.partition(".")
    entries = F.filter(map_entries(item[parent]), lambda entry: entry["key"] == key)
    return try_element_at(entries, lit(-1))["value"].alias(
        column_name(path), metadata={"field_path": path}
    )


def column_name(path: str) -> str:
    """Convert a field path to a snake_case column name, prefixed with its parent unless that is ``snippet``.

    To avoid collisions, a hash suffix is added if the key is not plain camelCase or the name is reserved.
    """
    parent, _, key = path.partition(".")
    parts = (
        re.sub(r"[A-Z]", r"_\g<0>", part).lower()
        for part in ([key] if parent == "snippet" else [parent, key])
    )
    name = "__".join(parts)
    if _CAMEL_CASE.fullmatch(key) and name not in _RESERVED_COLUMNS:
        return name
    return f"{re.sub('[^a-z0-9]+', '_', name)}__{hashlib.sha256(path.encode()).hexdigest()[:12]}"
