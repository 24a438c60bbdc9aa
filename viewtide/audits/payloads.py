"""Payload checks on valid captures: which fields occur, and which counts fail to parse."""

import json
from collections import Counter
from collections.abc import Callable
from itertools import chain

import pyarrow
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    count,
    count_if,
    inline,
    lit,
    struct,
    when,
)
from pyspark.sql.pandas.types import from_arrow_type

from viewtide.functions.parsing import parse_count
from viewtide.operators.joins import splittable_join
from viewtide.session import materialize
from viewtide.sources.captures import filter_captures, filter_valid_files
from viewtide.sources.tables import read_table

# The string-encoded counts under ``statistics`` that silver keeps, by landing folder.
COUNT_FIELDS = {
    "channels": ("viewCount", "subscriberCount", "videoCount"),
    "videos": ("viewCount", "likeCount", "commentCount"),
}
MAX_INT32 = 2**31 - 1

_FIELD_COUNTS_TYPE = pyarrow.list_(
    pyarrow.struct({"field_path": "string", "json_type": "string", "items": "int64"})
)


def _make_field_counter() -> Callable[[str], Column]:
    """Build an Arrow UDF that counts the items containing each field in a valid response body.

    The entry with a null path holds the total number of item objects. A UDF is needed because no built-in
    function traverses arbitrary nesting. It is a closure so that executors can run it without this package.
    """
    type_names = {
        str: "string",
        float: "number",
        bool: "boolean",
        list: "array",
        type(None): "null",
    }

    def collect_fields(item: dict) -> set[tuple]:
        fields, stack = set(), [("", item)]
        while stack:
            prefix, node = stack.pop()
            for key, value in node.items():
                if isinstance(value, dict):
                    stack.append((f"{prefix}{key}.", value))
                else:
                    fields.add((prefix + key, type_names[type(value)]))
        return fields

    def count_fields(body: str) -> list[tuple]:
        # A valid body can have a duplicate "items" key with a non-array value, and json.loads keeps the last one.
        elements = json.loads(body, parse_int=float)["items"]
        objects = (
            [item for item in elements if isinstance(item, dict)]
            if isinstance(elements, list)
            else []
        )
        counts = Counter(chain.from_iterable(map(collect_fields, objects)))
        # JSON escapes can produce unpaired surrogates, which UTF-8 cannot encode.
        fields = [
            (path.encode(errors="replace").decode(), json_type, n)
            for (path, json_type), n in counts.items()
        ]
        return [*fields, (None, None, len(objects))]

    def count_batch(bodies: pyarrow.Array) -> pyarrow.Array:
        texts = (
            body.as_buffer().to_pybytes().decode(errors="replace") for body in bodies
        )
        return pyarrow.array([count_fields(text) for text in texts], _FIELD_COUNTS_TYPE)

    return arrow_udf(count_batch, from_arrow_type(_FIELD_COUNTS_TYPE))


def field_inventory(landing: DataFrame) -> DataFrame:
    """List every field path and JSON type in captured items, declared or not, with its frequency and date range."""
    per_file = filter_valid_files(filter_captures(landing)).select(
        "folder", "date_read", inline(_make_field_counter()("body"))
    )
    field_stats = materialize(
        per_file.groupBy("folder", "field_path", "json_type").agg(
            F.sum("items").alias("item_count"),
            count("*").alias("file_count"),
            F.min("date_read").alias("first_date"),
            F.max("date_read").alias("last_date"),
        )
    )
    is_total = col("field_path").isNull()
    totals = field_stats.where(is_total).select(
        "folder", col("item_count").alias("all_items")
    )
    return (
        splittable_join(field_stats.where(~is_total), totals, ["folder"])
        .withColumn("item_share", col("item_count") / col("all_items"))
        .drop("all_items")
    )


def count_outcomes(landing: DataFrame) -> DataFrame:
    """Count the values that are missing, parsed, malformed or too large for int32, per folder, date and count field."""
    all_fields = sorted({field for fields in COUNT_FIELDS.values() for field in fields})
    fields_ddl = ", ".join(f"{field} string" for field in all_fields)
    items = filter_valid_files(
        filter_captures(landing, *COUNT_FIELDS), f"statistics struct<{fields_ddl}>"
    ).select("folder", "date_read", inline("items"))

    def build_entries(fields: tuple[str, ...]) -> Column:
        return array(
            *(
                struct(lit(f).alias("field_name"), col("statistics")[f].alias("text"))
                for f in fields
            )
        )

    entries = coalesce(
        *(
            when(col("folder") == kind, build_entries(fs))
            for kind, fs in COUNT_FIELDS.items()
        )
    )
    return (
        items.select("folder", "date_read", inline(entries))
        .withColumn("value", parse_count("text"))
        .groupBy("folder", "date_read", "field_name")
        .agg(
            (count("*") - count("text")).alias("missing"),
            count("value").alias("parsed"),
            (count("text") - count("value")).alias("malformed"),
            count_if(col("value") > MAX_INT32).alias("over_32_bits"),
            F.max("value").alias("max_value"),
        )
    )


def schema_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the fields in captured items to detect schema drift: added fields, removed fields and type changes."""
    return field_inventory(read_table(spark, data_dir, "landing_files"))


def count_parse_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many string-encoded counts parse to null, and how many need 64 bits."""
    return count_outcomes(read_table(spark, data_dir, "landing_files"))
