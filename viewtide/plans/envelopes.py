"""Read items from API response files, and merge each day's pages into one document."""

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    flatten,
    from_json,
    get_json_object,
    lit,
    map_filter,
    nullif,
    posexplode,
    regexp_extract,
    regexp_replace,
    replace,
    size,
    sort_array,
    struct,
    to_json,
    when,
)

from viewtide.functions import names
from viewtide.operators.joins import splittable_join
from viewtide.operators.unions import union_all
from viewtide.schemas import ITEM_SCHEMAS, KINDS
from viewtide.session import materialize, new_scratch_path
from viewtide.sources.captures import (
    filter_captures,
    filter_valid_files,
    split_duplicate_candidates,
)
from viewtide.sources.named_files import NamedFileStore
from viewtide.sources.tables import read_table

_ID_FIELDS = "id string, snippet struct<channelId string>"

# Spark's JSON functions reformat numbers, so numbers are temporarily encoded as strings with a random sentinel prefix.
_NUMBER_SENTINEL = uuid.uuid4().hex
_NEXT_NUMBER_PATTERN = r'\G((?:[^"0-9-]++|"(?:[^"\\]++|\\.)*+")*+)([0-9.eE+-]++)'


def envelope_items(landing: DataFrame) -> DataFrame:
    """Return one row per item of each valid capture, with its source file, 1-based index and header fields."""

    def extract_items(kind: str) -> DataFrame:
        responses = filter_valid_files(
            filter_captures(landing, kind), ITEM_SCHEMAS[kind]
        )
        item_id = "item.snippet.channelId" if kind == "search" else "item.id"
        return responses.select(
            "folder", "file_name", "header", posexplode("items").alias("place", "item")
        ).selectExpr(
            "folder",
            "file_name",
            "place + 1 AS item_index",
            f"{item_id} AS item_id",
            "item.etag AS item_etag",
            "header.kind AS response_kind",
            "try_cast(header.pageInfo.totalResults AS bigint) AS total_results",
            "try_cast(header.pageInfo.resultsPerPage AS bigint) AS results_per_page",
            "header.nextPageToken AS next_page_token",
            "header.regionCode AS region_code",
        )

    return union_all(map(extract_items, KINDS))


def _strip_brackets(json_text: Column) -> Column:
    return regexp_extract(json_text, r"(?s)\A.(.*).\z", 1)


def _header_json(items_json: Column) -> Column:
    """Return the ``page`` column as JSON text with its items removed."""
    empty_page = replace(
        get_json_object("page", "$"),
        concat(lit('"items":'), items_json),
        lit('"items":[]'),
    )
    fields = map_filter(
        from_json(empty_page, "map<string, variant>"), lambda key, _: key != "items"
    )
    # A variant cannot hold an object with duplicate keys. In that case the header keeps its empty items
    # array, which is overridden by the items appended after it.
    return coalesce(to_json(fields), empty_page)


def _document_fragment() -> Column:
    """Build a page's fragment of the daily document: its items, preceded by the header if it is the first page.

    Both are kept as JSON text to preserve fields outside the schema and the original number formatting.
    """
    page_ts = col("captured_at")
    items_json = get_json_object("page", "$.items")
    header_fields = nullif(_strip_brackets(_header_json(items_json)), lit(""))
    fragment = concat_ws(
        "",
        when(
            page_ts == col("first_at"),
            concat(lit("{"), concat_ws(",", header_fields, lit('"items":['))),
        ),
        when(col("has_items") & (page_ts > col("first_items_at")), ","),
        _strip_brackets(items_json),
        when(page_ts == col("last_at"), "]}"),
    )
    return regexp_replace(fragment, f'"{_NUMBER_SENTINEL}([^"]+)"', "$1")


def write_joined_pages(landing: DataFrame, store: NamedFileStore) -> None:
    """Write one document per kind, phrase and day.

    A document has the header of the day's first valid capture and the items of all its valid captures in
    chronological order. Pages are streamed to it one at a time, so a full day is never held in memory.
    If a day has only one page, that page is written unchanged, without a shuffle.
    """
    path_cols = col("date_read").cast("string").alias("folder"), col(
        "bronze_name"
    ).alias("file_name")
    single_pages, merge_candidates = split_duplicate_candidates(
        filter_captures(landing)
    )
    store.write(filter_valid_files(single_pages).select(*path_cols, "body"))

    has_items = (size("items") > 0).alias("has_items")
    pages = materialize(
        filter_valid_files(merge_candidates).select(
            "bronze_name", "date_read", "captured_at", has_items, "body"
        )
    )
    daily_stats = pages.groupBy("bronze_name").agg(
        count("*").alias("pages"),
        F.min("captured_at").alias("first_at"),
        F.min(when(col("has_items"), col("captured_at"))).alias("first_items_at"),
        F.max("captured_at").alias("last_at"),
    )
    joined = splittable_join(pages, daily_stats, ["bronze_name"], "left")
    encoded = when(
        col("pages") > 1,
        regexp_replace("body", _NEXT_NUMBER_PATTERN, f'$1"{_NUMBER_SENTINEL}$2"'),
    )
    fragment = (
        when(col("pages") == 1, col("body"))
        .otherwise(_document_fragment())
        .alias("body")
    )
    store.write(
        joined.withColumn("page", encoded).select(*path_cols, "captured_at", fragment),
        order="captured_at",
    )


def document_item_ids(store: NamedFileStore) -> DataFrame:
    """Return each merged document's page count (``pages``), header ``etag`` and ordered item ids.

    Each page's fragment of a document is read and parsed separately, so only ids are collected in a single task.
    """
    prefixed_body = when(col("start") == 0, col("body")).otherwise(
        regexp_replace("body", r"\A,?", '{"items":[')
    )
    fragments = store.read_pieces().withColumn(
        "body", concat_ws("", prefixed_body, when(~col("is_last"), "]}"))
    )
    ids = when(
        names.extract_kind("file_name") == "search", col("items.snippet.channelId")
    ).otherwise(col("items.id"))
    return (
        filter_valid_files(fragments, _ID_FIELDS)
        .groupBy(col("file_name").alias("bronze_name"))
        .agg(
            count("*").cast("int").alias("pages"),
            F.max("header.etag").alias("etag"),
            flatten(
                sort_array(collect_list(struct("start", ids.alias("ids"))))["ids"]
            ).alias("item_ids"),
        )
    )


def read_envelopes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the landing table out as folders of files, then read the items from those files."""
    store = NamedFileStore(spark, new_scratch_path(spark, "landing"))
    store.write(
        read_table(spark, data_dir, "landing_files").filter(
            "folder != '' AND file_name != ''"
        )
    )
    return envelope_items(store.read())


def join_capture_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each day's captures into one document per kind and phrase, then read the documents back."""
    store = NamedFileStore(spark, new_scratch_path(spark, "joined_pages"))
    write_joined_pages(read_table(spark, data_dir, "landing_files"), store)
    return document_item_ids(store)
