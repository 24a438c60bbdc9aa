"""Tests for physical plan properties that matter at cluster scale but do not show in results on small data."""

import re
from types import SimpleNamespace

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, spark_partition_id

from tests.compare import assert_rows_equal
from tests.samples import (
    capture_row,
    channel_row,
    configured,
    day,
    make_df,
    write_landing_files,
    video_row,
)
from viewtide.catalog import QUERIES
from viewtide.operators.joins import blocked_join, splittable_join
from viewtide.operators.pagerank import compute_pool_weights
from viewtide.plans.aggregates import enriched_readings
from viewtide.plans.flatten import flatten_landing_folder
from viewtide.session import materialize, new_scratch_path
from viewtide.sources.captures import filter_captures, latest_valid_captures
from viewtide.sources.dated_table import missing_rows
from viewtide.sources.landing import read_landing
from viewtide.sources.tables import read_table
from viewtide.videos.changes import change_feed

# Simulate query planning on large data: disable automatic broadcast joins and lower the AQE skew thresholds.
LARGE_DATA_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
}


@pytest.fixture
def plan_of(spark, capsys):
    def explain(df: DataFrame) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    with configured(spark, LARGE_DATA_CONF):
        yield explain


def largest_task_share(df: DataFrame, column: str) -> float:
    """Return the largest fraction of non-zero ``column`` values held by a single partition."""
    partition_sizes = [
        size
        for _, size in df.groupBy(spark_partition_id())
        .agg(count_if(col(column) != 0))
        .collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


@pytest.mark.parametrize(
    "name", ["file_lineage", "missed_late_files", "landing_latency"]
)
def test_file_metadata_queries_prune_body_column(spark, sample_dir, plan_of, name):
    assert "body" not in plan_of(QUERIES[name](spark, sample_dir))


def test_flatten_parses_json_once_without_shuffle(spark, sample_dir, plan_of):
    plan = plan_of(QUERIES["flatten_videos"](spark, sample_dir))
    assert "EqualTo(folder,videos)" in plan and "Exchange" not in plan
    assert sum("from_json" in line for line in plan.splitlines()) == 1


def test_landing_files_are_read_in_one_scan(spark, tmp_path, plan_of):
    root = write_landing_files(
        tmp_path, [capture_row("search", 1, phrase=str(i)) for i in range(100)]
    )
    assert (
        plan_of(flatten_landing_folder(read_landing(spark, root), "search")).count(
            "ReadSchema"
        )
        == 1
    )


@pytest.mark.parametrize(
    "name", ["last_n_uploads", "top_videos_per_channel", "growing_videos"]
)
def test_top_n_queries_apply_window_group_limit_before_shuffle(
    spark, sample_dir, plan_of, name
):
    assert re.search(
        r"row_number\(\), \d+, Partial", plan_of(QUERIES[name](spark, sample_dir))
    )


def test_splittable_join_splits_hot_key_when_joining_to_own_aggregate(spark):
    skewed_df = spark.range(0, 200_000, 1, 16).selectExpr(
        "if(id % 3 = 0, 0, id % 5000) AS key", "xxhash64(id) AS load"
    )
    counts_df = skewed_df.groupBy("key").count()
    with configured(spark, LARGE_DATA_CONF):
        assert largest_task_share(skewed_df.join(counts_df, "key"), "load") > 1 / 3
        assert (
            largest_task_share(splittable_join(skewed_df, counts_df, ["key"]), "load")
            < 0.1
        )


def test_blocked_join_distributes_many_to_many_key_across_tasks(spark):
    df = spark.range(1_000).selectExpr("id div 1000 AS key", "id")
    with configured(spark, LARGE_DATA_CONF):
        assert (
            largest_task_share(
                blocked_join(df, df.toDF("key", "other"), ["key"], block_rows=10), "id"
            )
            < 0.2
        )


def test_enrichment_distributes_skewed_channel_across_tasks(spark):
    other_rows = [channel_row(str(i), 1, view_count=1) for i in range(2_000)]
    channel_df = make_df(
        "channel_history",
        [channel_row("hot", 1, view_count=n + 1) for n in range(3_000)] + other_rows,
    )
    search_df = make_df(
        "search_history",
        [channel_row("hot", 1, description=str(n)) for n in range(1_000)] + other_rows,
    )
    with configured(spark, LARGE_DATA_CONF):
        enriched_df = enriched_readings(channel_df, search_df)
        assert (
            enriched_df.count() == 3_002_000
            and largest_task_share(enriched_df, "view_count") < 0.2
        )


def test_pagerank_flow_count_scales_linearly_with_nodes_in_many_large_groups(spark):
    def count_flows(num_nodes: int) -> int:
        memberships_df = spark.range(num_nodes).selectExpr(
            "id AS node", "explode(sequence(1, 24)) AS group"
        )
        return compute_pool_weights(
            memberships_df.filter("pmod(xxhash64(node, group), 3) = 0")
        )[1].count()

    assert count_flows(1_000) < 2.5 * count_flows(500)


def test_single_daily_capture_reaches_bronze_without_shuffle(
    spark, sample_dir, plan_of
):
    latest_df = latest_valid_captures(
        filter_captures(read_table(spark, sample_dir, "landing_files"))
    )
    single_capture_plan = plan_of(latest_df.select("bronze_name", "body")).partition(
        "BroadcastHashJoin LeftAnti"
    )[0]
    assert "Generate" in single_capture_plan and not re.search(
        "Exchange|Sort|Window", single_capture_plan
    )


def test_read_envelopes_uses_index_instead_of_file_listing(spark, sample_dir):
    files = QUERIES["read_envelopes"](spark, sample_dir).inputFiles()
    assert files and all("/_index/" in file for file in files)


def test_merge_shuffles_once(spark, sample_dir, plan_of):
    videos_df = read_table(spark, sample_dir, "video_history")
    assert (
        plan_of(missing_rows(videos_df, videos_df, tasks_per_date=4)).count(
            "hashpartitioning"
        )
        == 1
    )


def test_intermediate_results_use_shared_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert materialize(spark.range(3)).count() == 3
    assert checkpoint_dir in spark.sparkContext.getCheckpointDir()
    assert new_scratch_path(spark, "job").startswith(checkpoint_dir)


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        new_scratch_path(SimpleNamespace(sparkContext=context, conf={}), "job")


def test_lookup_chain_does_not_broadcast_tables_below_threshold(
    spark, sample_dir, plan_of
):
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "10m"}):
        assert "Broadcast" not in plan_of(
            QUERIES["capture_lookup_chain"](spark, sample_dir)
        )


def test_category_scoring_does_not_group_by_video_and_word(spark, sample_dir, plan_of):
    plan = plan_of(QUERIES["classify_video_category"](spark, sample_dir))
    grouping_keys = re.findall(r"^Keys \[\d+\]: (.*)", plan, re.MULTILINE)
    assert grouping_keys and not any(
        "video_id#" in keys and "word#" in keys for keys in grouping_keys
    )
    assert re.search(
        r"hashpartitioning\(video_id#\d+, channel_id#\d+, \d+\), REPARTITION_BY_NUM",
        plan,
    )


def test_change_feed_spans_months_without_shuffling_every_snapshot(spark, plan_of):
    titles = [(1, "a"), (65, "a"), (65, "b"), (65, None), (130, "b"), (300, None)]
    video_rows = [
        video_row("v", "c", day_num, title=title) for day_num, title in titles
    ] + [video_row("w", "c", 200)]
    changes_df = change_feed(make_df("video_history", video_rows))
    assert not re.search(r"(?m)^Keys .*video_id#.*date_read#", plan_of(changes_df))
    expected = [
        ("c", day(65), "v", "retitled", day(1), "a", "b"),
        ("c", day(200), "v", "vanished", day(130), "b", None),
        ("c", day(200), "w", "appeared", day(130), None, None),
        ("c", day(300), "v", "appeared", day(200), None, None),
        ("c", day(300), "w", "vanished", day(200), None, None),
    ]
    assert_rows_equal(changes_df, expected)
