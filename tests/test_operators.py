"""Tests comparing the generic operators with brute-force implementations on skewed inputs."""

import re
import statistics
from collections import defaultdict
from fractions import Fraction
from itertools import combinations, count, islice, pairwise
from random import Random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tests.compare import assert_rows_equal, collect_sorted_rows
from tests.samples import make_df
from viewtide.operators.components import connected_components
from viewtide.operators.joins import blocked_join, splittable_join
from viewtide.operators.medians import grouped_median
from viewtide.operators.pagerank import shared_group_pagerank
from viewtide.operators.ranking import competition_rank
from viewtide.operators.sequences import consecutive_gaps, repeat_rows
from viewtide.operators.set_similarity import similar_sets

pytestmark = pytest.mark.usefixtures("spark")

KEY_VALUE_SCHEMA = "key string, value bigint"


def make_skewed_values(seed: int) -> list[tuple]:
    """Generate key-value rows with one hot key and a wide range of values, including ties and nulls."""
    rng = Random(seed)
    rows = [
        ("hot", rng.choice([None, 5, rng.randint(-(2**bits), 2**bits)]))
        for bits in [3, 25, 50] * 700
    ]
    return rows + [
        (None, 1),
        (None, 4),
        ("one", 7),
        ("tied", 2),
        ("tied", 2),
        ("tied", 9),
        ("empty", None),
    ]


def group_values_by_key(pairs) -> dict:
    """Return the sorted non-null values for each key, omitting keys with only nulls."""
    groups = defaultdict(list)
    for key, value in pairs:
        if value is not None:
            groups[key].append(value)
    return {key: sorted(values) for key, values in groups.items()}


def test_splittable_join_matches_null_keys():
    left_df = make_df(KEY_VALUE_SCHEMA, [("a", 1), (None, 2), ("b", 3)])
    right_df = make_df("key string, fact int", [("a", 8), (None, 9)])
    assert_rows_equal(
        splittable_join(left_df, right_df, ["key"], "left"),
        [("a", 1, 8), (None, 2, 9), ("b", 3, None)],
    )


def test_blocked_join_matches_inner_join():
    left = [("hot", value % 40) for value in range(50)] + [("a", 1), ("left only", 1)]
    right = [("hot", 1), ("hot", 2), ("a", None), ("right only", 1)]
    joined_df = blocked_join(
        make_df(KEY_VALUE_SCHEMA, left),
        make_df("key string, other int", right),
        ["key"],
        block_rows=7,
    )
    assert_rows_equal(
        joined_df,
        [
            (key, value, other)
            for key, value in left
            for right_key, other in right
            if key == right_key
        ],
    )


@pytest.mark.parametrize("accuracy", [2, 30, 4_000])
def test_grouped_median_is_exact_regardless_of_sketch_accuracy(accuracy):
    rows = make_skewed_values(accuracy)
    medians_df = grouped_median(
        make_df(KEY_VALUE_SCHEMA, rows), ["key"], "value", "median", accuracy
    )
    assert_rows_equal(
        medians_df,
        [
            (key, float(statistics.median(values)))
            for key, values in group_values_by_key(rows).items()
        ],
    )


def test_grouped_median_averages_middle_values_of_even_sized_groups():
    rows = [
        (str(size), value**2)
        for size in (1, 2, 3, 4, 999, 1_000)
        for value in range(size)
    ]
    medians_df = grouped_median(
        make_df(KEY_VALUE_SCHEMA, rows).repartition(7),
        ["key"],
        "value",
        "median",
        accuracy=50,
    )
    assert_rows_equal(
        medians_df,
        [
            (key, float(statistics.median(values)))
            for key, values in group_values_by_key(rows).items()
        ],
    )


def test_competition_rank_is_one_plus_count_of_higher_values():
    rows = make_skewed_values(1) + [("hot", 2**63 - 1), ("hot", -(2**63))]
    groups = group_values_by_key(rows)
    expected = [
        (
            key,
            value,
            None if value is None else 1 + sum(other > value for other in groups[key]),
        )
        for key, value in rows
    ]
    assert_rows_equal(
        competition_rank(make_df(KEY_VALUE_SCHEMA, rows), ["key"], "value", "rank"),
        expected,
    )


@pytest.mark.parametrize("span", [1, 2**20, 2**60])
def test_consecutive_gaps_match_sorted_differences_regardless_of_span(span):
    rows = make_skewed_values(2)
    expected = [
        (key, current - previous)
        for key, values in group_values_by_key(rows).items()
        for previous, current in pairwise(values)
    ]
    assert_rows_equal(
        consecutive_gaps(make_df(KEY_VALUE_SCHEMA, rows), ["key"], "value", span),
        expected,
    )


def test_rows_are_repeated_across_blocks():
    repeated_df = repeat_rows(
        make_df(KEY_VALUE_SCHEMA, [("a", 1), ("b", 3), ("c", 7)]),
        col("value"),
        block_rows=3,
    )
    assert (
        collect_sorted_rows(repeated_df, "key")
        == [("a",)] + [("b",)] * 3 + [("c",)] * 7
    )


def test_connected_components_finds_chain_star_and_pair():
    chain = Random(3).sample(range(200), 200)
    star = [(1_000, leaf) for leaf in range(1_001, 1_100)]
    edges_df = make_df(
        "a int, b int", [*pairwise(chain), *star, (-1, -2), (-2, -1), (5_000, 5_000)]
    )
    labels = collect_sorted_rows(connected_components(edges_df), "component", "node")
    assert sorted(group_values_by_key(labels).values()) == [
        [-2, -1],
        list(range(200)),
        list(range(1_000, 1_100)),
    ]


def test_connected_components_labels_long_chain_without_python_udfs_or_single_partition(
    spark, capsys
):
    components_df = connected_components(
        spark.range(100_000).selectExpr("id AS a", "id + 1 AS b")
    )
    assert collect_sorted_rows(components_df.groupBy("component").count(), "count") == [
        (100_001,)
    ]
    components_df.explain()
    assert not re.search(
        "Arrow|Python|Coalesce|SinglePartition", capsys.readouterr().out
    )


def reference_pagerank(
    memberships: set, iterations: int, damping: float
) -> list[tuple]:
    groups = {
        node: set(node_groups)
        for node, node_groups in group_values_by_key(memberships).items()
    }
    neighbours = {
        node: [
            other for other in groups if other != node and groups[node] & groups[other]
        ]
        for node in groups
    }
    scores = dict.fromkeys(groups, 1 / len(groups))
    for _ in range(iterations):
        base_score = (
            1
            - damping
            + damping * sum(scores[node] for node in groups if not neighbours[node])
        ) / len(groups)
        scores = {
            node: base_score
            + damping * sum(scores[n] / len(neighbours[n]) for n in neighbours[node])
            for node in groups
        }
    return [(node, len(neighbours[node]), scores[node]) for node in groups]


@pytest.mark.parametrize(("max_seats", "broadcast_pools"), [(16, 10_000), (3, 0)])
def test_pagerank_matches_reference_implementation(max_seats, broadcast_pools):
    rng = Random(4)
    memberships = {
        (node, rng.choice([0, rng.randrange(12)]))
        for node in range(40)
        for _ in range(node % 9 + 1)
    }
    memberships |= {(100, 50), (101, 60), (101, 61), (101, 62), (101, 63)}
    memberships |= {
        (node + offset, group)
        for node, group in memberships
        if node % 5 == 3
        for offset in (200, 400)
    }
    scores_df = shared_group_pagerank(
        make_df("node int, group int", memberships), 5, 0.85, max_seats, broadcast_pools
    )
    assert_rows_equal(scores_df, reference_pagerank(memberships, 5, 0.85))


def test_pagerank_does_not_materialize_edges_of_large_group(spark):
    memberships_df = spark.range(50_000).selectExpr(
        "id AS node", "explode(array(-1, id div 5)) AS group"
    )
    scores_df = shared_group_pagerank(memberships_df, 1, 0.85, max_seats=1)
    assert_rows_equal(
        scores_df.groupBy("neighbours").agg(F.count("*"), F.max("score")),
        [(49_999, 50_000, 1 / 50_000)],
    )


def assert_finds_all_similar(
    sets: dict[int, set], threshold: Fraction, min_size: int
) -> None:
    members_df = make_df(
        "owner int, item int",
        [(owner, item) for owner, items in sets.items() for item in items],
    )
    expected = [
        (a, b, len(sets[a] & sets[b]), len(sets[a] & sets[b]) / len(sets[a] | sets[b]))
        for a, b in combinations(
            [owner for owner in sets if len(sets[owner]) >= min_size], 2
        )
        if Fraction(len(sets[a] & sets[b]), len(sets[a] | sets[b])) >= threshold
    ]
    assert_rows_equal(similar_sets(members_df, threshold, min_size), expected)


@pytest.mark.parametrize(
    "threshold", [Fraction(1, 5), Fraction(1, 2), Fraction(1)], ids=str
)
def test_similar_sets_finds_all_pairs_meeting_jaccard_threshold(threshold):
    rng = Random(5)
    sets = {owner: {0, *rng.sample(range(14), rng.randrange(9))} for owner in range(60)}
    sets |= {
        60: set(range(100, 400)),
        61: set(range(200, 500)),
        62: {7, 90},
        63: {7, 90},
        64: {7, 90},
    }
    assert_finds_all_similar(sets, threshold, min_size=2)


@pytest.mark.parametrize("threshold", [Fraction(1, 3), Fraction(1, 2)], ids=str)
def test_similar_sets_finds_pairs_at_threshold_sharing_only_most_frequent_items(
    threshold,
):
    item_ids, sets = count(), []
    for num_shared in range(1, 70):
        num_unshared = int(num_shared / threshold) - num_shared
        for num_left_only in {0, num_unshared // 3, num_unshared // 2}:
            shared_items = set(islice(item_ids, num_shared))
            sets += [
                shared_items | set(islice(item_ids, size))
                for size in (num_left_only, num_unshared - num_left_only)
            ]
    assert_finds_all_similar(dict(enumerate(sets)), threshold, min_size=1)
