"""Test bit-sliced vector search against brute-force inner products."""

import math

import duckdb
import numpy as np
import pytest

from tests.compare import assert_rows_equal
from tests.llm.corpus import with_conflicting_columns
from tests.samples import make_df
from viewtide.llm.bit_slices import find_top_k_rows, pack_bitmaps
from viewtide.llm.tables import SCHEMAS
from viewtide.llm.vector_search import nearest_embeddings, find_top_k_matches
from viewtide.sources.tables import table_path
from viewtide.statements import load_statement


@pytest.mark.parametrize("largest", [0, 1, 40, 10**8])
@pytest.mark.parametrize("n_rows", [1, 64, 201])
def test_top_k_matches_brute_force_and_breaks_ties_by_lowest_index(largest, n_rows):
    rng = np.random.default_rng(largest)
    rows, queries = (
        rng.integers(-largest, largest + 1, (count, 5)) for count in (n_rows, 150)
    )
    candidate_mask = rng.random((150, n_rows)) < 0.9
    scores = queries @ rows.T
    expected = [
        (query, row, scores[query, row])
        for query in range(150)
        for row in sorted(
            np.flatnonzero(candidate_mask[query]), key=lambda row: -scores[query, row]
        )[:7]
    ]
    assert sorted(
        zip(*find_top_k_rows(rows, queries, pack_bitmaps(candidate_mask), 7))
    ) == sorted(expected)


def test_raises_overflow_only_when_returned_score_exceeds_64_bits():
    large_vector = np.array([[1 << 40]])
    assert find_top_k_rows(
        np.array([[1 << 40], [-3]]),
        large_vector,
        pack_bitmaps(np.array([[False, True]])),
        1,
    )[2] == [-3 << 40]
    with pytest.raises(OverflowError):
        find_top_k_rows(
            large_vector, large_vector, pack_bitmaps(np.ones((1, 1), bool)), 1
        )


def test_matches_are_unaffected_by_sharding_batching_duplicates_and_invalid_rows(spark):
    rng = np.random.default_rng(1)
    vectors = {
        n: (rng.integers(-99, 99, 4) / 256).tolist() if n % 3 else [0.25] * 4
        for n in range(90)
    }
    vectors |= {-1: [], -2: [0.5], -3: [-0.001] * 6}
    invalid_rows = [
        (100, None),
        (101, [1.0, None]),
        (102, [math.nan]),
        (103, [-math.inf]),
        (None, [1.0]),
    ]
    df = with_conflicting_columns(
        make_df(
            SCHEMAS["embeddings"], [*vectors.items(), (1, vectors[1]), *invalid_rows]
        )
    )

    def quantized_dot(a: int, b: int) -> int:
        return sum(
            math.floor(64 * x) * math.floor(64 * y)
            for x, y in zip(vectors[a], vectors[b])
        )

    expected = [
        (query, rank, neighbor, quantized_dot(query, neighbor))
        for query in vectors
        for rank, neighbor in enumerate(
            sorted(
                vectors.keys() - {query}, key=lambda b: (-quantized_dot(query, b), b)
            )[:5],
            1,
        )
    ]
    assert_rows_equal(
        find_top_k_matches(df, df, k=5, shard_rows=20, block_queries=40), expected
    )
    assert (
        find_top_k_matches(df.limit(0), df).collect()
        == find_top_k_matches(df, df.limit(0)).collect()
        == []
    )


def test_sample_embeddings_match_reference_sql(spark, sample_dir):
    with duckdb.connect() as connection:
        connection.read_parquet(table_path(sample_dir, "embeddings")).create_view(
            "embeddings"
        )
        assert_rows_equal(
            nearest_embeddings(spark, sample_dir),
            connection.sql(load_statement("nearest_embeddings")).fetchall(),
        )
