"""Test MinHash signatures against exact weighted Jaccard similarity, and clusters against brute force."""

from collections import Counter
from itertools import combinations
from random import Random

import numpy as np
import pytest

from tests.compare import assert_rows_equal
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    replace_words,
    prose,
    read_sample_rows,
)
from viewtide.llm.bag_minhash import Bags, compute_signatures
from viewtide.llm.batches import lengths_to_offsets, mix64
from viewtide.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    find_duplicate_clusters,
    near_duplicate_classes,
)


def make_bags(*weights: dict[int, int]) -> Bags:
    elements, counts = zip(*(entry for bag in weights for entry in bag.items()))
    return Bags(
        lengths_to_offsets([len(bag) for bag in weights]),
        mix64(np.array(elements, np.uint64)),
        np.array(counts),
    )


def weighted_jaccard(a: dict, b: dict) -> float:
    intersection = sum(min(a[element], b[element]) for element in a.keys() & b.keys())
    return intersection and intersection / (
        sum(a.values()) + sum(b.values()) - intersection
    )


def brute_force_clusters(rows: list[tuple]) -> list[tuple]:
    doc_words = [(text or "").encode().split() for _, text in rows]
    bags = [
        Counter(b" ".join(words[i : i + 5]) for i in range(max(len(words) - 4, 1)))
        for words in doc_words
    ]
    clusters = [{index} for index in range(len(rows))]
    for a, b in combinations(range(len(rows)), 2):
        if b not in clusters[a] and weighted_jaccard(bags[a], bags[b]) >= 0.8:
            merged = clusters[a] | clusters[b]
            for member in merged:
                clusters[member] = merged
    non_null_ids = [
        [rows[member][0] for member in cluster if rows[member][0] is not None]
        for cluster in clusters
    ]
    return [
        (row[0], min(ids, default=None), len(cluster))
        for row, ids, cluster in zip(rows, non_null_ids, clusters)
    ]


@pytest.mark.parametrize(
    ("a", "b"),
    [
        ({1: 3}, {1: 7}),
        ({1: 1}, {2: 1}),
        ({1: 10**6, 2: 300_000}, {1: 700_001, 2: 10**6, 3: 5}),
        (dict.fromkeys(range(900), 1), dict.fromkeys(range(100, 1_000), 1)),
        ({n: 1 + n % 5 for n in range(300)}, {n: 1 + n % 7 for n in range(300)}),
    ],
)
def test_signature_match_rate_approximates_weighted_jaccard(a, b):
    signature_a, signature_b = compute_signatures(make_bags(a, b), 8_192)
    similarity = weighted_jaccard(a, b)
    assert (
        abs((signature_a == signature_b).mean() - similarity)
        <= 4 * (similarity * (1 - similarity) / 8_192) ** 0.5
    )


def test_signature_is_independent_of_other_bags():
    bag = {1: 1, 2: 9}
    other_bag = dict.fromkeys(range(50_000), 1)
    assert (
        compute_signatures(make_bags(bag), 125)[0]
        == compute_signatures(make_bags(other_bag, bag), 125)[1]
    ).all()


def make_near_duplicate_texts() -> list[tuple]:
    """Build duplicates, edits above and below the threshold, a transitive chain, a shared passage and repeated text."""
    rng = Random(6)
    original = prose("original", 200)
    passage = prose("passage", 100)
    texts = [original] * 30 + [
        replace_words(original, *rng.sample(range(200), 1 + n % 9)) for n in range(90)
    ]
    texts += [
        replace_words(prose("chain", 200), *range(0, 15 * n, 5)) for n in range(12)
    ]
    texts += [f"{passage} {prose(n // 2, 30)} {n}" for n in range(40)]
    texts += [f"{passage} {prose(-n, 40)}" for n in range(40)]
    texts += [" ".join(["a b c d e"] * repeats) for repeats in (10, 11, 40)] + [
        "few words",
        "few  words",
        "few",
    ]
    return list(enumerate(texts))


@pytest.mark.parametrize(
    "similarity",
    [SimilarityConfig(), SimilarityConfig(block_documents=15)],
    ids=["whole", "in blocks"],
)
def test_clusters_match_brute_force(spark, similarity):
    rows = make_near_duplicate_texts() + EDGE_CASE_TEXTS
    assert_rows_equal(
        find_duplicate_clusters(make_documents_df(rows), similarity),
        brute_force_clusters(rows),
    )


def test_similarity_threshold_is_inclusive(spark):
    words = prose("exact", 104).split()
    rows = [(1, " ".join(words)), (2, " ".join(words[:84])), (3, " ".join(words[21:]))]
    assert_rows_equal(
        find_duplicate_clusters(make_documents_df(rows)),
        [(1, 1, 2), (2, 1, 2), (3, 3, 1)],
    )


def test_keeps_one_row_per_cluster_with_all_columns(spark):
    docs_df = make_documents_df(
        [
            *EDGE_CASE_TEXTS,
            (9, replace_words(prose("unnamed"), 0)),
            (10, prose("repeated")),
        ]
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert_rows_equal(
        deduplicated_df.select("doc_id", "bag"),
        [(doc_id, "extra") for doc_id in (-3, -4, -5, -6, -6, -7, 9)],
    )


def test_empty_input_returns_no_clusters(spark):
    assert find_duplicate_clusters(make_documents_df([])).collect() == []


def test_sample_document_clusters_match_brute_force(spark, sample_dir):
    rows = read_sample_rows(sample_dir, "documents", "doc_id", "text")
    assert_rows_equal(
        near_duplicate_classes(spark, sample_dir), brute_force_clusters(rows)
    )
