"""Near-duplicate clustering with BagMinHash signatures, LSH banding, and exact weighted Jaccard similarity.

Documents with the same bag (multiset) of shingles are deduplicated first. Bags whose signatures match in a
band share an LSH bucket, and any two in a bucket are either compared directly or connected transitively.
Candidate pairs are never materialized:

1. Every member of a bucket is compared with one pivot, which connects a group of duplicates in linear time.
2. If a bucket still spans several clusters, the members outside the pivot's cluster are compared with all
   others in blocks. Bags that share too few shingles with other clusters to reach the threshold are pruned
   first, which eliminates buckets caused only by shared boilerplate.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    first,
    greatest,
    isnull,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)
from xxhash import xxh3_128_digest

from viewtide.llm.bag_minhash import (
    compute_intersection_sizes,
    build_shingle_bags,
    compute_signatures,
)
from viewtide.llm.batches import map_slices, mix64
from viewtide.llm.tables import (
    ROW_KEY,
    select_id_and_text,
    coalesce_to_empty,
    read_corpus,
    row_key_columns,
    row_struct,
)
from viewtide.operators.components import connected_components
from viewtide.operators.joins import splittable_join
from viewtide.operators.ranking import first_per_group
from viewtide.session import materialize, materialize_parquet

_SLICE_BYTES = 256 << 10
_ROUNDING_TOLERANCE = 1e-9


@dataclass(frozen=True)
class SimilarityConfig:
    """Texts match if their bags of ``shingle_words``-word shingles reach a weighted Jaccard similarity of ``threshold``.

    A pair with similarity ``s`` shares no LSH bucket with probability ``(1 - s ** band_size) ** bands``: 1 in 20,000 at
    the default threshold, and less above it. ``block_shingles`` and ``block_documents`` set the approximate block size.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 25
    band_size: int = 5
    block_shingles: int = 500_000
    block_documents: int = 500


def find_duplicate_clusters(
    documents: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """``doc_id, class_id, class_size`` for each row of ``documents`` (``doc_id, text``; other columns are ignored).

    A class is a connected group of linked texts, named by its smallest id. Words are split at ASCII white space
    and compared exactly. A text shorter than a shingle matches only the same words, so all null, empty and blank
    texts form one class. Repeated rows each count and each get a row; a null id sorts last. Long texts are
    compared whole, a similarity equal to the threshold links, and an empty table gives no rows.
    """
    sketches, clusters = _cluster_bags(documents, config)
    clustered_docs = splittable_join(
        sketches.select("doc_id", "bag"), clusters, ["bag"]
    )
    return clustered_docs.select(
        "doc_id", col("first.doc_id").alias("class_id"), "class_size"
    )


def drop_near_duplicates(
    documents: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the row with the smallest id in each cluster, with all its columns. Duplicates of that row are dropped."""
    _, clusters = _cluster_bags(documents, config)
    canonical_keys = clusters.filter("own = first").select(
        *(f"first.{name}" for name in ROW_KEY)
    )
    canonical_rows = documents.select(*row_key_columns(), row_struct()).join(
        canonical_keys, ROW_KEY, "left_semi"
    )
    return first_per_group(canonical_rows, ROW_KEY, [col("row_id")]).select("row.*")


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the near-duplicate cluster of every document in the corpus."""
    return find_duplicate_clusters(read_corpus(spark, data_dir, "documents"))


def _cluster_bags(
    documents: DataFrame, config: SimilarityConfig
) -> tuple[DataFrame, DataFrame]:
    """Return the sketch of each row and the cluster assignment of each ``bag``.

    An assignment holds the bag's canonical row (``own``), the cluster's canonical row (``first``) and ``class_size``.
    """
    sketches = _compute_sketches(documents, config)
    bags = materialize_parquet(
        sketches.groupBy("bag").agg(
            F.min(struct(isnull("doc_id").alias("unnamed"), "doc_id", *ROW_KEY)).alias(
                "own"
            ),
            count("*").alias("copies"),
            first("weight").alias("weight"),
            first("buckets").alias("buckets"),
        ),
        "bags",
    )
    bucket_members = _assign_bucket_pivots(bags)
    candidates = bags.join(bucket_members, "bag", "left_semi").select(
        "bag", *(f"own.{name}" for name in ROW_KEY)
    )
    texts = materialize_parquet(
        documents.select(*row_key_columns(), coalesce_to_empty("text"))
        .join(candidates, ROW_KEY)
        .drop(*ROW_KEY),
        "texts",
    )

    pivot_groups = bucket_members.selectExpr(
        "pivot AS circle", "bag", "weight", "bag AS component", "bag = pivot AS probe"
    )
    components = materialize(
        connected_components(
            _find_similarity_edges(pivot_groups.distinct(), texts, config)
        )
    )
    unresolved = _find_unresolved_members(bucket_members, components)
    if not unresolved.isEmpty():
        merged = connected_components(
            _find_similarity_edges(
                _prune_candidates(unresolved, texts, config), texts, config
            )
        )
        singletons = candidates.select(
            col("bag").alias("node"), col("bag").alias("component")
        )
        components = materialize(
            _relabel(_relabel(singletons, "component", components), "component", merged)
        )

    labeled_bags = bags.join(components.withColumnRenamed("node", "bag"), "bag")
    cluster_stats = labeled_bags.groupBy("component").agg(
        F.min("own").alias("first"), F.sum("copies").alias("class_size")
    )
    bag_clusters = splittable_join(
        components, cluster_stats, ["component"]
    ).withColumnRenamed("node", "bag")
    return sketches, bags.join(bag_clusters, "bag", "left").select(
        "bag",
        "own",
        coalesce("first", "own").alias("first"),
        coalesce("class_size", "copies").alias("class_size"),
    )


def _compute_sketches(documents: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Compute each row's 128-bit shingle bag digest (``bag``), total ``weight``, and LSH ``buckets``."""

    def sketch_batch(batch: pa.RecordBatch) -> list:
        bags = build_shingle_bags(batch["text"], config.shingle_words)
        shingle_counts = np.column_stack([bags.elements, bags.weights.view(np.uint64)])
        digests = [
            xxh3_128_digest(bag) for bag in np.split(shingle_counts, bags.offsets[1:-1])
        ]
        # Cast to float32 to mask last-digit differences in logarithms across machines.
        signatures = (
            compute_signatures(bags, config.bands * config.band_size)
            .astype(np.float32)
            .view(np.uint32)
        )
        buckets = mix64(np.arange(config.bands, dtype=np.uint64))
        for band_offset in range(config.band_size):
            buckets = mix64(buckets + signatures[:, band_offset :: config.band_size])
        bucket_lists = pa.FixedSizeListArray.from_arrays(
            buckets.view(np.int64).ravel(), config.bands
        )
        return [
            batch["doc_id"],
            *(batch[name] for name in ROW_KEY),
            digests,
            bags.totals(),
            bucket_lists,
        ]

    schema = "doc_id long, row_id long, row_hash long, bag binary, weight long, buckets array<long>"
    return materialize_parquet(
        map_slices(
            select_id_and_text(documents, *row_key_columns()),
            sketch_batch,
            schema,
            limit=_SLICE_BYTES,
        ),
        "sketches",
    )


def _assign_bucket_pivots(bags: DataFrame) -> DataFrame:
    """Return ``bucket, bag, weight, pivot`` for buckets with more than one bag.

    The pivot is the member with the most collisions across its buckets, which among edited copies is the original.
    """
    members = bags.select("bag", "weight", explode("buckets").alias("bucket"))
    bucket_sizes = members.groupBy("bucket").count().filter("count > 1")
    colliding_members = materialize(
        splittable_join(members, bucket_sizes, ["bucket"])
        .groupBy("bag", "weight")
        .agg(F.sum("count").alias("company"), collect_list("bucket").alias("buckets"))
    ).select("bag", "weight", "company", explode("buckets").alias("bucket"))
    pivots = colliding_members.groupBy("bucket").agg(
        F.max(struct("company", "bag"))["bag"].alias("pivot")
    )
    return materialize_parquet(
        splittable_join(colliding_members.drop("company"), pivots, ["bucket"]), "seats"
    )


def _find_unresolved_members(
    bucket_members: DataFrame, components: DataFrame
) -> DataFrame:
    """Return each bucket's non-pivot members if they span several components, keyed by the pivot's component."""
    members = bucket_members.filter("bag != pivot").select(
        "*", col("bag").alias("component")
    )
    members = _relabel(members, "component", components)
    mixed_buckets = (
        members.groupBy("bucket")
        .agg(_has_multiple_values("component").alias("mixed"))
        .filter("mixed")
    )
    members = splittable_join(
        members, mixed_buckets.select("bucket"), ["bucket"]
    ).withColumnRenamed("pivot", "circle")
    members = _relabel(members.drop("bucket"), "circle", components).distinct()
    return materialize(members.withColumn("probe", col("component") != col("circle")))


def _prune_candidates(
    members: DataFrame, texts: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Keep the ``members`` that share enough shingles with other components to possibly reach the threshold."""

    def explode_shingles(batch: pa.RecordBatch) -> list:
        bags = build_shingle_bags(batch["text"], config.shingle_words)
        return [
            *batch.select(["bag", "side"]).take(bags.owners()).columns,
            bags.elements.view(np.int64),
            bags.weights,
        ]

    component_hashes = members.select(
        "bag", xxhash64("component").alias("side")
    ).distinct()
    shingles = map_slices(
        texts.join(component_hashes, "bag"),
        explode_shingles,
        "bag binary, side long, shingle long, count long",
    )
    shingles = materialize_parquet(shingles, "shingles")
    shared_shingles = (
        shingles.groupBy("shingle")
        .agg(_has_multiple_values("side").alias("crosses"))
        .filter("crosses")
    )
    shared_weights = (
        splittable_join(shingles, shared_shingles, ["shingle"], "left_semi")
        .groupBy("bag")
        .agg(F.sum("count").alias("shared"))
    )
    can_reach_threshold = col("shared") >= (
        config.threshold - _ROUNDING_TOLERANCE
    ) * col("weight")
    return materialize(
        members.join(shared_weights, "bag").filter(can_reach_threshold).drop("shared")
    )


def _find_similarity_edges(
    members: DataFrame, texts: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return edges ``a, b`` that connect two components wherever a probe in one matches a member of the other.

    ``members`` has ``circle, bag, weight, component, probe``, where ``circle`` is the comparison group key. A group's
    probes and non-probes are salted into separate blocks, and a task holds one pair of blocks at a time.
    """
    block_fraction = greatest(
        col("weight") / config.block_shingles, lit(1 / config.block_documents)
    )
    is_probe = col("probe")

    def count_blocks(condition: Column) -> Column:
        return ceil(F.sum(when(condition, least(block_fraction, lit(1))).otherwise(0)))

    group_sizes = members.groupBy("circle").agg(
        count_blocks(is_probe).alias("probe_blocks"),
        count_blocks(~is_probe).alias("other_blocks"),
        count_if(is_probe).alias("probes"),
        _has_multiple_values("component").alias("mixed"),
    )
    salt = xxhash64("bag")
    probe_blocks = col("probe_blocks")
    other_blocks = col("other_blocks")
    block = when(is_probe, pmod(salt, probe_blocks)).otherwise(
        probe_blocks + pmod(salt, other_blocks)
    )
    partner_blocks = sequence(
        lit(0), probe_blocks + when(is_probe, other_blocks).otherwise(0) - 1
    )
    block_pairs = (
        splittable_join(members, group_sizes.filter("mixed"), ["circle"])
        .join(texts, "bag")
        .select(
            "circle",
            "component",
            "text",
            "probes",
            block.alias("block"),
            explode(partner_blocks).alias("partner"),
        )
        .filter("block != partner OR probes > 1")
        .select(
            "*",
            least("block", "partner").alias("low"),
            greatest("block", "partner").alias("high"),
        )
    )

    def compare_blocks(block_pair: pa.Table) -> pa.Table:
        left, right = (
            block_pair["block"].to_numpy() == block_pair[side].to_numpy()
            for side in ("low", "high")
        )
        bags = build_shingle_bags(
            block_pair["text"].combine_chunks(), config.shingle_words
        )
        intersections = compute_intersection_sizes(bags, left, right)
        totals = bags.totals()
        is_match = intersections >= (config.threshold - _ROUNDING_TOLERANCE) * (
            totals[left, None] + totals[right] - intersections
        )
        encoded = block_pair["component"].combine_chunks().dictionary_encode()
        codes = encoded.indices.to_numpy()
        roots = np.arange(len(encoded.dictionary))
        for row in np.flatnonzero(is_match.any(1)):
            merge_mask = np.zeros(len(roots), bool)
            merge_mask[roots[codes[right][is_match[row]]]] = True
            roots[merge_mask[roots]] = roots[codes[left][row]]
        non_roots = np.flatnonzero(roots != np.arange(len(roots)))
        return pa.table(
            {
                "a": encoded.dictionary.take(non_roots),
                "b": encoded.dictionary.take(roots[non_roots]),
            }
        )

    return block_pairs.groupBy("circle", "low", "high").applyInArrow(
        compare_blocks, "a binary, b binary"
    )


def _has_multiple_values(column: str) -> Column:
    """Return an aggregate expression that checks whether a group has more than one distinct value."""
    return F.min(column) != F.max(column)


def _relabel(df: DataFrame, column: str, components: DataFrame) -> DataFrame:
    """Replace each node in ``column`` with its component label, leaving unmatched nodes unchanged."""
    joined = splittable_join(
        df,
        components.select("node", "component").toDF(column, "label"),
        [column],
        "left",
    )
    return joined.withColumn(column, coalesce("label", column)).drop("label")
