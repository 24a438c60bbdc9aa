"""Exact top-k search by quantised inner product, using a bit-sliced index for each vector shard."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    floor,
    forall,
    isnotnull,
    lit,
    pmod,
    sequence,
    transform,
    xxhash64,
)

from viewtide.llm.batches import ragged_arange
from viewtide.llm.bit_slices import find_top_k_rows, pack_bitmaps
from viewtide.llm.tables import read_corpus
from viewtide.operators.ranking import top_per_group
from viewtide.session import ship_library

# Above this limit, each task processes several (shard, query block) pairs sequentially.
MAX_TASKS = 200_000


def find_top_k_matches(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 20,
    scale: int = 64,
    shard_rows: int = 8_192,
    block_queries: int = 2_048,
) -> DataFrame:
    """Return ``query_id, rank, vec_id, score`` for each query's top ``k`` vectors, excluding its own id.

    Both inputs need ``vec_id, embedding``; other columns are ignored. Each component ``x`` is quantised to
    ``floor(scale * x)``, and the score is the inner product, with shorter vectors zero-padded. Ties go to the
    smaller id. Rows with a null id, a null vector, or a null or non-finite component are dropped. Duplicate rows
    count once, and different queries with the same id share one ranking. Empty input gives an empty result.

    Each pair of a shard (about ``shard_rows`` vectors) and a block (about ``block_queries`` queries) is searched in
    one task, which emits ``k`` rows per query. Sharding by id spreads duplicate vectors evenly. Nothing is broadcast.
    """
    ship_library(vectors.sparkSession)
    n_shards = -(-vectors.count() // shard_rows) or 1
    n_blocks = -(-queries.count() // block_queries) or 1

    def replicate(
        df: DataFrame,
        is_query: bool,
        hash_col: str,
        buckets: int,
        copy_col: str,
        copies: int,
    ) -> DataFrame:
        return _quantise_embeddings(df, scale).select(
            "*",
            lit(is_query).alias("is_query"),
            pmod(xxhash64("vec_id"), buckets).cast("int").alias(hash_col),
            explode(sequence(lit(0), lit(copies - 1))).alias(copy_col),
        )

    def search_shard(group: pa.Table) -> pa.Table:
        vec_ids, vec_matrix = _to_matrix(group.filter(pc.invert(group["is_query"])))
        query_ids, query_matrix = _to_matrix(group.filter(group["is_query"]))
        query_idx = vec_idx = scores = np.empty(0, np.int64)
        if len(vec_ids) and len(query_ids):
            query_idx, vec_idx, scores = find_top_k_rows(
                vec_matrix, query_matrix, pack_bitmaps(query_ids[:, None] != vec_ids), k
            )
        return pa.table(
            {
                "query_id": query_ids[query_idx],
                "vec_id": vec_ids[vec_idx],
                "score": scores,
            }
        )

    candidates = (
        replicate(vectors, False, "shard", n_shards, "block", n_blocks)
        .unionByName(replicate(queries, True, "block", n_blocks, "shard", n_shards))
        .repartition(min(2 * n_shards * n_blocks, MAX_TASKS), "shard", "block")
        .groupBy("shard", "block")
        .applyInArrow(search_shard, "query_id long, vec_id long, score long")
    )
    ranked = top_per_group(
        candidates, ["query_id"], [desc("score"), "vec_id"], k, "rank"
    )
    return ranked.select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 matches among all embeddings for each embedding whose id is divisible by 20."""
    embeddings = read_corpus(spark, data_dir, "embeddings")
    return find_top_k_matches(embeddings, embeddings.filter("vec_id % 20 = 0"))


def _quantise_embeddings(df: DataFrame, scale: int) -> DataFrame:
    df = df.select(col("vec_id").cast("long"), col("embedding").cast("array<double>"))
    is_valid = isnotnull("vec_id") & forall(
        "embedding", lambda x: F.abs(x) < float("inf")
    )
    return df.filter(is_valid).select(
        "vec_id", transform("embedding", lambda x: floor(scale * x)).alias("levels")
    )


def _to_matrix(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Deduplicate rows and return their ids in ascending order, with a zero-padded matrix of their components."""
    levels = table["levels"].combine_chunks()
    lengths = levels.value_lengths().to_numpy()
    matrix = np.zeros((len(table), 1 + lengths.max(initial=0)), np.int64)
    matrix[:, 0] = table["vec_id"].to_numpy()
    matrix[np.repeat(np.arange(len(table)), lengths), 1 + ragged_arange(lengths)] = (
        levels.flatten().to_numpy()
    )
    matrix = np.unique(matrix, axis=0)
    return matrix[:, 0], matrix[:, 1:]
