"""Equi-joins for inputs with skewed join keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    ceil,
    col,
    count,
    explode,
    getbit,
    lit,
    pmod,
    sequence,
    shiftright,
    xxhash64,
    zeroifnull,
)

# Approximate maximum size of a broadcast bitmap, in 64-bit words.
BITMAP_WORDS = 1 << 19


def splittable_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join the per-key ``lookup_df`` to ``df`` so that adaptive query execution (AQE) can split a hot key.

    Spark only splits a skewed partition when both sides come directly from a shuffle and nothing
    downstream depends on the join's partitioning. A plain join to an aggregate on the same keys meets
    neither condition. Null-safe keys are hashed differently from plain ones, which satisfies both. Spark
    still broadcasts ``lookup_df`` when its runtime size allows. Null keys match each other.
    """
    key_aliases = {key: f"_fact_{key}" for key in keys}
    condition = [col(key).eqNullSafe(col(alias)) for key, alias in key_aliases.items()]
    return df.join(lookup_df.withColumnsRenamed(key_aliases), condition, how).drop(
        *key_aliases.values()
    )


def flag_candidates(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    flag_col: str,
    lookup_count: int | None = None,
) -> DataFrame:
    """Add ``flag_col``, true for every row whose ``keys`` are in ``lookup_df`` (null-safe), with some false positives.

    ``df`` is not shuffled; it probes a bounded-size broadcast bitmap by key hash, so an exact comparison only has to
    shuffle the flagged rows. If the key types differ, their hashes are not comparable and all rows are flagged.

    If ``lookup_count`` is given and so small that nearly every key gets its own bitmap word anyway, hashes are not
    reduced modulo the bitmap size. The broadcast stays about the same size, and false positives become very rare.
    """
    if df.select(*keys).dtypes != lookup_df.select(*keys).dtypes:
        return df.withColumn(flag_col, lit(True))
    key_hash = xxhash64(*keys)
    word = shiftright(key_hash, 6)
    bit = pmod(key_hash, 64).cast("int")
    if lookup_count is None or lookup_count > BITMAP_WORDS // 8:
        word = pmod(word, BITMAP_WORDS)
    return (
        df.join(
            broadcast(_build_bitmap(lookup_df, word, bit)), word == col("_word"), "left"
        )
        .withColumn(flag_col, getbit(zeroifnull("_bits"), bit) == 1)
        .drop("_word", "_bits")
    )


def filter_by_row_ids(df: DataFrame, ids_df: DataFrame, number: str) -> DataFrame:
    """Return exactly the rows of ``df`` whose row id, in column ``number``, appears in ``ids_df``.

    ``df`` should be materialized, with ids in long contiguous ranges, so that the bitmap takes one bit per row.
    If the bitmap is small enough to broadcast, ``df`` is not shuffled; otherwise it is shuffled once.
    """
    word = shiftright(number, 6)
    bit = pmod(number, 64).cast("int")
    bitmap = _build_bitmap(ids_df, word, bit).hint(
        "broadcast" if df.count() <= 64 * BITMAP_WORDS else "shuffle_hash"
    )
    return (
        df.join(bitmap, word == col("_word"))
        .filter(getbit("_bits", bit) == 1)
        .drop("_word", "_bits")
    )


def _build_bitmap(df: DataFrame, word: Column, bit: Column) -> DataFrame:
    """Build a sparse bitmap from ``df``, with one ``_word, _bits`` row per non-zero word."""
    bits = bit_or(call_function("shiftleft", lit(1).cast("long"), bit))
    return df.groupBy(word.alias("_word")).agg(bits.alias("_bits"))


def blocked_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], block_rows: int = 1_000
) -> DataFrame:
    """Run a salted many-to-many inner join that spreads a hot key's output across tasks.

    Skew detection uses input sizes, so it misses keys with small inputs but high fan-out. Here each
    key's left rows are salted into blocks of about ``block_rows``, and its right rows are replicated to
    every block. A task therefore emits at most about ``block_rows`` rows per input row, even after Spark
    coalesces small partitions. Keys that fit in one block are not replicated. Null keys never match.
    """
    # Filter nulls up front so all uses of ``left`` share the same filter and Spark can compute it once.
    left = left.filter(" AND ".join(f"{key} IS NOT NULL" for key in keys))
    n_blocks = left.groupBy(*keys).agg(ceil(count("*") / block_rows).alias("_blocks"))
    salted = splittable_join(left, n_blocks, keys).withColumn(
        "_block", pmod(xxhash64(*left.columns), "_blocks")
    )
    replicated = splittable_join(right, n_blocks, keys).withColumn(
        "_block", explode(sequence(lit(0), col("_blocks") - 1))
    )
    # Force a sort-merge join: a broadcast join would leave a key's blocks together in the task that produced them.
    return (
        salted.drop("_blocks")
        .join(replicated.drop("_blocks").hint("merge"), [*keys, "_block"])
        .drop("_block")
    )


def hybrid_blocked_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], block_rows: int
) -> DataFrame:
    """Join like ``blocked_join``, but salt only the keys with more than ``block_rows`` right rows.

    The remaining keys have bounded fan-out, so skew detection is enough for them. ``right`` is scanned
    once to find the hot keys, and should be materialized.
    """
    right = right.dropna(subset=list(keys))
    hot_keys = (
        right.groupBy(*keys).count().filter(col("count") > block_rows).select(*keys)
    )
    if hot_keys.isEmpty():
        return splittable_join(left, right, keys)
    salted = blocked_join(
        *(splittable_join(df, hot_keys, keys, "left_semi") for df in (left, right)),
        keys,
        block_rows,
    )
    return splittable_join(
        left, splittable_join(right, hot_keys, keys, "left_anti"), keys
    ).unionByName(salted)
