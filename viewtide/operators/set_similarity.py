"""An exact Jaccard similarity self-join that prunes candidate pairs without false negatives.

Two filters select the candidate pairs, whose overlap is then counted. Sets are stored as one row
per item throughout and are never collected into arrays.

* With the items of every set ordered from rare to common, two similar sets must share several items
  in their prefixes (the extended prefix filter of Wang, Li and Feng, SIGMOD 2012). The join key is a
  *signature* of two such items, so neither a common item nor a single rare one produces a candidate.
* Each item flips one bit of its set's *bitmap*, so the Hamming distance of two bitmaps is a lower bound
  on the size of the sets' symmetric difference (Sandes, Teodoro and Melo, Information Systems 2020).
"""

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    ceil,
    col,
    concat_ws,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    log2,
    pmod,
    sequence,
    shiftleft,
    struct,
    when,
    xxhash64,
)

from viewtide.operators.joins import blocked_join, splittable_join
from viewtide.operators.ranking import DIGIT_BITS, competition_rank
from viewtide.session import materialize

_FREQUENCY_BITS = 8
_BITMAP_WORDS = 4


def similar_sets(
    members: DataFrame, threshold: Fraction, min_size: int = 1
) -> DataFrame:
    """Return all pairs of owners whose sets have a Jaccard similarity of at least ``threshold``.

    ``members`` must hold distinct, non-null ``owner, item`` rows. Owners with fewer than ``min_size``
    items are excluded. The result is ``owner_a, owner_b, shared, jaccard`` with ``owner_a < owner_b``.
    """
    if not 0 < threshold <= 1:
        raise ValueError(f"threshold must be above 0 and at most 1, got {threshold}")
    members = materialize(members)
    owners = materialize(_summarise_sets(members).filter(col("size") >= min_size))
    ranked_items = materialize(
        _order_by_rarity(
            splittable_join(members, owners, ["owner"]).drop("owner").distinct()
        )
    )
    candidates = _find_candidate_pairs(
        materialize(_build_signatures(ranked_items, threshold)), threshold
    )

    union_size = col("size_a") + col("size_b") - col("shared")
    matches = (
        _count_shared_items(candidates, ranked_items)
        .filter(_meets_threshold(col("shared"), threshold, union_size))
        .select(
            "set_a", "set_b", "shared", (col("shared") / union_size).alias("jaccard")
        )
    )
    return _expand_to_owner_pairs(matches, owners)


def _meets_threshold(count: Column, ratio: Fraction, total: Column) -> Column:
    """Check ``count >= ratio * total`` using integer arithmetic."""
    return count * ratio.denominator >= total * ratio.numerator


def _suffix_columns(
    df: DataFrame, suffix: str, join_key: str | None = None
) -> DataFrame:
    """Append ``suffix`` to every column name except ``join_key``, for use as one side of a self-join."""
    return df.withColumnsRenamed(
        {column: f"{column}_{suffix}" for column in df.columns if column != join_key}
    )


def _summarise_sets(members: DataFrame) -> DataFrame:
    """Compute each owner's ``size``, ``bitmap`` and a 128-bit ``set`` id used to deduplicate identical sets."""
    set_id = concat_ws(
        ":", *(F.hex(bit_xor(xxhash64(lit(seed), "item"))) for seed in (1, 2))
    )
    bit = f"pmod(hash(item), {64 * _BITMAP_WORDS})"
    words = (
        expr(f"bit_xor(if({bit} div 64 = {word}, shiftleft(1L, {bit}), 0))")
        for word in range(_BITMAP_WORDS)
    )
    bitmap = array(*words).alias("bitmap")
    return members.groupBy("owner").agg(
        set_id.alias("set"), F.count("*").alias("size"), bitmap
    )


def _order_by_rarity(items: DataFrame) -> DataFrame:
    """Rank each set's items from rare to common and keep those that occur in more than one set.

    ``left`` is an upper bound on the number of items remaining in the set, including the current one.
    """
    frequencies = items.groupBy("item").agg(F.count("*").alias("sets"))
    # Any ordering is correct as long as all sets use the same one. A coarse ordering, by frequency bucket
    # and then by hash, fits in a single radix digit of the ranking. Tied items all get the minimum rank.
    frequency_bucket = least(floor(4 * log2("sets")), lit(2**_FREQUENCY_BITS - 1))
    tie_break = pmod(xxhash64("item"), 2 ** (DIGIT_BITS - _FREQUENCY_BITS))
    rarity = -(shiftleft(frequency_bucket, DIGIT_BITS - _FREQUENCY_BITS) + tie_break)
    with_rarity = splittable_join(items, frequencies, ["item"]).withColumn(
        "rarity", rarity
    )
    return (
        competition_rank(with_rarity, ["set"], "rarity", "place", bits=DIGIT_BITS)
        .filter("sets > 1")
        .selectExpr("set", "size", "bitmap", "item", "size - place + 1 AS left")
    )


def _build_signatures(ranked_items: DataFrame, threshold: Fraction) -> DataFrame:
    """Generate each set's signatures. Every similar pair shares one that is flagged ``as_smaller`` in the smaller set.

    Items are hashed into ``classes`` buckets, fewer than the pair's minimum overlap. By the pigeonhole
    principle, two of the first ``classes + 1`` shared items fall in the same bucket, so items are only
    paired within a bucket. Larger sets use more buckets, which keeps the signatures per item constant.
    The smaller set determines the bucket count, so each set generates signatures for every possible size
    of a smaller match. When one shared item may be enough, ``classes`` is 0 and each item is its own signature.
    """
    overlap_ratio = 2 * threshold / (1 + threshold)
    size = col("size")
    num_buckets = col("classes")

    def get_level(ratio: Fraction) -> Column:
        min_overlap = ceil(size * ratio.numerator / ratio.denominator)
        return when(
            min_overlap > 1, greatest(log2(min_overlap).cast("int") - 1, lit(1))
        ).otherwise(0)

    prefix_items = (
        ranked_items.withColumn(
            "level",
            explode(
                sequence(get_level(threshold * overlap_ratio), get_level(overlap_ratio))
            ),
        )
        .withColumn("classes", expr("shiftleft(1L, level) div 2"))
        .filter(_meets_threshold(col("left") + num_buckets, threshold, size))
        .withColumn("class", pmod(F.hash("item"), greatest(num_buckets, lit(1))))
    )
    other_items = prefix_items.selectExpr(
        "set", "level", "class", "item AS other", "left AS other_left"
    )
    in_short_prefix = _meets_threshold(
        least("left", "other_left") + num_buckets, overlap_ratio, size
    )
    return (
        prefix_items.join(other_items, ["set", "level", "class"])
        .filter("if(classes = 0, item = other, item < other)")
        .select(
            xxhash64("level", "item", "other").alias("signature"),
            "set",
            "size",
            "bitmap",
            (in_short_prefix & (col("level") == get_level(overlap_ratio))).alias(
                "as_smaller"
            ),
        )
    )


def _find_candidate_pairs(signatures: DataFrame, threshold: Fraction) -> DataFrame:
    """Return pairs of sets that share a signature and pass the bitmap filter, with the smaller set as ``a``."""
    smaller = _suffix_columns(signatures.filter("as_smaller"), "a", "signature")
    larger = _suffix_columns(signatures, "b", "signature")
    hamming_distance = expr(
        " + ".join(
            f"bit_count(bitmap_a[{word}] ^ bitmap_b[{word}])"
            for word in range(_BITMAP_WORDS)
        )
    )
    total_size = col("size_a") + col("size_b")
    return (
        blocked_join(smaller, larger, ["signature"])
        .filter(
            _meets_threshold(
                total_size - hamming_distance, threshold, total_size + hamming_distance
            )
        )
        .filter(struct("size_a", "set_a") < struct("size_b", "set_b"))
        .select("set_a", "size_a", "set_b", "size_b")
        .distinct()
    )


def _count_shared_items(candidates: DataFrame, ranked_items: DataFrame) -> DataFrame:
    """Add each candidate pair's exact intersection size as ``shared``, by looking up the smaller set's items."""
    items = ranked_items.select("set", "item")
    smaller_set_items = splittable_join(
        candidates, _suffix_columns(items, "a", "item"), ["set_a"]
    )
    shared_items = splittable_join(
        smaller_set_items,
        _suffix_columns(items, "b", "item"),
        ["set_b", "item"],
        "left_semi",
    )
    return shared_items.groupBy(*candidates.columns).agg(F.count("*").alias("shared"))


def _expand_to_owner_pairs(matches: DataFrame, owners: DataFrame) -> DataFrame:
    """Expand set pairs into owner pairs, and add the pairs of owners whose sets are identical."""
    duplicate_sets = owners.groupBy("set", "size").count().filter("count > 1")
    exact_matches = duplicate_sets.selectExpr(
        "set AS set_a", "set AS set_b", "size AS shared", "double(1) AS jaccard"
    )
    owners = owners.select("owner", "set")
    with_owner_a = splittable_join(
        _suffix_columns(owners, "a"), matches.unionByName(exact_matches), ["set_a"]
    )
    return (
        blocked_join(_suffix_columns(owners, "b"), with_owner_a, ["set_b"])
        .filter("set_a != set_b OR owner_a < owner_b")
        .selectExpr(
            "least(owner_a, owner_b) AS owner_a",
            "greatest(owner_a, owner_b) AS owner_b",
            "shared",
            "jaccard",
        )
    )
