"""PageRank on a co-membership graph, where nodes that share a group are linked, without materializing its edges.

Nodes with the same groups have the same score, so each such *equivalence class* (``twins``) is ranked once.
A group of n nodes implies n squared edges. Values are aggregated through partial sums called *pools* instead:
a node contributes to some pools with weight ``pays`` and reads from some with weight ``draws``, such that
the weighted total it reads is exactly the sum over its neighbours.

* A node's largest groups are its *pooled groups* (``seats``), and there is a pool for every non-empty subset
  of them. Inclusion-exclusion over those subsets counts each node with a common pooled group exactly once.
  The cost per node is independent of group size.
* Each additional pooled group doubles that cost. So for a node in very many groups the smaller ones are not
  pooled, and neighbours reachable only through them get explicit edges. No neighbour is dropped.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_overlap,
    bit_xor,
    broadcast,
    col,
    collect_list,
    count,
    desc,
    explode,
    expr,
    lit,
    md5,
    sort_array,
    struct,
    to_json,
    try_divide,
    unhex,
    xxhash64,
    zeroifnull,
)

from viewtide.operators.joins import blocked_join, splittable_join
from viewtide.operators.ranking import top_per_group
from viewtide.operators.unions import union_all
from viewtide.session import materialize

MAX_POOLED_GROUPS = 16
# A group is pooled only if that adds at most this many pools per member of the group.
POOLS_PER_MEMBER = 32
ITERATIONS_PER_CHECKPOINT = 4
# Each pool total is a 24-byte row. Broadcast up to this many, and use a shuffle join above that.
MAX_BROADCAST_POOLS = 500_000


def shared_group_pagerank(
    memberships: DataFrame,
    iterations: int,
    damping: float,
    max_seats: int = MAX_POOLED_GROUPS,
    broadcast_pools: int = MAX_BROADCAST_POOLS,
) -> DataFrame:
    """Compute PageRank from distinct, non-null ``node, group`` rows and return ``node, neighbours, score``.

    Scores start out uniform and always sum to 1; isolated nodes redistribute theirs across all nodes.
    ``max_seats`` (the limit on pooled groups per node) and ``broadcast_pools`` (the broadcast threshold)
    only affect the execution strategy. The result is always exact.
    """
    node_classes, weights = compute_pool_weights(memberships, max_seats)
    send_weights = weights.filter("pays != 0").drop("draws")
    receive_weights = weights.drop("pays")
    use_broadcast = send_weights.select("pool").distinct().count() <= broadcast_pools

    def sum_over_neighbours(contributions: DataFrame) -> DataFrame:
        pool_totals = contributions.groupBy("pool").agg(
            F.sum(col("pays") * col("value")).alias("value")
        )
        if use_broadcast:
            # Broadcasting keeps everything else partitioned by node, so only pool totals are shuffled.
            received = receive_weights.repartition("twins").join(
                broadcast(pool_totals), "pool"
            )
        else:
            received = splittable_join(receive_weights, pool_totals, ["pool"])
        return received.groupBy("twins").agg(
            F.sum(col("draws") * col("value")).alias("value")
        )

    degrees = materialize(
        sum_over_neighbours(send_weights.withColumn("value", lit(1))).toDF(
            "twins", "neighbours"
        )
    )
    # Nodes in the same class are neighbours, so each class with degree 0 is exactly one node.
    num_nodes = node_classes.count() or 1
    num_isolated = degrees.filter("neighbours = 0").count()
    senders = materialize(send_weights.join(degrees, "twins"))
    score_per_neighbour = zeroifnull(try_divide("score", "neighbours"))

    # Isolated nodes all have exactly the base score, so their total needs no query.
    base_score = 1 / num_nodes
    scores = degrees.select("twins", lit(base_score).alias("score"))
    for iteration in range(1, iterations + 1):
        base_score = (1 - damping + damping * num_isolated * base_score) / num_nodes
        contributions = senders.join(scores.hint("merge"), "twins").withColumn(
            "value", score_per_neighbour
        )
        scores = sum_over_neighbours(contributions).select(
            "twins", (base_score + damping * col("value")).alias("score")
        )
        if iteration % ITERATIONS_PER_CHECKPOINT == 0:
            scores = materialize(scores)
    return splittable_join(node_classes, degrees.join(scores, "twins"), ["twins"]).drop(
        "twins"
    )


def compute_pool_weights(
    memberships: DataFrame, max_seats: int = MAX_POOLED_GROUPS
) -> tuple[DataFrame, DataFrame]:
    """Return the node-to-class mapping (``node, twins``) and the pool weights (``twins, pool, pays, draws``).

    ``pays`` multiplies the value of a single node in the class, and ``draws`` multiplies the pool total.
    """
    memberships = materialize(memberships)
    digest = struct(
        *(
            bit_xor(xxhash64(lit(seed), "group")).alias(f"half_{seed}")
            for seed in (1, 2)
        )
    )
    node_classes = materialize(memberships.groupBy("node").agg(digest.alias("twins")))
    representatives = node_classes.groupBy("twins").agg(
        F.min("node").alias("node"), count("*").alias("nodes")
    )
    class_groups = materialize(
        splittable_join(memberships, representatives, ["node"]).drop("node")
    )

    with_group_size = splittable_join(
        class_groups, class_groups.groupBy("group").count(), ["group"]
    )
    pooled_groups = materialize(
        top_per_group(
            with_group_size, ["twins"], [desc("count"), "group"], max_seats, "place"
        )
        .filter(F.pow(2, col("place") - 1) <= POOLS_PER_MEMBER * col("count"))
        .groupBy("twins", "nodes")
        .agg(sort_array(collect_list("group")).alias("seats"))
    )
    subset = expr("filter(seats, (seat, place) -> getbit(mask, place) = 1)")
    subsets = pooled_groups.withColumn(
        "mask", explode(expr("sequence(1, shiftleft(1, size(seats)) - 1)"))
    )
    weight_dfs = [
        subsets.select(
            "twins", _pool_id(subset), "nodes", expr("bit_count(mask) % 2 * 2 - 1")
        ),
        pooled_groups.select("twins", _pool_id(col("twins")), lit(1), lit(-1)),
        _find_unpooled_edges(class_groups, pooled_groups).select(
            "twins", _pool_id(col("other")), lit(0), "others"
        ),
    ]
    return node_classes, materialize(
        union_all(df.toDF("twins", "pool", "pays", "draws") for df in weight_dfs)
    )


def _pool_id(pool_key: Column) -> Column:
    """Return a 128-bit pool id for an array of groups or for a single equivalence class."""
    return unhex(md5(to_json(pool_key)))


def _find_unpooled_edges(
    class_groups: DataFrame, pooled_groups: DataFrame
) -> DataFrame:
    """Return edges, in both directions, between neighbouring classes that have no pooled group in common.

    The columns are ``twins`` (source class), ``other`` (target class) and ``others`` (the target's node count).
    """
    members = splittable_join(class_groups, pooled_groups.drop("nodes"), ["twins"])
    unpooled = members.filter("NOT array_contains(seats, group)").selectExpr(
        "group", "twins AS other", "nodes AS others", "seats AS other_seats"
    )
    edges = blocked_join(members, unpooled, ["group"]).filter(
        ~arrays_overlap("seats", "other_seats")
    )
    both_directions = "array(struct(twins, other, others), struct(other AS twins, twins AS other, nodes AS others))"
    return edges.selectExpr(f"inline({both_directions})").distinct()
