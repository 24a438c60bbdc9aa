"""Connected components by randomised contraction. As in Borůvka's algorithm, every node merges with a neighbour."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, least, lit, struct, xxhash64

from viewtide.operators.joins import splittable_join
from viewtide.session import materialize_parquet


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``node, component`` for every node connected to another by the undirected ``edges`` (``a, b``).

    A component is identified by one of its nodes. Each iteration merges every node into a neighbour chosen by a
    reseeded hash, which collapses a star immediately and shrinks a chain by a constant factor. The iteration count
    is therefore logarithmic in component size, and the total cost is a small multiple of the first iteration's.
    """
    mappings = []
    edges = _simplify_edges(edges)
    while not edges.isEmpty():
        representatives = materialize_parquet(
            _find_representatives(edges, seed=len(mappings)), "leaders"
        )
        mappings.append(representatives)
        edges = _simplify_edges(
            _relabel_nodes(
                _relabel_nodes(edges, "a", representatives), "b", representatives
            )
        )

    labels = mappings.pop() if mappings else edges.toDF("node", "leader")
    for mapping in reversed(mappings):
        labels = _relabel_nodes(mapping, "leader", labels)
    return labels.select("node", col("leader").alias("component"))


def _simplify_edges(edges: DataFrame) -> DataFrame:
    """Remove self-loops and duplicate edges."""
    return materialize_parquet(
        edges.filter("a != b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct(),
        "edges",
    )


def _find_representatives(edges: DataFrame, seed: int) -> DataFrame:
    """Map each node to a nearby representative to merge into.

    Following pointers to the lowest-hash neighbour quickly ends in a 2-cycle. Taking the smaller of the nodes
    reached after two and three hops gives the same representative to all nodes that have reached that cycle.
    """
    pointers = (
        edges.selectExpr(
            "inline(array(struct(a AS node, b AS leader), struct(b AS node, a AS leader)))"
        )
        .groupBy("node")
        .agg(
            F.min(struct(xxhash64(lit(seed), "leader"), "leader"))["leader"].alias(
                "leader"
            )
        )
    )
    second_hop = _relabel_nodes(pointers, "leader", pointers).withColumn(
        "third", col("leader")
    )
    return _relabel_nodes(second_hop, "third", pointers).select(
        "node", least("leader", "third").alias("leader")
    )


def _relabel_nodes(df: DataFrame, column: str, representatives: DataFrame) -> DataFrame:
    """Replace each node in ``column`` with its representative, leaving unmapped nodes unchanged."""
    joined = splittable_join(
        df,
        representatives.select("node", "leader").toDF(column, "_next"),
        [column],
        "left",
    )
    return joined.withColumn(column, coalesce("_next", column)).drop("_next")
