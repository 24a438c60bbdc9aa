"""Channel co-occurrence graph: two channels are connected if both appear in results for the same phrase."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_distinct, explode

from viewtide.operators.components import connected_components
from viewtide.operators.joins import splittable_join
from viewtide.operators.pagerank import shared_group_pagerank
from viewtide.operators.unions import union_all
from viewtide.search.hits import search_results
from viewtide.session import materialize
from viewtide.sources.captures import filter_captures
from viewtide.sources.tables import read_table

ITERATIONS = 20
DAMPING = 0.85


def channel_phrase_pairs(landing: DataFrame) -> DataFrame:
    """Return the distinct ``channel_id, phrase`` pairs across all valid search captures."""
    return (
        search_results(landing)
        .select(explode("channel_ids").alias("channel_id"), "phrase")
        .dropna()
        .distinct()
    )


def niches(landing: DataFrame) -> DataFrame:
    """Assign each channel to a niche: its connected component by shared phrases, labeled by the smallest channel ID.

    Components are computed over phrases. Each channel links all its phrases to its lexicographically
    smallest one, so the edge count never exceeds the number of channel-phrase pairs.
    """
    pairs_df = materialize(channel_phrase_pairs(landing))
    min_phrase_df = pairs_df.groupBy("channel_id").agg(F.min("phrase").alias("home"))
    edges_df = splittable_join(pairs_df, min_phrase_df, ["channel_id"]).select(
        col("phrase").alias("a"), col("home").alias("b")
    )
    components_df = materialize(
        connected_components(edges_df).withColumnRenamed("node", "phrase")
    )
    component = coalesce("component", "phrase")
    labeled_df = splittable_join(
        pairs_df, components_df, ["phrase"], "left"
    ).withColumn("component", component)
    niche_stats_df = labeled_df.groupBy("component").agg(
        F.min("channel_id").alias("niche_id"),
        count_distinct("channel_id").alias("niche_channels"),
        count_distinct("phrase").alias("niche_phrases"),
    )
    return splittable_join(
        labeled_df.select("channel_id", "component").distinct(),
        niche_stats_df,
        ["component"],
    ).drop("component")


def centrality(
    landing: DataFrame, iterations: int = ITERATIONS, damping: float = DAMPING
) -> DataFrame:
    """Compute each channel's degree (number of distinct neighbours) and PageRank score."""
    memberships_df = channel_phrase_pairs(landing).toDF("node", "group")
    return shared_group_pagerank(memberships_df, iterations, damping).withColumnRenamed(
        "node", "channel_id"
    )


def cost_and_reach(landing: DataFrame) -> DataFrame:
    """Count each phrase's captures of all kinds, body bytes, channels found, and channels exclusive to it."""
    pairs_df = materialize(channel_phrase_pairs(landing))
    phrase_counts_df = pairs_df.groupBy("channel_id").agg(
        count("*").alias("phrases"), F.min("phrase").alias("phrase")
    )
    metrics_df = union_all(
        [
            filter_captures(landing).selectExpr(
                "phrase", "1 AS captures", "octet_length(body) AS body_bytes"
            ),
            pairs_df.selectExpr("phrase", "1 AS channels"),
            phrase_counts_df.filter("phrases = 1").selectExpr(
                "phrase", "1 AS exclusive_channels"
            ),
        ]
    )
    return (
        metrics_df.fillna(0)
        .groupBy("phrase")
        .agg(*(F.sum(name).alias(name) for name in metrics_df.columns[1:]))
    )


def phrase_yield(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each search phrase's capture cost and the number of channels that only it finds."""
    return cost_and_reach(read_table(spark, data_dir, "landing_files"))


def channel_niches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group channels into niches by shared search phrases."""
    return niches(read_table(spark, data_dir, "landing_files"))


def channel_centrality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each channel's centrality in the search co-occurrence graph."""
    return centrality(read_table(spark, data_dir, "landing_files"))
