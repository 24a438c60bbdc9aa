"""Video category classification from the words in the title, description and tags.

The model is multinomial naive Bayes over each video's distinct words. It is stored as a table of
counts per word and category and applied with a join, so it trains in one pass and places no limit
on the vocabulary size or the number of categories.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    count_distinct,
    explode,
    inline,
    isnotnull,
    lit,
    log,
    log1p,
    lower,
    max_by,
    regexp_extract_all,
    size,
    struct,
)

from viewtide.models.split import is_settled
from viewtide.operators.joins import splittable_join
from viewtide.session import materialize_parquet
from viewtide.sources.tables import read_table
from viewtide.videos.identity import (
    VIDEO_KEY,
    first_published,
    max_over_readings,
    aggregate_per_video,
)

WORD = r"[\p{L}\p{M}\p{N}]+"
SMOOTHING = 0.1
SCORED_VIDEOS_PER_TASK = 20_000


def _build_video_texts(videos: DataFrame) -> DataFrame:
    """Return one row per video with its category, an ``is_training`` flag and the ``text`` of all its readings."""
    aggs = (first_published(), max_over_readings("category_id"))
    # Most readings repeat a video's text, so deduplicate before tokenising.
    versions = videos.groupBy(
        *VIDEO_KEY, concat_ws(" ", "title", "description", "tags").alias("text")
    ).agg(*aggs)
    video_texts = aggregate_per_video(
        versions, *aggs, concat_ws(" ", collect_list("text")).alias("text")
    )
    is_training = (is_settled(videos) & isnotnull("category_id")).alias("is_training")
    return materialize_parquet(
        video_texts.select(*VIDEO_KEY, "category_id", is_training, "text"), "described"
    )


def _words() -> Column:
    """Extract a video's distinct words. Deduplicating within the row avoids keeping state per (video, word) pair."""
    return array_distinct(regexp_extract_all(lower("text"), lit(WORD), 0))


def _predict_labels(
    scoring_df: DataFrame, train_df: DataFrame, class_counts: DataFrame
) -> DataFrame:
    """Predict each video's most likely ``label`` among the categories that share a word with it."""
    labelled_words = train_df.select(explode(_words()).alias("word"), "label")
    word_counts = materialize_parquet(
        labelled_words.groupBy("word", "label").count(), "word_counts"
    )
    vocabulary_size = word_counts.agg(count_distinct("word")).scalar()
    class_stats = (
        word_counts.groupBy("label")
        .agg(F.sum("count").alias("words"))
        .join(class_counts, "label")
        .withColumn("per_word", -log(col("words") / SMOOTHING + vocabulary_size))
    )
    # Every word starts at the category's log-likelihood for an unseen word, and seen words then add
    # their ``gain``. This keeps the table sparse: unseen (word, category) pairs need no row.
    gain = struct("label", log1p(col("count") / SMOOTHING).alias("gain"))
    word_gains = word_counts.groupBy("word").agg(collect_list(gain).alias("gains"))
    words = scoring_df.select(
        *VIDEO_KEY, size(_words()).alias("length"), _words().alias("words")
    )
    words = words.select(*VIDEO_KEY, "length", explode("words").alias("word"))
    # Repartition by video first, or the partial aggregate in each join task would cover nearly all videos.
    n_tasks = max(
        scoring_df.sparkSession.sparkContext.defaultParallelism,
        scoring_df.count() // SCORED_VIDEOS_PER_TASK,
    )
    video_gains = (
        splittable_join(words, word_gains.hint("merge"), ["word"])
        .repartition(n_tasks, *VIDEO_KEY)
        .select(*VIDEO_KEY, "length", inline("gains"))
        .groupBy(*VIDEO_KEY, "length", "label")
        .agg(F.sum("gain").alias("gain"))
    )
    score = log("videos") + col("length") * col("per_word") + col("gain")
    best_label = max_by("label", struct(score, "label")).alias("label")
    return aggregate_per_video(
        video_gains.join(broadcast(class_stats), "label"), best_label
    )


def predicted_categories(videos: DataFrame) -> DataFrame:
    """Train on settled, categorised videos and predict a category for all others.

    Videos with no known words fall back to the most frequent category, or to null if there is no training data.
    """
    video_texts = _build_video_texts(videos)
    train_df = video_texts.filter("is_training").withColumnRenamed(
        "category_id", "label"
    )
    scoring_df = video_texts.filter("NOT is_training")
    counts = train_df.groupBy("label").agg(count("*").alias("videos"))
    majority_class = counts.agg(F.max(struct("videos", "label"))["label"]).scalar()
    return scoring_df.join(
        _predict_labels(scoring_df, train_df, counts).hint("merge"),
        list(VIDEO_KEY),
        "left",
    ).select(
        "channel_id",
        "video_id",
        "category_id",
        coalesce("label", majority_class).alias("predicted_category_id"),
    )


def classify_video_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a category for every new, undated or uncategorised video."""
    return predicted_categories(read_table(spark, data_dir, "video_history"))
