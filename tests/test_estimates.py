"""Test sketches against exact counts, and evaluate models on held-out rows."""

import numpy
import pytest
from pyspark.sql import functions as F

from tests.compare import assert_rows_equal, collect_sorted_rows, run_sql
from tests.samples import channel_row, day, make_df, utc, video_row
from viewtide.catalog import QUERIES
from viewtide.models import categories, expected_views, forecast, segments
from viewtide.statements import names, load_statement
from viewtide.videos import sketches

pytestmark = pytest.mark.usefixtures("spark")

VIDEOS_SQL = f"""
    SELECT *, published_utc::DATE <= (SELECT max(date_read) - 28 FROM video_history) AS settled
    FROM ({load_statement("distinct_videos")})
"""

EXACT_TRAILING_WEEKS_SQL = """
    SELECT days.category_id, days.date_read, count(*), count(DISTINCT video_id), count(DISTINCT channel_id)
    FROM (SELECT DISTINCT category_id, date_read FROM video_history) AS days
    JOIN video_history AS span
      ON span.category_id IS NOT DISTINCT FROM days.category_id
     AND span.date_read BETWEEN days.date_read - 6 AND days.date_read
    GROUP BY ALL
"""


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def many_videos(spark):
    """Build far more videos than a sketch can represent exactly. Video ``i`` has ``i`` squared views."""
    return spark.range(300_000).selectExpr(
        "string(id) AS video_id",
        "string(id % 100000) AS channel_id",
        "1L AS category_id",
        "id * id AS view_count",
        f"DATE '{day(1)}' AS date_read",
    )


@pytest.mark.parametrize("name", [name for name in QUERIES if name not in names()])
def test_empty_input_returns_no_rows(spark, empty_dir, name):
    assert collect_sorted_rows(QUERIES[name](spark, empty_dir)) == []


class TestSketches:
    def test_approx_distinct_counts_are_within_tolerance(self, spark, data_dir):
        exact = {
            row[:2]: row[2:]
            for row in collect_sorted_rows(run_sql(EXACT_TRAILING_WEEKS_SQL, data_dir))
        }
        estimated = {
            row[:2]: row[2:]
            for row in collect_sorted_rows(
                sketches.approx_distinct_videos(spark, data_dir)
            )
        }
        assert estimated.keys() == exact.keys()
        for key, (row_count, *distinct_counts) in exact.items():
            assert estimated[key] == (
                row_count,
                *(pytest.approx(count, rel=0.05, abs=2) for count in distinct_counts),
            )

    def test_approx_distinct_counts_are_within_tolerance_for_large_category(
        self, many_videos
    ):
        (counts,) = collect_sorted_rows(
            sketches.trailing_distinct(many_videos), "videos", "channels"
        )
        assert counts == pytest.approx((300_000, 100_000), rel=0.05)

    def test_quantiles_are_observed_values_within_rank_tolerance(self, spark, data_dir):
        views_sql = f"SELECT category_id, list(view_count) FROM ({VIDEOS_SQL}) WHERE view_count IS NOT NULL GROUP BY ALL"
        views = dict(collect_sorted_rows(run_sql(views_sql, data_dir)))
        quantiles = collect_sorted_rows(sketches.approx_view_quantiles(spark, data_dir))
        assert len(quantiles) == len(views) * len(sketches.PERCENTILES)
        for category, percentile, n_videos, value in quantiles:
            assert n_videos == len(views[category]) and value in views[category]
            assert (
                sum(count < value for count in views[category])
                <= (percentile / 100 + 0.005) * n_videos + 1
            )
            assert (
                sum(count <= value for count in views[category])
                >= (percentile / 100 - 0.005) * n_videos - 1
            )

    def test_quantiles_are_within_rank_tolerance_for_large_category(self, many_videos):
        for _, percentile, n_videos, value in collect_sorted_rows(
            sketches.view_quantiles(many_videos)
        ):
            assert value**0.5 / n_videos == pytest.approx(percentile / 100, abs=0.005)


class TestForecast:
    STEADY = [
        channel_row(
            "a",
            day_number,
            view_count=100 * day_number + (10_000 if day_number > 10 else 0),
        )
        for day_number in range(1, 21)
    ]

    def test_beats_last_value_baseline(self, spark, sample_dir):
        forecast_pdf = (
            forecast.forecast_channel_views(spark, sample_dir).toArrow().to_pandas()
        )
        assert numpy.isfinite(forecast_pdf.predicted_views).all()
        observed_pdf = forecast_pdf.dropna()
        errors = (
            observed_pdf[["predicted_views", "last_views"]]
            .sub(observed_pdf.actual_views, axis="index")
            .abs()
            .median()
        )
        assert (
            len(observed_pdf) >= 300
            and errors.predicted_views <= 0.75 * errors.last_views
        )

    @pytest.mark.parametrize("later_views", [0, 10**12])
    def test_trend_is_unaffected_by_spike_or_holdout_week(self, later_views):
        short_history = [
            channel_row("short", day_number, view_count=day_number)
            for day_number in range(8, 28)
        ]
        history_df = make_df(
            "channel_history",
            [
                *self.STEADY,
                *short_history,
                channel_row("a", 27, view_count=later_views),
            ],
        )
        assert_rows_equal(
            forecast.backtest(history_df),
            [
                (
                    "a",
                    day(day_number),
                    12_000,
                    later_views if day_number == 27 else None,
                    10_000.0 + 100 * day_number,
                )
                for day_number in range(21, 28)
            ],
        )


def test_channels_with_short_history_are_forecast_but_not_backtested():
    channel_days = {
        "one": [21],
        "five": range(17, 22),
        "thirteen": range(2, 22),
        "fourteen": range(1, 22),
    }
    history_df = make_df(
        "channel_history",
        [
            channel_row(name, day_number, view_count=10 * day_number)
            for name in channel_days
            for day_number in channel_days[name]
        ],
    )
    expected = [
        (name, day(day_number), 210, 210.0 if name == "one" else 10.0 * day_number)
        for name in channel_days
        for day_number in range(22, 29)
    ]
    assert_rows_equal(forecast.outlook(history_df), expected)
    assert (
        collect_sorted_rows(forecast.backtest(history_df), "channel_id")
        == [("fourteen",)] * 7
    )


class TestExpectedViews:
    def test_beats_training_mean_baseline(self, spark, sample_dir):
        ((train_mean,),) = collect_sorted_rows(
            run_sql(
                f"SELECT avg(ln(1 + view_count)) FROM ({VIDEOS_SQL}) WHERE settled",
                sample_dir,
            )
        )
        predictions_pdf = (
            expected_views.predict_video_views(spark, sample_dir).toArrow().to_pandas()
        )
        actual = numpy.log1p(predictions_pdf.actual_views)
        predicted = numpy.log1p(predictions_pdf.predicted_views)
        assert (
            len(predictions_pdf) >= 100
            and (predicted - actual).abs().mean()
            <= 0.85 * (train_mean - actual).abs().mean()
        )

    def test_every_new_video_gets_a_finite_prediction(self, spark, awkward_dir):
        new_videos_sql = f"SELECT channel_id, video_id, view_count FROM ({VIDEOS_SQL}) WHERE NOT settled AND view_count >= 0"
        predictions = expected_views.predict_video_views(spark, awkward_dir).toArrow()
        assert_rows_equal(
            predictions.drop_columns("predicted_views"),
            run_sql(new_videos_sql, awkward_dir).to_pylist(),
        )
        assert all(
            0 <= views < numpy.inf
            for views in predictions["predicted_views"].to_pylist()
        )

    def test_view_counts_of_scored_videos_do_not_leak_into_predictions(self):
        train_rows = [
            video_row(str(n), "a", 1, published_at=utc(2024, n, 1), view_count=10 * n)
            for n in range(1, 6)
        ]

        def get_predictions(views: int) -> list[tuple]:
            new_rows = [
                video_row(
                    "new", channel, 1, published_at=utc(2025, 1, 1), view_count=views
                )
                for channel in "ab"
            ]
            scored_df = expected_views.expected_views(
                make_df("video_history", train_rows + new_rows),
                make_df("channel_history", []),
            )
            return collect_sorted_rows(
                scored_df.withColumn("rounded", F.round("predicted_views", 6)),
                "channel_id",
                "rounded",
            )

        assert get_predictions(0) == get_predictions(10**9) != []


class TestCategories:
    def test_beats_majority_class_baseline(self, spark, sample_dir):
        labeled_pdf = (
            categories.classify_video_category(spark, sample_dir)
            .toArrow()
            .to_pandas()
            .dropna(subset="category_id")
        )
        accuracy = (labeled_pdf.category_id == labeled_pdf.predicted_category_id).mean()
        assert (
            len(labeled_pdf) >= 100
            and accuracy >= 0.65
            and accuracy > labeled_pdf.category_id.value_counts(normalize=True).max()
        )

    def test_predicts_from_text_and_ignores_declared_category(self):
        old_fields = {"published_at": utc(2020, 1, 1)}
        new_fields = {"published_at": utc(2025, 1, 1)}
        videos = [
            video_row("1", "a", 1, category_id=10, title="guitar solo", **old_fields),
            video_row("2", "a", 1, category_id=10, tags=["guitar"], **old_fields),
            video_row(
                "3", "a", 1, category_id=2**40, description="goal keeper", **old_fields
            ),
            video_row(
                "mislabelled", "a", 1, category_id=10, title="GOAL!", **new_fields
            ),
            video_row(
                "last word",
                "a",
                1,
                description="blah " * 5_000 + "keeper goal",
                **old_fields,
            ),
            video_row("no text", "a", 1, category_id=99),
        ]
        predictions_df = categories.predicted_categories(
            make_df("video_history", videos)
        )
        labels = dict(
            collect_sorted_rows(predictions_df, "video_id", "predicted_category_id")
        )
        assert labels == {"mislabelled": 2**40, "last word": 2**40, "no text": 10}

    def test_uses_text_from_earlier_snapshots(self):
        old_fields = {"published_at": utc(2020, 1, 1)}
        videos = [
            *(
                video_row(
                    video_id, "a", 1, category_id=10, title="guitar", **old_fields
                )
                for video_id in "12"
            ),
            video_row("3", "a", 1, category_id=17, title="goal", **old_fields),
            video_row("3", "a", 2, category_id=17, title="renamed", **old_fields),
            video_row("emptied", "a", 1, title="goal"),
            video_row("emptied", "a", 2),
        ]
        assert collect_sorted_rows(
            categories.predicted_categories(make_df("video_history", videos))
        ) == [("a", "emptied", None, 17)]

    def test_prediction_is_null_without_training_data(self):
        videos_df = make_df(
            "video_history", [video_row("v", "a", 1, category_id=1, title="words")]
        )
        assert collect_sorted_rows(categories.predicted_categories(videos_df)) == [
            ("a", "v", 1, None)
        ]


class TestSegments:
    def test_clusters_are_compact_and_ordered_by_views(self, spark, sample_dir):
        segments_pdf = (
            segments.channel_segments(spark, sample_dir).toArrow().to_pandas()
        )
        points = numpy.log1p(segments_pdf[list(segments.FEATURE_COLUMNS)])
        centroids = points.groupby(segments_pdf.segment_no).mean()
        assert (
            list(centroids.index) == [1, 2, 3, 4, 5]
            and centroids.view_count.is_monotonic_increasing
        )

        sq_distances = ((points.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(
            axis=2
        )
        assigned_sq_distances = sq_distances[
            numpy.arange(len(segments_pdf)), segments_pdf.segment_no - 1
        ]
        assert (assigned_sq_distances <= sq_distances.min(axis=1)).mean() >= 0.95
        assert (
            assigned_sq_distances.sum()
            <= 0.3 * ((points - points.mean()) ** 2).to_numpy().sum()
        )

    def test_handles_fewer_points_than_segments_and_drops_invalid_counts(self):
        sizes = {"small": 0, "twin": 0, "large": 10**9, "negative": -1, "hidden": None}
        rows = [
            channel_row(name, 1, **dict.fromkeys(segments.FEATURE_COLUMNS, size))
            for name, size in sizes.items()
        ]
        segments_df = segments.size_segments(make_df("channel_history", rows))
        assert dict(collect_sorted_rows(segments_df, "channel_id", "segment_no")) == {
            "small": 1,
            "twin": 1,
            "large": 2,
        }
