"""Tests for persisted pipeline stages and resuming after an interruption."""

import pytest
from pyspark.sql import functions as F

from halfstar.functions.scale import RATING_COLUMNS
from halfstar.operators import split
from halfstar.operators.model import RatingModel
from halfstar.plans import workflow
from halfstar.plans.explore import read_count_bands
from halfstar.queries import (
    exploration,
    exploration_sql,
    ingestion,
    ingestion_sql,
    preparation,
    scoring,
    scoring_sql,
)
from halfstar.sources import archives, lines
from halfstar.sources.tables import table_path
from halfstar.storage.versions import (
    iter_committed_versions,
    require_latest_version,
    new_version,
)
from tests import brute_force, datasets
from tests.support import (
    assert_same_rows,
    collect_sorted_rows,
    run_sql,
    run_sql_to_pandas,
)

STAGES = ("prepare", "explore", "fit", "score", "evaluate")


def stop(*_, **__):
    raise InterruptedError


def test_prepare_preserves_rows_and_excludes_cold_start_from_holdout(spark, data_dir):
    prepared_df = preparation.prepare_dataset(spark, data_dir)
    lines_df = ingestion.archive_member_lines(spark, data_dir)
    valid_df = lines.parse_rating_lines(
        lines_df.where(archives.is_member("ratings.dat"))
    )
    assert_same_rows(
        prepared_df.select(*RATING_COLUMNS), valid_df.select(*RATING_COLUMNS)
    )
    split_pdf = split.stratified_split(valid_df).toPandas()
    initial_train = split_pdf[~split_pdf.is_test]
    holdout_mask = (
        split_pdf.is_test
        & split_pdf.user_id.isin(initial_train.user_id)
        & split_pdf.item_id.isin(initial_train.item_id)
    )
    holdout_df = prepared_df.where(F.col("split") == "holdout").select(*RATING_COLUMNS)
    assert_same_rows(holdout_df, split_pdf.loc[holdout_mask, list(RATING_COLUMNS)])


def test_prepare_quarantines_bad_input_and_joins_shared_catalog(spark, odd, tmp_path):
    prepared_df = preparation.prepare_dataset(spark, odd, str(tmp_path))
    movie_details_df = prepared_df.select(
        "item_id", "title", "genres", "release_year"
    ).distinct()
    assert collect_sorted_rows(movie_details_df.where("item_id IN (12, 13, 100)")) == [
        (12, "Caf\N{REPLACEMENT CHARACTER}", "Saga", 1990),
        (13, "Ferry 13", "Saga", 2011),
        (100, None, None, None),
    ]
    version = require_latest_version(spark, str(tmp_path))
    assert collect_sorted_rows(version.read("unreadable_archives"), "archive_id") == [
        (1,),
        (2,),
    ]
    rejected_df = version.read("rejected_lines")
    assert rejected_df.where("member = 'a/movies.dat'").count() == 3
    assert_same_rows(
        rejected_df.where("member = 'a/ratings.dat'").select("line", "reason"),
        run_sql(odd, ingestion_sql.RATING_LINE_REJECTS).select(["line", "reason"]),
    )
    assert_same_rows(
        preparation.prepare_dataset(spark, odd, str(tmp_path)), prepared_df
    )


def test_resumed_run_matches_uninterrupted_run(spark, odd, tmp_path, monkeypatch):
    uninterrupted_df = scoring.run_all_stages(spark, odd)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(workflow, "score", stop)
        scoring.run_all_stages(spark, odd, str(tmp_path))
    assert_same_rows(
        scoring.run_all_stages(spark, odd, str(tmp_path)), uninterrupted_df
    )
    assert [
        len(list(iter_committed_versions(spark, f"{tmp_path}/{stage}")))
        for stage in STAGES
    ] == [1] * 5

    result = uninterrupted_df.first()
    ratings = preparation.prepare_dataset(spark, odd).toPandas()
    train = ratings[ratings.split == "train"]
    holdout = ratings[ratings.split == "holdout"]
    expected_counts = (
        len(ratings),
        ratings.user_id.nunique(),
        ratings.item_id.nunique(),
        len(train),
        len(holdout),
        0,
    )
    assert result[:6] == expected_counts
    assert result.mu == pytest.approx(train.rating.mean())
    assert result.rmse_mean_only == pytest.approx(
        ((holdout.rating - result.mu) ** 2).mean() ** 0.5
    )
    assert result.rmse < result.rmse_mean_only
    terms = brute_force.predictions(train, holdout, result.lam, result.span)
    for rmse, predictions in (
        (result.rmse, terms.total),
        (result.rmse_uncorrected, terms.uncorrected),
    ):
        assert rmse == pytest.approx(
            brute_force.rmse(predictions.clip(0.5, 5) - holdout.rating)
        )


def test_holdout_ratings_do_not_leak_into_fit(spark, odd, tmp_path):
    def prepare_and_fit(out_dir):
        pipeline = workflow.Workflow(
            spark, table_path(odd, "rating_archives"), f"{tmp_path}/{out_dir}"
        )
        return pipeline.prepared, RatingModel.load(pipeline.fitted).parameters()

    original_version, original_parameters = prepare_and_fit("first")
    with new_version(
        spark, f"{tmp_path}/second/prepare", **original_version.notes
    ) as writer:
        writer.write("train", original_version.read("train"))
        writer.write("catalog", original_version.read("catalog"))
        writer.write(
            "holdout", original_version.read("holdout").withColumn("rating", F.lit(0.5))
        )
    modified_version, refitted_parameters = prepare_and_fit("second")
    assert set(collect_sorted_rows(modified_version.read("holdout"), "rating")) == {
        (0.5,)
    }
    assert_same_rows(refitted_parameters, original_parameters)


def test_explore_writes_source_table_for_every_chart(spark, odd, tmp_path):
    exploration.explore_ratings(spark, odd, str(tmp_path))
    version = require_latest_version(spark, str(tmp_path))
    buckets_df = (
        exploration.rating_by_count_bucket(spark, odd)
        .where("width = 1000")
        .drop("width")
    )
    expected_tables = [
        ("item_profile", run_sql(odd, exploration_sql.ITEM_PROFILE)),
        ("item_profile", run_sql(odd, exploration_sql.ITEM_EFFECT_INTERVALS)),
        ("user_profile", run_sql(odd, exploration_sql.USER_EFFECT_INTERVALS)),
        ("genre_profile", run_sql(odd, exploration_sql.GENRE_PROFILE)),
        ("genre_coverage", run_sql(odd, exploration_sql.GENRE_COVERAGE)),
        ("count_spread_by_year", run_sql(odd, exploration_sql.COUNT_SPREAD_BY_YEAR)),
        ("summary", run_sql(odd, exploration_sql.DATASET_SUMMARY)),
        ("effects", run_sql(odd, exploration_sql.EXPLORE_RATINGS)),
        ("weekly_rating", exploration.weekly_rating_trend(spark, odd).toArrow()),
        ("count_trend_by_year", exploration.count_trend_by_year(spark, odd).toArrow()),
        (
            "rating_by_popularity",
            exploration.rating_by_popularity(spark, odd).toArrow(),
        ),
        ("rating_by_count_bucket", buckets_df.toArrow()),
    ]
    assert version.schemas.keys() == dict(expected_tables).keys()
    for table_name, expected in expected_tables:
        assert_same_rows(
            version.read(table_name).select(expected.column_names), expected
        )
    assert_same_rows(
        read_count_bands(version), exploration.count_chart_bands(spark, odd)
    )


def test_stages_rerun_when_archives_change(spark, tmp_path):
    def run_pipeline(ratings_text):
        archive_rows = [(1, "x.zip", datasets.make_zip({"ratings.dat": ratings_text}))]
        data_dir = datasets.write_tables(tmp_path / "in", rating_archives=archive_rows)
        return scoring.run_all_stages(spark, data_dir, str(tmp_path / "out")).first()

    assert (run_pipeline("").n_ratings, run_pipeline("1::2::3.5::4").mu) == (0, 3.5)


def test_evaluation_reuses_stored_predictions(spark, odd, tmp_path, monkeypatch):
    scoring.score_holdout(spark, odd, str(tmp_path))
    metrics_df = require_latest_version(spark, f"{tmp_path}/score").read("metrics")
    assert_same_rows(metrics_df, run_sql(odd, scoring_sql.HOLDOUT_RMSE))
    monkeypatch.setattr(scoring, "stored_model", stop)
    scoring.evaluate_predictions(spark, odd, str(tmp_path))
    version = require_latest_version(spark, f"{tmp_path}/evaluate")
    assert_same_rows(
        version.read("errors"), run_sql(odd, scoring_sql.PREDICTION_ERRORS)
    )
    assert_same_rows(
        version.read("rare_genre_error"), run_sql(odd, scoring_sql.RARE_GENRE_ERROR)
    )
    assert_same_rows(
        version.read("error_by_genre"), run_sql(odd, scoring_sql.ERROR_BY_GENRE)
    )
    expected_by_year = run_sql(odd, scoring_sql.ERROR_BY_RELEASE_YEAR)
    assert_same_rows(version.read("error_by_release_year"), expected_by_year)
    expected_by_week = run_sql_to_pandas(odd, scoring_sql.ERROR_BY_WEEK_POINTS)
    expected_by_week = brute_force.smooth_trend(expected_by_week, "week", "error").drop(
        columns="se_fit"
    )
    assert_same_rows(version.read("error_by_week"), expected_by_week)
    expected_by_popularity = run_sql_to_pandas(
        odd, scoring_sql.ERROR_BY_POPULARITY_POINTS
    )
    expected_by_popularity = brute_force.linear_trend(
        expected_by_popularity, "popularity_rate", "error"
    )
    assert_same_rows(version.read("error_by_popularity"), expected_by_popularity)
