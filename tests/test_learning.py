import json
from collections import Counter
from decimal import Decimal
from pathlib import Path

import numpy as np
import pytest

from matchlake.analytics.sql import RESULT_SIDES, SIDES_WITH_STATS
from matchlake.marts.sql import TEAM_SUMMARY
from matchlake.marts.summary import AVERAGES, COMPARED_AVERAGES
from matchlake.modelling import profiles, queries
from matchlake.modelling.saved import EVALUATION_FILE
from matchlake.sources.folders import Folder
from matchlake.sources.tables import Table
from tests.support.compare import assert_same_rows, collect_rows, run_sql
from tests.support.rows import make_df, read_rows, make_stored_match, write_dataset


def read_latest_evaluation(model_dir: Path) -> dict:
    return json.loads(max(model_dir.glob(f"*/{EVALUATION_FILE}")).read_text())


def write_dataset_with_altered_latest_goals(
    data_dir: str, output_dir: Path, keep_stats: bool
) -> str:
    matches = read_rows(data_dir, "raw_matches")
    latest_season_ids = {
        match["fixture_id"] for match in matches if match["season"] == 2024
    }
    for match in matches:
        if match["fixture_id"] in latest_season_ids and match["home_goals"] is not None:
            match["home_goals"] += 3
    stats = read_rows(data_dir, "raw_team_stats")
    filtered_stats = [
        row for row in stats if keep_stats or row["fixture_id"] not in latest_season_ids
    ]
    return write_dataset(output_dir, raw_matches=matches, raw_team_stats=filtered_stats)


def compute_z_scores(data_dir: str, feature_cols) -> tuple[list[str], np.ndarray]:
    _, rows = run_sql(
        data_dir, f"SELECT team_name, {', '.join(feature_cols)} FROM ({TEAM_SUMMARY})"
    )
    complete_rows = [row for row in rows if None not in row]
    values = np.array([row[1:] for row in complete_rows])
    return [row[0] for row in complete_rows], (
        values - values.mean(axis=0)
    ) / values.std(axis=0)


def test_forecasts_beat_class_prior_baseline_on_holdout_season(
    spark, medium_data, tmp_path
):
    forecasts = collect_rows(
        queries.forecast_outcomes(spark, medium_data, str(tmp_path))
    )
    expected_ids_sql = "SELECT fixture_id FROM raw_matches WHERE season = 2024 AND home_team_id <> away_team_id"
    assert_same_rows(
        [row[:1] for row in forecasts], run_sql(medium_data, expected_ids_sql)[1]
    )
    assert all(
        min(row[1:]) > 0 and sum(row[1:]) == pytest.approx(1) for row in forecasts
    )

    probabilities = {row[0]: dict(zip("WDL", row[1:])) for row in forecasts}
    home_results_sql = (
        f"SELECT fixture_id, season, outcome FROM {RESULT_SIDES} WHERE venue = 'home'"
    )
    _, results = run_sql(medium_data, home_results_sql + " AND season IS NOT NULL")
    class_counts = Counter(outcome for _, season, outcome in results if season < 2024)
    holdout = [
        (fixture_id, outcome)
        for fixture_id, season, outcome in results
        if season == 2024
    ]
    loss = -np.mean(
        [np.log(probabilities[fixture_id][outcome]) for fixture_id, outcome in holdout]
    )
    baseline_loss = -np.mean(
        [np.log(class_counts[outcome] / class_counts.total()) for _, outcome in holdout]
    )
    assert loss <= 0.995 * baseline_loss
    assert read_latest_evaluation(tmp_path) == pytest.approx(
        {
            "examples": len(holdout),
            "log_loss": loss,
            "baseline_log_loss": baseline_loss,
        },
        rel=1e-3,
    )


def test_expected_goals_beat_mean_baseline_on_holdout_season(
    spark, medium_data, tmp_path
):
    predictions = collect_rows(
        queries.expected_goals(spark, medium_data, str(tmp_path))
    )
    examples_sql = (
        f"SELECT fixture_id, team_id, goals FROM {SIDES_WITH_STATS} WHERE season"
    )
    assert_same_rows(
        [row[:3] for row in predictions],
        run_sql(medium_data, examples_sql + " = 2024")[1],
    )

    y_true, y_pred = np.array([row[2:] for row in predictions]).T
    train_mean = np.mean(
        [row[2] for row in run_sql(medium_data, examples_sql + " < 2024")[1]]
    )
    rmse, baseline_rmse = (
        np.sqrt(np.mean((y_true - pred) ** 2)) for pred in (y_pred, train_mean)
    )
    assert y_pred.min() >= 0
    assert rmse <= 0.85 * baseline_rmse
    assert read_latest_evaluation(tmp_path) == pytest.approx(
        {"examples": len(y_true), "rmse": rmse, "baseline_rmse": baseline_rmse}
    )


def test_holdout_season_does_not_leak_into_forecasts(spark, small_data, tmp_path):
    altered_data = write_dataset_with_altered_latest_goals(
        small_data, tmp_path, keep_stats=False
    )
    before = sorted(collect_rows(queries.forecast_outcomes(spark, small_data)))
    after = sorted(collect_rows(queries.forecast_outcomes(spark, altered_data)))
    assert np.array(after) == pytest.approx(np.array(before), abs=1e-6)


def test_holdout_goals_do_not_leak_into_expected_goals(spark, small_data, tmp_path):
    altered_data = write_dataset_with_altered_latest_goals(
        small_data, tmp_path, keep_stats=True
    )
    before_df, after_df = (
        queries.expected_goals(spark, d).drop("goals")
        for d in (small_data, altered_data)
    )
    assert_same_rows(after_df, before_df)


def test_models_fall_back_to_defaults_without_training_data(spark, tmp_path):
    data_dir = write_dataset(
        tmp_path,
        raw_matches=[make_stored_match(1)],
        raw_team_stats=[{"stat_id": 1, "fixture_id": 1, "team_id": 1}],
    )
    assert collect_rows(queries.forecast_outcomes(spark, data_dir))[0][
        1:
    ] == pytest.approx([1 / 3] * 3)
    assert collect_rows(queries.expected_goals(spark, data_dir)) == [(1, 1, 1, 1.3)]
    assert collect_rows(queries.impute_possession(spark, data_dir)) == [
        (1, None, True, 50.0, 50.0)
    ]


def test_possession_imputation_is_accurate_and_fills_only_nulls(spark, medium_data):
    imputed_rows = collect_rows(queries.impute_possession(spark, medium_data))
    _, source_rows = run_sql(
        medium_data, "SELECT stat_id, possession FROM raw_team_stats"
    )
    assert_same_rows([row[:2] for row in imputed_rows], source_rows)
    for _, possession, is_imputed, estimate, value in imputed_rows:
        assert 0 <= estimate <= 100
        assert is_imputed == (possession is None)
        assert value == (estimate if is_imputed else float(possession))
    y_true, y_pred = np.array(
        [(row[1], row[3]) for row in imputed_rows if row[1] is not None], float
    ).T
    assert np.sqrt(np.mean((y_true - y_pred) ** 2)) <= 0.6 * y_true.std()


def test_retraining_replaces_saved_model(spark, tmp_path):
    for possession in (40, 60):
        rows = [{"stat_id": 1, "possession": Decimal(possession)}]
        data_dir = write_dataset(tmp_path / str(possession), raw_team_stats=rows)
        imputed_df = queries.impute_possession(spark, data_dir, str(tmp_path / "model"))
        assert collect_rows(imputed_df, "estimated_possession") == [(possession,)]


def test_estimates_are_finite_with_outliers_and_constant_features(spark, awkward_data):
    estimates = np.array(
        collect_rows(queries.expected_goals(spark, awkward_data), "expected_goals")
    )
    assert ((0 <= estimates) & (estimates < 20)).all()


def test_similar_teams_are_nearest_neighbours_on_scaled_averages(spark, medium_data):
    names, features = compute_z_scores(medium_data, COMPARED_AVERAGES)
    sorted_distances = np.sort(
        np.linalg.norm(features[:, None] - features[None], axis=2), axis=1
    )
    expected = [
        (name, rank, float(row[rank]))
        for name, row in zip(names, sorted_distances)
        for rank in range(1, 6)
    ]
    assert_same_rows(
        queries.similar_teams(spark, medium_data).drop("similar_team"), expected
    )


def test_style_clusters_are_compact_and_profiles_are_written(
    spark, medium_data, tmp_path
):
    names, features = compute_z_scores(medium_data, AVERAGES)
    clusters_df = queries.team_style_clusters(spark, medium_data, str(tmp_path))
    assignments = {row[0]: row[1:] for row in collect_rows(clusters_df)}
    assert sorted(assignments) == sorted(names)
    labels = np.array([assignments[name][0] for name in names])
    centroids = np.array([features[labels == label].mean(axis=0) for label in range(4)])
    centroid_distances = np.linalg.norm(features[:, None] - centroids[None], axis=2)
    assigned_distances = centroid_distances[np.arange(len(names)), labels]
    assert [assignments[name][1] for name in names] == pytest.approx(assigned_distances)
    assert np.mean(centroid_distances.argmin(axis=1) == labels) >= 0.95
    assert (assigned_distances**2).sum() <= (features**2).sum() / 2
    profiles_df = Table(Folder(spark, tmp_path)).read()
    assert dict(collect_rows(profiles_df, "style", "teams")) == Counter(labels.tolist())


@pytest.mark.parametrize("different", [2, 4, 5])
def test_clusters_do_not_collapse_when_most_teams_are_identical(spark, different):
    possessions = [50.0] * 200 + [50.0 + n for n in range(1, different)]
    schema = "team_name string, " + ", ".join(f"{name} double" for name in AVERAGES)
    teams = [(str(n), value, *[1.0] * 5) for n, value in enumerate(possessions)]
    summary_df = make_df(spark, schema, teams)
    styles = dict(
        collect_rows(
            profiles.cluster_playing_styles(summary_df).teams, "team_name", "style"
        )
    )
    assert len(set(styles.values())) == min(different, 4)
    assert len({styles[str(n)] for n in range(200)}) == 1
