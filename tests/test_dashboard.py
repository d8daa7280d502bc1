import json
from datetime import datetime
from decimal import Decimal

import pytest

from matchlake.dashboard import views
from matchlake.marts.build import (
    MATCH_DETAILS,
    TEAM_SUMMARY,
    build_models,
    read_published_models,
)
from matchlake.sources.dataset import Dataset
from matchlake.sources.store import Store
from tests.support.compare import assert_same_rows, get_executed_plan, collect_rows
from tests.support.rows import make_stored_match, write_dataset


@pytest.fixture(scope="module")
def store(spark, tmp_path_factory):
    matches = [
        make_stored_match(1, score=(3, 1), has_stats=True),
        make_stored_match(
            2, score=(None, 1), has_stats=True, kickoff=None, round_label=None
        ),
        make_stored_match(3, has_stats=True, kickoff=datetime(2024, 9, 15, 23)),
        make_stored_match(4, has_stats=True, kickoff=datetime(2024, 10, 1)),
        make_stored_match(5, home=None, has_stats=True),
    ]
    stats = [
        {
            "stat_id": 2 * n + team_id,
            "fixture_id": n,
            "team_id": team_id,
            "possession": possession,
        }
        for n in range(1, 6)
        for team_id, possession in ((1, Decimal("60.25")), (2, None))
    ]
    data_dir = write_dataset(
        tmp_path_factory.mktemp("dashboard"),
        raw_teams=[(1, "Alder"), (2, "Birch")],
        raw_matches=matches,
        raw_team_stats=stats,
    )
    return Store.copy_of(Dataset(spark, data_dir))


@pytest.fixture(scope="module")
def models(store):
    return build_models(store)


def test_build_models_is_idempotent_and_registers_views(spark, store, models):
    build_models(store)
    for name, model_df in read_published_models(store).items():
        assert_same_rows(model_df, models[name])
    assert spark.sql("SELECT * FROM stg_matches").count() == 5


def test_sorts_matches_by_date_descending_with_nulls_first(models):
    assert collect_rows(views.sort_by_date(models[MATCH_DETAILS]), "fixture_id") == [
        (2,),
        (4,),
        (1,),
        (3,),
    ]
    assert collect_rows(
        views.get_latest_match(models[MATCH_DETAILS]), "fixture_id"
    ) == [(2,)]


def test_match_lookup_pushes_down_filter_and_shows_null_placeholders(models):
    match_df = views.with_captions(views.find_match(models[MATCH_DETAILS], 2))
    assert collect_rows(match_df, "headline", "caption") == [
        ("Alder ? - 1 Birch", "Vainqueur : Match nul · Journée ?")
    ]
    assert "EqualTo(fixture_id,2)" in get_executed_plan(match_df)
    assert views.find_match(models[MATCH_DETAILS], 99).isEmpty()


def test_leaderboard_defaults_to_possession_and_rejects_unknown_metric(models):
    assert_same_rows(
        views.leaderboard(models[TEAM_SUMMARY]),
        [("avg_possession", "Alder", 60.3, 1), ("avg_possession", "Birch", None, 2)],
    )
    with pytest.raises(ValueError, match="unknown metric"):
        views.leaderboard(models[TEAM_SUMMARY], "total_red_cards")


@pytest.mark.parametrize(
    ("team_b", "expected"),
    [("Birch", [(60.3, None)]), ("Alder", [(60.3, 60.3)]), ("birch", [])],
)
def test_compares_two_teams_by_exact_name(models, team_b, expected):
    comparison_df = views.compare_pair(models[TEAM_SUMMARY], "Alder", team_b)
    assert (
        collect_rows(
            comparison_df.filter("metric = 'avg_possession'"), "value_a", "value_b"
        )
        == expected
    )


def test_build_defaults_handles_empty_inputs(models):
    defaults_df = views.build_defaults(
        models[TEAM_SUMMARY].limit(0), models[MATCH_DETAILS].limit(0)
    )
    assert collect_rows(defaults_df) == [(0, None, None, None, None)]
