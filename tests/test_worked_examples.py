"""Test queries on small synthetic datasets against hand-calculated results."""

from datetime import date, datetime, timedelta

import pytest

from matchlake.analytics import queries as analytics
from matchlake.dashboard import queries as dashboard
from matchlake.monitoring import queries as monitoring
from matchlake.operators import checks
from tests.support.compare import assert_same_rows, collect_rows
from tests.support.rows import (
    BASE_TIME,
    arriving,
    fixture,
    make_df,
    make_api_responses,
    make_fixtures_call,
    statistics,
    make_stored_match,
    write_dataset,
)


def timestamp_at_minute(minute: int) -> datetime:
    return BASE_TIME + timedelta(minutes=minute)


def assign_stat_ids(stats) -> list[dict]:
    return [{"stat_id": stat_id, **row} for stat_id, row in enumerate(stats, 1)]


def side(fixture_id, team_id, *values) -> dict:
    metrics = ("possession", "shots_total", "shots_on_target", "corners")
    return {"fixture_id": fixture_id, "team_id": team_id, **dict(zip(metrics, values))}


@pytest.fixture(scope="module")
def league(spark, tmp_path_factory) -> str:
    """Write a sample league dataset and return its path.

    Alder beats Birch 2-0 at home and draws 1-1 away. The next season it loses 0-3 at home to aspen.
    """
    calls = [
        make_fixtures_call(
            fixture(1, score=(0, 0), status="NS"),
            fixture(3, away=(3, "aspen"), score=(0, 3)),
        ),
        make_fixtures_call(
            fixture(1, score=(2, 0)), fixture(2, (2, "Birch"), (1, "Alder"), (1, 1))
        ),
        statistics(1, http_status=429, quota_left=0),
        statistics(1, quota_left=7),
        statistics(1, (1, [("Fouls", 3), ("Fouls", None), ("fouls", 1)]), run_id=2),
        statistics(1, (2, [("Fouls", 5), (None, 2)]), run_id=2),
        statistics(2, http_status=None),
        statistics(2, (1, [("Fouls", 1)]), http_status=500, league_id=40),
    ]
    last_season = {"season": 2023, "has_stats": True}
    return write_dataset(
        tmp_path_factory.mktemp("league"),
        raw_teams=[(1, "Alder"), (2, "Birch"), (3, "aspen"), (4, "Idle")],
        raw_matches=[
            make_stored_match(
                1, 1, 2, (2, 0), kickoff=datetime(2023, 9, 1), **last_season
            ),
            make_stored_match(
                2, 2, 1, (1, 1), kickoff=datetime(2023, 9, 8), **last_season
            ),
            make_stored_match(3, 1, 3, (0, 3), kickoff=datetime(2024, 9, 1)),
            make_stored_match(4, 2, 3, (None, None), kickoff=None, round_label=None),
            make_stored_match(5, 1, 2, (9, 0), status="ft"),
        ],
        raw_team_stats=assign_stat_ids(
            [
                side(1, 1, 60, 10, 4, 5),
                side(1, 2, 40, 6, 2, 1),
                side(2, 1, 65, 12, 6, None),
                side(2, 2, 35, 8, 2, 3),
                side(3, 3),
            ]
        ),
        api_responses=make_api_responses(calls),
    )


@pytest.fixture(scope="module")
def faults(spark, tmp_path_factory) -> str:
    incoming_records = arriving(
        [
            fixture(7, (3, "Cedar"), (8, None), kickoff="TBD"),
            fixture(None, status="Postponed!!"),
        ]
    )
    return write_dataset(
        tmp_path_factory.mktemp("faults"),
        raw_teams=[(1, "Alder"), (2, "Birch"), (2, "birch")],
        raw_matches=[
            make_stored_match(1, 3, None),
            make_stored_match(2, 9, None, status="FT "),
        ],
        raw_team_stats=assign_stat_ids(
            [side(1, 1), side(1, 1), side(1, None), side(1, None), side(6, 1)]
        ),
        fixture_records=[*incoming_records, incoming_records[0]],
        stat_records=arriving([side(7, None, "1000%", "n/a", "nan%", "")]),
    )


EXPECTED_LEAGUE_RESULTS = {
    dashboard.teams_by_possession: [
        ("aspen", 1, None, 1),
        ("Alder", 2, 62.5, 2),
        ("Birch", 2, 37.5, 3),
    ],
    dashboard.team_picker: [("Alder", 1), ("Birch", 2), ("aspen", 3)],
    dashboard.match_picker: [
        (2, date(2023, 9, 8), "Birch 1-1 Alder (2023-09-08)", 1),
        (1, date(2023, 9, 1), "Alder 2-0 Birch (2023-09-01)", 2),
    ],
    analytics.league_standings: [
        (39, 2024, 1, 3, 1, 1, 1, 3, 4, 4, 1),
        (39, 2024, 3, 1, 1, 0, 0, 3, 0, 3, 2),
        (39, 2024, 2, 2, 0, 1, 1, 1, 3, 1, 3),
    ],
    analytics.home_away_splits: [
        (1, "home", 2, 1, 0, 1, 2, 3, 1, 1.5),
        (1, "away", 1, 0, 1, 0, 1, 1, 0, 1.0),
        (1, "all", 3, 1, 1, 1, 3, 4, 1, 4 / 3),
        (2, "home", 1, 0, 1, 0, 1, 1, 0, 1.0),
        (2, "away", 1, 0, 0, 1, 0, 2, 0, 0.0),
        (2, "all", 2, 0, 1, 1, 1, 3, 0, 0.5),
        (3, "away", 1, 1, 0, 0, 3, 0, 1, 3.0),
        (3, "all", 1, 1, 0, 0, 3, 0, 1, 3.0),
    ],
    analytics.head_to_head: [(1, 2, 2, 1, 1, 0, 3, 1, 2), (1, 3, 1, 0, 0, 1, 0, 3, 3)],
    analytics.team_form: [
        (1, 1, 1, 3, "W", 4.0),
        (1, 2, 2, 4, "WD", 5.0),
        (1, 3, 3, 0, "WDL", 5.0),
        (2, 1, 1, 0, "L", 2.0),
        (2, 2, 2, 1, "LD", 2.0),
        (3, 3, 1, 3, "W", None),
    ],
    analytics.team_streaks: [
        (1, 1, 2, 1, "L", 1),
        (2, 0, 1, 1, "D", 1),
        (3, 1, 1, 0, "W", 1),
    ],
    analytics.stats_for_and_against: [
        (1, 2, 11.0, 7.0, 5.0, 2.0, 0.3, 0.25),
        (2, 2, 7.0, 11.0, 2.0, 5.0, 0.25, 0.3),
    ],
    analytics.possession_outcomes: [
        ("home", 60, 1, 1, 0, 0, 1.0, 2.0),
        ("home", 30, 1, 0, 1, 0, 0.0, 1.0),
        ("away", 40, 1, 0, 0, 1, 0.0, 0.0),
        ("away", 60, 1, 0, 1, 0, 0.0, 1.0),
    ],
    analytics.season_leaders: [
        (2023, "avg_possession", "Alder", 62.5, 1, 2),
        (2023, "avg_possession", "Birch", 37.5, 2, 2),
        (2023, "avg_shots_total", "Alder", 11.0, 1, 2),
        (2023, "avg_shots_total", "Birch", 7.0, 2, 2),
        (2023, "avg_shots_on_target", "Alder", 5.0, 1, 2),
        (2023, "avg_shots_on_target", "Birch", 2.0, 2, 2),
        (2023, "avg_corners", "Alder", 5.0, 1, 2),
        (2023, "avg_corners", "Birch", 2.0, 2, 2),
    ],
    monitoring.daily_call_report: [
        (date(2025, 3, 1), 39, 2, 7, 5, 1, 1, 0, 0),
        (date(2025, 3, 1), 40, 1, 1, 0, 0, 0, 1, None),
    ],
    monitoring.stats_fetch_attempts: [
        (1, 4, timestamp_at_minute(3), timestamp_at_minute(5), 2, 1),
        (2, 2, timestamp_at_minute(7), None, 2, 0),
    ],
    monitoring.stat_label_drift: [
        ("Fouls", True, 3, 1, 2, timestamp_at_minute(5), timestamp_at_minute(6)),
        ("fouls", False, 1, 0, 1, timestamp_at_minute(5), timestamp_at_minute(5)),
        (None, False, 1, 0, 1, timestamp_at_minute(6), timestamp_at_minute(6)),
    ],
    monitoring.backlog_fetch_plan: [(3, datetime(2024, 9, 1), 1, 1), (4, None, 1, 2)],
    monitoring.coverage_by_round: [
        ("round", 2023, "Matchday 4", 2, 2, 0, 0, 1.0),
        ("round", 2024, "Matchday 4", 1, 0, 1, 0, 0.0),
        ("round", 2024, None, 1, 0, 0, 1, 0.0),
        ("season", 2023, None, 2, 2, 0, 0, 1.0),
        ("season", 2024, None, 2, 0, 1, 1, 0.0),
        ("all", None, None, 4, 2, 1, 1, 0.5),
    ],
}


@pytest.mark.parametrize("query", EXPECTED_LEAGUE_RESULTS)
def test_query_returns_expected_league_results(spark, league, query):
    assert_same_rows(query(spark, league), EXPECTED_LEAGUE_RESULTS[query])


def test_metric_correlations(spark, league):
    actual = {
        row[:2]: row[2:]
        for row in collect_rows(analytics.metric_correlations(spark, league))
    }
    assert len(actual) == 78
    assert actual["corners", "goals"] == (3, pytest.approx(1))
    assert actual["goals", "shots_total"] == (4, pytest.approx(4 / 40**0.5))
    assert actual["fouls", "goals"] == (0, None)


def test_profile_team_stats(spark, league):
    actual = {
        row[0]: row[1:]
        for row in collect_rows(analytics.profile_team_stats(spark, league))
    }
    assert len(actual) == 12
    assert actual["corners"] == pytest.approx((2, 3, 3, 1, 5, 3, 2))
    assert actual["shots_on_target"] == pytest.approx(
        (1, 4, 3, 2, 6, 3.5, (11 / 3) ** 0.5)
    )
    assert actual["fouls"] == (5, 0, 0, None, None, None, None)


def test_team_percentiles(spark, league):
    actual = {
        row[:2]: row[2:]
        for row in collect_rows(analytics.team_percentiles(spark, league))
    }
    assert len(actual) == 15 and ("Alder", "avg_passes_accurate") not in actual
    possession_results = [
        actual[team, "avg_possession"] for team in ("Alder", "Birch", "aspen")
    ]
    assert possession_results == [(62.5, 100), (37.5, 50), (None, None)]


def test_flags_only_values_beyond_outlier_threshold(spark, tmp_path):
    corners = [1, 2, 2, 3, 3, 3, 4, 4, 10, 11]
    stats = [side(n, 1, None, None, None, value) for n, value in enumerate(corners)]
    undersized_sample = [row | {"team_id": 2} for row in stats[1:]]
    data_dir = write_dataset(
        tmp_path, raw_team_stats=assign_stat_ids(stats + undersized_sample)
    )
    assert collect_rows(analytics.unusual_performances(spark, data_dir)) == [
        (10, "corners", 9, 1, 11, 2, 4)
    ]


def test_backlog_fetch_plan_schedules_99_calls_per_day(spark, tmp_path):
    data_dir = write_dataset(
        tmp_path, raw_matches=[make_stored_match(n) for n in range(1, 101)]
    )
    plan_df = (
        monitoring.backlog_fetch_plan(spark, data_dir)
        .filter("fixture_id >= 99")
        .drop("kickoff")
    )
    assert_same_rows(plan_df, [(99, 1, 99), (100, 2, 1)])


def test_generic_data_quality_checks(spark):
    df = make_df(
        spark, "id int, kind string", [(1, "a"), (1, "b"), (None, None), (None, "it's")]
    )
    assert collect_rows(checks.find_duplicate_keys(df, ["id"])) == [(1, 2)]
    assert_same_rows(
        checks.find_null_values(df, ["id", "kind"]),
        [(None, None, "id"), (None, None, "kind"), (None, "it's", "id")],
    )
    assert collect_rows(checks.find_unaccepted_values(df, "kind", ["a", "it's"])) == [
        ("b", 1)
    ]
    reference_df = make_df(spark, "known int", [(2,), (None,)])
    orphans_df = checks.find_orphaned_keys(df, ["id"], reference_df)
    assert collect_rows(orphans_df, "column_name", "missing_id", "row_count") == [
        ("id", 1, 2)
    ]
