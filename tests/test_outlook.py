import math
import random
from collections import Counter
from itertools import product

import pytest

from matchlake.modelling.outlook import simulate_season
from matchlake.schemas import RESPONSES_SCHEMA
from tests.support.compare import collect_rows
from tests.support.rows import fixture, make_df, make_api_responses, make_fixtures_call

POINTS = ((3, 0), (1, 1), (0, 3))


def compute_outlook_brute_force(
    played: list[tuple], remaining: list[tuple]
) -> dict[int, list]:
    """Enumerate all outcomes to get each team's points, fixtures left, expected points and title probability."""
    result_counts = Counter(
        team_points
        for *teams, result in played
        for team_points in zip(teams, POINTS[result])
    )
    outlook = {
        team: [
            3 * result_counts[team, 3] + result_counts[team, 1],
            sum(team in game for game in remaining),
            0,
            0,
        ]
        for game in played + remaining
        for team in game[:2]
    }
    outcome_weights = [
        [1 + result_counts[home, h] + result_counts[away, a] for h, a in POINTS]
        for home, away in remaining
    ]
    for scenario in product(range(3), repeat=len(remaining)):
        probability = math.prod(
            weights[result] / sum(weights)
            for weights, result in zip(outcome_weights, scenario)
        )
        final_points = {team: row[0] for team, row in outlook.items()}
        for game, result in zip(remaining, scenario):
            for team, points in zip(game, POINTS[result]):
                final_points[team] += points
        leaders = [
            team
            for team in final_points
            if final_points[team] == max(final_points.values())
        ]
        for team, row in outlook.items():
            row[2] += probability * final_points[team]
            row[3] += probability * (team in leaders) / len(leaders)
    return outlook


def make_league_fixtures_call(
    league_id: int, played: list[tuple], remaining: list[tuple]
) -> dict:
    games = [(home, away, POINTS[result], "FT") for home, away, result in played]
    games += [
        (*game, (None, None), ("NS", "TBD", "PST")[sum(game) % 3]) for game in remaining
    ]
    games += [
        (1, 1, (None, None), "NS"),
        (1, None, (None, None), "NS"),
        (1, 99, (0, 0), "CANC"),
    ]
    records = (
        fixture(
            league_id * 10_000 + n, (home, "Home"), (away, "Away"), score, status=status
        )
        for n, (home, away, score, status) in enumerate(games)
    )
    return make_fixtures_call(*records, league_id=league_id)


@pytest.mark.usefixtures("many_partitions")
def test_season_simulation_matches_brute_force_enumeration(spark):
    rng = random.Random(5)
    leagues = {1: ([(1, 2, 1), (3, 4, 1)], []), 2: ([], [(1, 2)])}
    for league_id in range(3, 20):
        games = [tuple(rng.sample(range(1, 7), 2)) for _ in range(league_id)]
        leagues[league_id] = [(*game, rng.randrange(3)) for game in games[6:]], games[
            :6
        ]
    responses = make_api_responses(
        make_league_fixtures_call(league_id, *games)
        for league_id, games in leagues.items()
    )
    actual = {
        (row[0], row[2]): row[3:]
        for row in collect_rows(
            simulate_season(make_df(spark, RESPONSES_SCHEMA, responses))
        )
    }

    outlooks = {
        league_id: compute_outlook_brute_force(*games)
        for league_id, games in leagues.items()
    }
    assert set(actual) == {
        (league_id, team) for league_id in outlooks for team in outlooks[league_id]
    }
    for league_id, outlook in outlooks.items():
        assert sum(actual[league_id, team][3] for team in outlook) == pytest.approx(1)
        for team, expected in outlook.items():
            assert list(actual[league_id, team][:3]) == pytest.approx(expected[:3])
            assert actual[league_id, team][3] == pytest.approx(expected[3], abs=0.02)


def test_simulation_includes_all_fixtures_in_long_schedules(spark):
    responses = make_api_responses(
        [make_league_fixtures_call(1, [], [(1, 2)] * 700 + [(3, 4)] * 250)]
    )
    outlook_df = simulate_season(make_df(spark, RESPONSES_SCHEMA, responses)).orderBy(
        "team_id"
    )
    remaining, title_probabilities = zip(
        *collect_rows(outlook_df, "remaining", "p_first")
    )
    assert remaining == (700, 700, 250, 250)
    assert title_probabilities == pytest.approx((0.5, 0.5, 0, 0), abs=0.02)
