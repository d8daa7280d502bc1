from collections import Counter, defaultdict

import numpy as np
import pytest

from matchlake.modelling import queries
from tests.support.compare import assert_same_rows, collect_rows
from tests.support.rows import read_rows, make_stored_match, write_dataset


def read_match_results(data_dir: str) -> list[tuple]:
    columns = ("home_team_id", "away_team_id", "home_goals", "away_goals", "kickoff")
    finished_matches = [
        row for row in read_rows(data_dir, "raw_matches") if row["status"] == "FT"
    ]
    rows = [tuple(map(row.get, columns)) for row in finished_matches]
    return [row for row in rows if None not in row[:4] and row[0] != row[1]]


def build_team_index(results: list[tuple]) -> dict[int, int]:
    return {
        team: n
        for n, team in enumerate(sorted({team for row in results for team in row[:2]}))
    }


@pytest.fixture
def one_pairing_dominates(spark, small_data, tmp_path) -> str:
    matches = read_rows(small_data, "raw_matches")
    home, away, *_ = read_match_results(small_data)[0]
    rematches = [
        make_stored_match(n, home, away, score=(n % 4, n % 2)) for n in range(20_000)
    ]
    return write_dataset(tmp_path, raw_matches=matches + rematches)


@pytest.mark.parametrize("data", ["medium_data", "awkward_data"])
def test_linked_groups_match_connected_components(spark, request, data):
    data_dir = request.getfixturevalue(data)
    components = {
        row["team_id"]: {row["team_id"]} for row in read_rows(data_dir, "raw_teams")
    }
    for match in read_rows(data_dir, "raw_matches"):
        edge = match["home_team_id"], match["away_team_id"]
        if match["status"] == "FT" and None not in edge:
            merged = set().union(*(components.get(team, {team}) for team in edge))
            components.update(dict.fromkeys(merged, merged))
    expected = [
        (team, min(component), len(component)) for team, component in components.items()
    ]
    assert_same_rows(queries.linked_team_groups(spark, data_dir), expected)


@pytest.mark.parametrize("data", ["medium_data", "one_pairing_dominates"])
def test_colley_ratings_match_exact_solution(spark, request, data):
    data_dir = request.getfixturevalue(data)
    results = read_match_results(data_dir)
    team_index = build_team_index(results)
    matrix = 2 * np.eye(len(team_index))
    rhs = np.ones(len(team_index))
    outcome_counts = defaultdict(Counter)
    for home, away, home_goals, away_goals, _ in results:
        home_outcome = np.sign(home_goals - away_goals)
        for team, opponent, outcome in (
            (home, away, home_outcome),
            (away, home, -home_outcome),
        ):
            matrix[team_index[team], team_index[team]] += 1
            matrix[team_index[team], team_index[opponent]] -= 1
            rhs[team_index[team]] += outcome / 2
            outcome_counts[team][outcome] += 1

    ratings = sorted(collect_rows(queries.adjusted_team_ratings(spark, data_dir)))
    assert [row[:4] for row in ratings] == [
        (
            team,
            outcome_counts[team].total(),
            outcome_counts[team][1],
            outcome_counts[team][-1],
        )
        for team in team_index
    ]
    assert [row[4] for row in ratings] == pytest.approx(
        np.linalg.solve(matrix, rhs), rel=0.005
    )


def test_elo_is_updated_at_the_end_of_each_month(spark, awkward_data):
    results_by_month = defaultdict(list)
    for *result, kickoff in read_match_results(awkward_data):
        if kickoff:
            results_by_month[kickoff.date().replace(day=1)].append(result)
    ratings = defaultdict(lambda: 1500.0)
    expected = []
    for month, results in sorted(results_by_month.items()):
        residuals_by_team = defaultdict(list)
        for home, away, home_goals, away_goals in results:
            actual_score = (home_goals > away_goals) + (home_goals == away_goals) / 2
            residual = actual_score - 1 / (
                1 + 10 ** ((ratings[away] - ratings[home]) / 400)
            )
            residuals_by_team[home].append(residual)
            residuals_by_team[away].append(-residual)
        for team, residuals in residuals_by_team.items():
            ratings[team] += 32 * sum(residuals) / len(residuals)
            expected.append((team, month, len(residuals), ratings[team]))
    assert_same_rows(queries.monthly_elo(spark, awkward_data), expected)


@pytest.mark.parametrize(
    "data", ["small_data", "awkward_data", "one_pairing_dominates"]
)
def test_strengths_approximate_dense_poisson_regression(spark, request, data):
    data_dir = request.getfixturevalue(data)
    results = [row for row in read_match_results(data_dir) if min(row[2:4]) >= 0]
    team_index = build_team_index(results)
    num_teams = len(team_index)
    design_matrix = np.zeros((2 * len(results), 2 * num_teams + 2))
    goals = []
    for home, away, home_goals, away_goals, _ in results:
        design_matrix[
            len(goals), [team_index[home], num_teams + team_index[away], -2, -1]
        ] = 1
        design_matrix[
            len(goals) + 1, [team_index[away], num_teams + team_index[home], -2]
        ] = 1
        goals += [home_goals, away_goals]
    penalty = np.diag([10.0] * 2 * num_teams + [0, 0])
    coefficients = np.zeros(2 * num_teams + 2)
    for _ in range(20):
        mean = np.exp(design_matrix @ coefficients)
        gradient = design_matrix.T @ (goals - mean) - penalty @ coefficients
        coefficients += np.linalg.solve(
            (design_matrix.T * mean) @ design_matrix + penalty, gradient
        )

    strengths = sorted(collect_rows(queries.attack_defence_strengths(spark, data_dir)))
    assert [row[:2] for row in strengths] == list(
        zip(team_index, design_matrix[:, :num_teams].sum(axis=0))
    )
    for team, _, *actual in strengths:
        expected = np.exp(
            coefficients[[team_index[team], num_teams + team_index[team], -2, -1]]
        )
        assert actual == pytest.approx(expected, rel=0.02)
