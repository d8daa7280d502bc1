"""The match results and match details marts."""

from pyspark.sql import DataFrame

from matchlake.functions.labels import DRAW_LABEL, winner
from matchlake.marts.staging import (
    join_home_and_away,
    deduplicate_team_stats,
    stage_matches,
    stage_teams,
)
from matchlake.schemas import FIXTURE_TEAM_KEY, SIDES

RESULTS_SCHEMA = (
    "fixture_id bigint, match_date date, round_label string, season int, home_team string, "
    "away_team string, home_goals int, away_goals int, winner string, has_stats boolean"
)
DETAIL_METRICS = (
    "possession",
    "shots_total",
    "shots_on_target",
    "corners",
    "fouls",
    "yellow_cards",
    "red_cards",
    "passes_accurate",
    "pass_accuracy",
)

_MATCH_COLUMNS = ("fixture_id", "match_date", "round_label")
_OUTCOME_COLUMNS = ("home_team", "away_team", "home_goals", "away_goals", "winner")


def build_results_mart(
    teams: DataFrame, matches: DataFrame, draw_label: str = DRAW_LABEL
) -> DataFrame:
    """Return finished matches with team names and the winner. Unknown teams have a null name."""
    results = _with_names_and_winner(stage_matches(matches), teams, draw_label)
    return results.selectExpr(*_MATCH_COLUMNS, "season", *_OUTCOME_COLUMNS, "has_stats")


def build_details_mart(
    teams: DataFrame,
    matches: DataFrame,
    team_stats: DataFrame,
    draw_label: str = DRAW_LABEL,
) -> DataFrame:
    """Return home and away metrics for finished ``has_stats`` matches with statistics for both teams."""
    flagged_matches = stage_matches(matches).filter("has_stats")
    with_stats = join_home_and_away(
        flagged_matches,
        deduplicate_team_stats(team_stats, DETAIL_METRICS),
        FIXTURE_TEAM_KEY,
    )
    return _with_names_and_winner(with_stats, teams, draw_label).selectExpr(
        *_MATCH_COLUMNS,
        *_OUTCOME_COLUMNS,
        *(f"{side}_{metric}" for side in SIDES for metric in DETAIL_METRICS),
    )


def _with_names_and_winner(
    staged_matches: DataFrame, teams: DataFrame, draw_label: str
) -> DataFrame:
    # No broadcast hint, because the teams table grows with the data. Spark broadcasts it while it
    # is small, and otherwise splits the skewed partitions of teams with many matches.
    team_names = stage_teams(teams).withColumnRenamed("team_name", "team")
    with_names = join_home_and_away(staged_matches, team_names, ["team_id"], "left")
    return with_names.selectExpr("*", f"{winner(draw_label)} AS winner")
