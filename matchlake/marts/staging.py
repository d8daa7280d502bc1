"""Staging views that prepare the stored tables for the marts."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from matchlake.functions.values import match_date
from matchlake.operators.keyed import first_per_key
from matchlake.schemas import FINISHED_STATUS, METRIC_NAMES, FIXTURE_TEAM_KEY, SIDES


def stage_teams(teams: DataFrame) -> DataFrame:
    return teams.selectExpr("team_id", "team_name")


def stage_matches(matches: DataFrame) -> DataFrame:
    """Return matches whose status is exactly ``FT``, deriving ``match_date`` from the kickoff."""
    return matches.filter(f"status = '{FINISHED_STATUS}'").selectExpr(
        "fixture_id",
        f"{match_date('kickoff')} AS match_date",
        "status",
        "round_label",
        "season",
        "home_team_id",
        "away_team_id",
        "home_goals",
        "away_goals",
        "has_stats",
    )


def stage_team_stats(team_stats: DataFrame) -> DataFrame:
    """Return all statistics rows, including duplicates, without ``stat_id``."""
    return team_stats.selectExpr(*FIXTURE_TEAM_KEY, *METRIC_NAMES)


def deduplicate_team_stats(
    team_stats: DataFrame, metrics: Sequence[str] = METRIC_NAMES
) -> DataFrame:
    """Keep the first inserted row per fixture and team, dropping rows with a null key."""
    valid_stats = team_stats.filter("fixture_id IS NOT NULL AND team_id IS NOT NULL")
    deduplicated = first_per_key(
        valid_stats.selectExpr("stat_id", *FIXTURE_TEAM_KEY, *metrics),
        FIXTURE_TEAM_KEY,
        ["stat_id"],
    )
    return deduplicated.drop("stat_id")


def join_home_and_away(
    matches: DataFrame,
    team_data: DataFrame,
    join_keys: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Join team data to matches once per side, prefixing its columns ``home_`` and ``away_``."""
    shared_keys = [column for column in join_keys if column != "team_id"]
    team_columns = [column for column in team_data.columns if column not in shared_keys]
    for side in SIDES:
        prefixed = team_data.selectExpr(
            *shared_keys, *(f"{name} AS {side}_{name}" for name in team_columns)
        )
        matches = matches.join(prefixed, [*shared_keys, f"{side}_team_id"], how)
    return matches
