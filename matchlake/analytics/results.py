"""Helpers to filter valid match results and unpivot them to one row per team."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from matchlake.functions.expressions import quoted, stack_rows
from matchlake.marts.staging import deduplicate_team_stats
from matchlake.schemas import FINISHED_STATUS, METRIC_NAMES, FIXTURE_TEAM_KEY

OPPOSING_SIDES = (("home", "away"), ("away", "home"))

OUTCOME_COUNTS = (
    "count_if(outcome = 'W') AS won",
    "count_if(outcome = 'D') AS drawn",
    "count_if(outcome = 'L') AS lost",
)


def filter_valid_results(matches: DataFrame) -> DataFrame:
    """Return finished matches with both scores present and two distinct, non-null team ids."""
    return matches.filter(
        f"status = '{FINISHED_STATUS}' AND home_goals IS NOT NULL AND away_goals IS NOT NULL "
        "AND home_team_id <> away_team_id"
    )


def unpivot_result_sides(matches: DataFrame) -> DataFrame:
    """Unpivot each valid result into two rows, one per team.

    Adds ``venue``, ``team_id``, ``opponent_id``, ``goals``, ``conceded``, ``outcome``
    (``W``, ``D`` or ``L``) and ``points`` (3, 1 or 0 respectively).
    """
    sides_sql = stack_rows(
        ("venue", "team_id", "opponent_id", "goals", "conceded"),
        [
            (
                quoted(side),
                f"{side}_team_id",
                f"{opponent}_team_id",
                f"{side}_goals",
                f"{opponent}_goals",
            )
            for side, opponent in OPPOSING_SIDES
        ],
    )
    return (
        filter_valid_results(matches)
        .selectExpr("*", sides_sql)
        .selectExpr(
            "*",
            "if(goals > conceded, 'W', if(goals = conceded, 'D', 'L')) AS outcome",
            "if(goals > conceded, 3, if(goals = conceded, 1, 0)) AS points",
        )
    )


def join_sides_with_stats(
    matches: DataFrame,
    team_stats: DataFrame,
    metrics: Sequence[str] = METRIC_NAMES,
    how: str = "inner",
) -> DataFrame:
    """Join each side of a result to that team's deduplicated match statistics."""
    return unpivot_result_sides(matches).join(
        deduplicate_team_stats(team_stats, metrics), list(FIXTURE_TEAM_KEY), how
    )
