"""Team records: league standings, venue splits, head-to-head results, form and streaks."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchlake.analytics.results import (
    OUTCOME_COUNTS,
    unpivot_result_sides,
    join_sides_with_stats,
)
from matchlake.functions.expressions import exprs
from matchlake.ingest.responses import get_latest_listings
from matchlake.operators.ordered import sort_within_groups, with_row_number

_MATCH_ORDER = ("kickoff", "fixture_id")
_RECORD_AGGREGATES = (
    "count(*) AS played",
    *OUTCOME_COUNTS,
    "sum(goals) AS goals_for",
    "sum(conceded) AS goals_against",
)


def compute_standings(responses: DataFrame) -> DataFrame:
    """Rank teams per league and season by points, goal difference, goals scored and team id.

    Uses the latest listings because the store retains neither leagues nor corrections.
    """
    match_columns = (
        "status",
        "home_team_id",
        "away_team_id",
        "home_goals",
        "away_goals",
    )
    latest_listings = get_latest_listings(
        responses, "league_id", "requested_season AS season", *match_columns
    )
    standings = (
        unpivot_result_sides(latest_listings)
        .groupBy("league_id", "season", "team_id")
        .agg(*exprs(*_RECORD_AGGREGATES, "sum(points) AS points"))
    )
    sort_keys = [
        key.desc() for key in exprs("points", "goals_for - goals_against", "goals_for")
    ]
    return with_row_number(standings, [*sort_keys, "team_id"], ["league_id", "season"])


def compute_venue_splits(matches: DataFrame) -> DataFrame:
    """Aggregate each team's record by venue: ``home``, ``away`` and an ``all`` rollup."""
    return (
        unpivot_result_sides(matches)
        .groupingSets([["team_id", "venue"], ["team_id"]], "team_id", "venue")
        .agg(
            *exprs(
                *_RECORD_AGGREGATES,
                "count_if(conceded = 0) AS clean_sheets",
                "sum(points) / count(*) AS points_per_match",
            )
        )
        .fillna({"venue": "all"})
    )


def compute_head_to_head(matches: DataFrame) -> DataFrame:
    """Compute the head-to-head record for each pair of opponents. Team A has the lower id."""
    return (
        unpivot_result_sides(matches)
        .filter("team_id < opponent_id")
        .groupBy(*exprs("team_id AS team_a_id", "opponent_id AS team_b_id"))
        .agg(
            *exprs(
                "count(*) AS meetings",
                "count_if(outcome = 'W') AS wins_a",
                "count_if(outcome = 'D') AS draws",
                "count_if(outcome = 'L') AS wins_b",
                "sum(goals) AS goals_a",
                "sum(conceded) AS goals_b",
                "max(struct(kickoff, fixture_id)).fixture_id AS last_fixture_id",
            )
        )
    )


def compute_form(
    matches: DataFrame, team_stats: DataFrame, window_size: int = 5
) -> DataFrame:
    """Compute cumulative season points and rolling form per team, skipping null kickoffs."""
    dated_matches = matches.filter("kickoff IS NOT NULL")
    sides = join_sides_with_stats(
        dated_matches, team_stats, ["shots_on_target"], "left"
    ).selectExpr(
        "team_id", *_MATCH_ORDER, "season", "points", "outcome", "shots_on_target"
    )
    shots = "array_compact(recent.shots_on_target)"
    return (
        sort_within_groups(sides, ["team_id"], _MATCH_ORDER)
        .position("match_number")
        .trailing("recent", "struct(outcome, shots_on_target)", window_size)
        .running_total("season_points", "points", per=["season"])
        .rows()
        .selectExpr(
            "team_id",
            "fixture_id",
            "match_number",
            "season_points",
            "array_join(recent.outcome, '') AS form",
            f"try_divide(aggregate({shots}, 0L, (total, shots) -> total + shots), size({shots})) "
            "AS recent_shots_on_target",
        )
    )


def compute_streaks(matches: DataFrame) -> DataFrame:
    """Compute each team's longest winning, unbeaten and losing streaks, and its current streak.

    Results with a null kickoff are excluded.
    """
    sides = unpivot_result_sides(matches.filter("kickoff IS NOT NULL")).selectExpr(
        "team_id", *_MATCH_ORDER, "outcome", "outcome = 'L' AS beaten"
    )
    outcome_streaks = (
        sort_within_groups(sides, ["team_id"], _MATCH_ORDER)
        .run_number("run", ["outcome"])
        .run_number("spell", ["beaten"])
        .rows()
        .groupBy("team_id", "spell", "run", "outcome")
        .agg(F.expr("count(*) AS length"))
    )
    streak_lengths = outcome_streaks.groupBy("team_id", "spell").agg(
        *exprs(
            "max(if(outcome = 'W', length, 0)) AS winning",
            "sum(if(outcome = 'L', 0, length)) AS unbeaten",
            "max(if(outcome = 'L', length, 0)) AS losing",
            "max(struct(run, outcome, length)) AS latest",
        )
    )
    return streak_lengths.groupBy("team_id").agg(
        *exprs(
            "max(winning) AS longest_winning",
            "max(unbeaten) AS longest_unbeaten",
            "max(losing) AS longest_losing",
            "max(latest).outcome AS current_outcome",
            "max(latest).length AS current_length",
        )
    )
