"""The team mart: metric averages and card totals.

Statistics are pre-aggregated into *totals*, the sums and counts per team id. Totals are additive,
so each task shuffles one row per team, and saved totals can be updated incrementally.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from matchlake.functions.averages import exact_sum, rounded_mean
from matchlake.functions.expressions import exprs
from matchlake.marts.staging import stage_matches, stage_teams
from matchlake.schemas import METRICS

AVERAGED_METRICS = (
    "possession",
    "shots_total",
    "shots_on_target",
    "corners",
    "passes_accurate",
    "pass_accuracy",
)
SUMMED_METRICS = ("yellow_cards", "red_cards")

AVERAGES = tuple(f"avg_{name}" for name in AVERAGED_METRICS)
COMPARED_AVERAGES = tuple(name for name in AVERAGES if name != "avg_passes_accurate")

_METRIC_TYPES = {metric.name: metric.sql_type for metric in METRICS}
_TOTAL_AGGREGATES = {
    "stat_rows": "count(*)",
    **{
        f"sum_{name}": exact_sum(name, _METRIC_TYPES[name])
        for name in AVERAGED_METRICS + SUMMED_METRICS
    },
    **{f"count_{name}": f"count({name})" for name in AVERAGED_METRICS},
}


def with_team_names(df: DataFrame, teams: DataFrame) -> DataFrame:
    """Add ``team_name``, dropping rows with a null or unmatched ``team_id``."""
    return df.join(stage_teams(teams), "team_id")


def team_totals(team_stats: DataFrame, group_keys: Sequence[str] = ()) -> DataFrame:
    """Aggregate statistics into sums and counts by ``group_keys`` and team id."""
    agg_exprs = (f"{expr} AS {name}" for name, expr in _TOTAL_AGGREGATES.items())
    return team_stats.groupBy(*group_keys, "team_id").agg(*exprs(*agg_exprs))


def merge_totals(totals: DataFrame, group_keys: Sequence[str]) -> DataFrame:
    """Sum partial totals by ``group_keys``."""
    sum_exprs = (f"sum({name}) AS {name}" for name in _TOTAL_AGGREGATES)
    return totals.groupBy(*group_keys).agg(*exprs(*sum_exprs))


def summarize_totals(
    totals: DataFrame, teams: DataFrame, group_keys: Sequence[str] = ()
) -> DataFrame:
    """Compute mart rows from totals. A mean or sum is null if it has no non-null inputs."""
    return merge_totals(
        with_team_names(totals, teams), [*group_keys, "team_name"]
    ).selectExpr(
        *group_keys,
        "team_name",
        "stat_rows AS matches_with_stats",
        *(
            f"{rounded_mean('sum_' + name, 'count_' + name)} AS avg_{name}"
            for name in AVERAGED_METRICS
        ),
        *(f"sum_{name} AS total_{name}" for name in SUMMED_METRICS),
    )


def build_summary_mart(teams: DataFrame, team_stats: DataFrame) -> DataFrame:
    """Aggregate all statistics by team name, regardless of season or match status."""
    return summarize_totals(team_totals(team_stats), teams)


def build_season_summary(
    teams: DataFrame, matches: DataFrame, team_stats: DataFrame
) -> DataFrame:
    """Aggregate statistics by season and team name, for finished matches only."""
    fixture_seasons = stage_matches(matches).selectExpr("fixture_id", "season")
    totals = team_totals(team_stats.join(fixture_seasons, "fixture_id"), ["season"])
    return summarize_totals(totals, teams, ["season"])
