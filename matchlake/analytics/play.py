"""Relationships between team performance metrics and match results."""

from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchlake.analytics.results import (
    OPPOSING_SIDES,
    OUTCOME_COUNTS,
    filter_valid_results,
    join_sides_with_stats,
)
from matchlake.functions.expressions import exprs, quoted, stack_rows, struct_of
from matchlake.marts.staging import join_home_and_away, deduplicate_team_stats
from matchlake.schemas import METRIC_NAMES, FIXTURE_TEAM_KEY

_CHANCE_METRICS = ("shots_total", "shots_on_target", "corners")


def compute_stats_for_and_against(
    matches: DataFrame, team_stats: DataFrame
) -> DataFrame:
    """Aggregate stats for and against each team, over results with statistics for both sides.

    Conversion is goals per shot on target, excluding results where shots on target is null.
    """

    def side_stats_sql(side: str) -> str:
        return struct_of(
            f"{side}_{name} AS {name}" for name in ("goals", *_CHANCE_METRICS)
        )

    def conversion_sql(side: str) -> str:
        goals = f"sum({side}.goals) FILTER (WHERE {side}.shots_on_target IS NOT NULL)"
        return f"try_divide({goals}, sum({side}.shots_on_target))"

    sides_sql = stack_rows(
        ("team_id", "own", "rival"),
        [
            (f"{side}_team_id", side_stats_sql(side), side_stats_sql(opponent))
            for side, opponent in OPPOSING_SIDES
        ],
    )
    return (
        join_home_and_away(
            filter_valid_results(matches),
            deduplicate_team_stats(team_stats, _CHANCE_METRICS),
            FIXTURE_TEAM_KEY,
        )
        .selectExpr(sides_sql)
        .groupBy("team_id")
        .agg(
            *exprs(
                "count(*) AS played",
                "avg(own.shots_total) AS shots_for",
                "avg(rival.shots_total) AS shots_against",
                "avg(own.corners) AS corners_for",
                "avg(rival.corners) AS corners_against",
                f"{conversion_sql('own')} AS conversion_for",
                f"{conversion_sql('rival')} AS conversion_against",
            )
        )
    )


def count_outcomes_by_possession(
    matches: DataFrame, team_stats: DataFrame
) -> DataFrame:
    """Count outcomes by venue and 10-point possession bucket; 100 falls in the 90 bucket."""
    return (
        join_sides_with_stats(matches, team_stats, ["possession"])
        .filter("possession BETWEEN 0 AND 100")
        .groupBy("venue", F.expr("int(least(possession DIV 10, 9) * 10) AS band"))
        .agg(
            *exprs(
                "count(*) AS sides",
                *OUTCOME_COUNTS,
                "count_if(outcome = 'W') / count(*) AS win_rate",
                "avg(goals) AS avg_goals",
            )
        )
    )


def compute_correlations(matches: DataFrame, team_stats: DataFrame) -> DataFrame:
    """Compute pairwise Pearson correlations of the metrics and goals, excluding nulls per pair.

    All coefficients are computed in a single pass, with each task holding a few moments per pair.
    """
    variables = sorted(("goals", *METRIC_NAMES))
    index_pairs = list(combinations(range(len(variables)), 2))
    observations = (
        join_sides_with_stats(matches, team_stats)
        .selectExpr(
            f"array({', '.join(f'double({name})' for name in variables)}) AS figures"
        )
        .selectExpr(
            "figures",
            stack_rows(("a", "b"), [(str(a), str(b)) for a, b in index_pairs]),
        )
        .selectExpr("a", "b", "figures[a] AS x", "figures[b] AS y")
        .filter("x IS NOT NULL AND y IS NOT NULL")
    )
    pearson_sql = "covar_pop(x, y) / sqrt(var_pop(x) * var_pop(y))"
    correlations = observations.groupBy("a", "b").agg(
        *exprs(
            "count(*) AS observations",
            f"CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN {pearson_sql} END AS correlation",
        )
    )
    metric_pairs_sql = stack_rows(
        ("a", "b", "metric_a", "metric_b"),
        [
            (str(a), str(b), quoted(variables[a]), quoted(variables[b]))
            for a, b in index_pairs
        ],
    )
    return (
        matches.sparkSession.sql(f"SELECT {metric_pairs_sql}")
        .join(correlations, ["a", "b"], "left")
        .select("metric_a", "metric_b", "observations", "correlation")
        .fillna({"observations": 0})
    )
