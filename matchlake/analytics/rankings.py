"""Team rankings and percentiles by metric average.

Averages have one decimal place, so their cardinality stays low regardless of the number of teams.
Ranks are computed from the counts per distinct value and joined back to the teams.
"""

from pyspark.sql import DataFrame

from matchlake.functions.expressions import unpivot_metrics
from matchlake.marts.summary import AVERAGES, COMPARED_AVERAGES
from matchlake.operators.keyed import null_safe_join
from matchlake.sources.scratch import materialize


def rank_season_leaders(season_summary: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the top teams per season for each average. Ties share a rank and are all included."""
    metric_values = (
        materialize(season_summary.filter("season IS NOT NULL"))
        .selectExpr(
            "season", "team_name", "matches_with_stats", unpivot_metrics(AVERAGES)
        )
        .filter("value IS NOT NULL")
    )
    join_keys = ("season", "metric", "value")
    rank_window = "PARTITION BY season, metric ORDER BY value DESC"
    top_values = (
        metric_values.groupBy(*join_keys)
        .count()
        .selectExpr("*", f"row_number() OVER ({rank_window}) AS place")
        .filter(f"place <= {top_n:d}")
        .selectExpr(
            *join_keys, f"sum(count) OVER ({rank_window}) - count + 1 AS position"
        )
        .filter(f"position <= {top_n:d}")
    )
    return null_safe_join(metric_values, top_values, join_keys).selectExpr(
        "season",
        "metric",
        "team_name",
        "value",
        "int(position) AS position",
        "matches_with_stats",
    )


def compute_percentiles(summary: DataFrame) -> DataFrame:
    """Return the percentage of teams at or below each team's value for each compared average."""
    metric_values = materialize(summary).selectExpr(
        "team_name", unpivot_metrics(COMPARED_AVERAGES)
    )
    join_keys = ("metric", "value")
    cumulative_count = "sum(count) OVER (PARTITION BY metric ORDER BY value)"
    non_null_count = "sum(count) OVER (PARTITION BY metric)"
    percentiles = (
        metric_values.filter("value IS NOT NULL")
        .groupBy(*join_keys)
        .count()
        .selectExpr(
            *join_keys, f"100 * {cumulative_count} / {non_null_count} AS percentile"
        )
    )
    return null_safe_join(metric_values, percentiles, join_keys, "left")
