"""Dashboard views built from the team mart (``summary_df``) and details mart (``details_df``).

Names are sorted by code point and matched exactly. An unknown team or fixture returns no rows.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchlake.functions.expressions import (
    unpivot_metrics,
    quoted,
    stack_rows,
    struct_of,
)
from matchlake.functions.labels import caption, headline, selector_label
from matchlake.marts.summary import AVERAGES, COMPARED_AVERAGES
from matchlake.operators.keyed import null_safe_join, union_all
from matchlake.operators.ordered import with_row_number
from matchlake.schemas import SIDES

DEFAULT_METRIC = "avg_possession"
CHARTED_METRICS = (
    "possession",
    "shots_total",
    "shots_on_target",
    "corners",
    "yellow_cards",
)


def rank_by_possession(summary_df: DataFrame) -> DataFrame:
    """Rank teams in the mart's published order: possession descending, nulls first."""
    return with_row_number(
        summary_df, [F.desc_nulls_first("avg_possession"), "team_name"]
    )


def leaderboard(
    summary_df: DataFrame, metrics: str | Sequence[str] = DEFAULT_METRIC
) -> DataFrame:
    """Rank teams by each metric, ascending because the bar chart is drawn bottom to top."""
    metrics = [metrics] if isinstance(metrics, str) else list(metrics)
    if not metrics or not set(metrics) <= set(AVERAGES):
        raise ValueError(
            f"unknown metric in {metrics}; choose from {', '.join(AVERAGES)}"
        )
    unpivoted_df = summary_df.selectExpr("team_name", unpivot_metrics(metrics))
    ranked_df = with_row_number(
        unpivoted_df, [F.asc_nulls_last("value"), "team_name"], ["metric"]
    )
    return ranked_df.selectExpr("metric", "team_name", "value", "position")


def build_team_options(summary_df: DataFrame) -> DataFrame:
    """Return the teams available for comparison, numbered in selector order."""
    return with_row_number(summary_df.select("team_name"), ["team_name"])


def build_match_options(details_df: DataFrame) -> DataFrame:
    """Return the selectable matches with their labels, numbered newest first."""
    labelled_df = details_df.selectExpr(
        "fixture_id", "match_date", f"{selector_label()} AS label"
    )
    return with_row_number(labelled_df, _newest_first())


def build_selectors(summary_df: DataFrame, details_df: DataFrame) -> DataFrame:
    """Return the options and defaults for the ``match``, ``team_a`` and ``team_b`` selectors.

    The defaults are the first match, the first team and the last team, respectively.
    """
    match_options_df = build_match_options(details_df).selectExpr(
        "'match' AS selector",
        "position",
        "label",
        "fixture_id",
        "position = 1 AS is_default",
    )
    selectors_expr = stack_rows(
        ("selector", "is_default"),
        [("'team_a'", "position = 1"), ("'team_b'", "position = teams")],
    )
    team_options_df = (
        build_team_options(summary_df)
        .withColumn("teams", summary_df.selectExpr("count(*)").scalar())
        .selectExpr("position", "team_name AS label", selectors_expr)
    )
    return union_all([match_options_df, team_options_df])


def sort_by_date(details_df: DataFrame) -> DataFrame:
    """Sort matches by date descending, nulls first."""
    return details_df.orderBy(*_newest_first())


def get_latest_match(details_df: DataFrame) -> DataFrame:
    """Return the match view's default match, if any: the latest, with null dates sorted first."""
    return sort_by_date(details_df).limit(1)


def build_defaults(summary_df: DataFrame, details_df: DataFrame) -> DataFrame:
    """Return one row with the statistics row count, latest match and default team pair."""
    match_dates_df = details_df.selectExpr("fixture_id", "match_date")
    latest_match = get_latest_match(match_dates_df).selectExpr("struct(*)").scalar()
    team_defaults_df = summary_df.selectExpr(
        "coalesce(sum(matches_with_stats), 0) AS stat_rows",
        "min(team_name) AS team_a",
        "max(team_name) AS team_b",
    )
    return team_defaults_df.withColumn("latest", latest_match).selectExpr(
        "stat_rows",
        "latest.fixture_id AS latest_fixture_id",
        "latest.match_date AS latest_match_date",
        "team_a",
        "team_b",
    )


def find_match(details_df: DataFrame, fixture_id: int) -> DataFrame:
    """Look up a match by fixture id. The predicate is pushed down to the mart scan."""
    return details_df.filter(f"fixture_id = {fixture_id:d}")


def with_captions(details_df: DataFrame) -> DataFrame:
    """Add the ``headline`` and ``caption`` columns displayed above a match's chart."""
    return details_df.selectExpr(
        "*", f"{headline()} AS headline", f"{caption()} AS caption"
    )


def build_chart_series(details_df: DataFrame) -> DataFrame:
    """Unpivot the charted metrics to one row per match, side and metric."""
    unpivot_expr = stack_rows(
        ("side", "metric", "team_name", "value"),
        [
            (quoted(side), quoted(metric), f"{side}_team", f"double({side}_{metric})")
            for side in SIDES
            for metric in CHARTED_METRICS
        ],
    )
    return details_df.selectExpr("fixture_id", unpivot_expr)


def answer_match_requests(requests_df: DataFrame, details_df: DataFrame) -> DataFrame:
    """Return the captions and the home and away charted metrics for each match request."""
    unpivot_expr = stack_rows(
        ("metric", "home_value", "away_value"),
        [
            (quoted(metric), f"double(home_{metric})", f"double(away_{metric})")
            for metric in CHARTED_METRICS
        ],
    )
    return (
        get_distinct_selections(requests_df, "match", "fixture_id")
        .join(with_captions(details_df), "fixture_id")
        .selectExpr("request_id", "fixture_id", "headline", "caption", unpivot_expr)
        .selectExpr(
            "request_id",
            "metric",
            "fixture_id",
            "headline",
            "caption",
            "home_value",
            "away_value",
        )
    )


def answer_comparison_requests(
    requests_df: DataFrame, summary_df: DataFrame
) -> DataFrame:
    """Return both teams' averages across all their matches for each comparison request."""
    comparisons_df = compare(
        get_distinct_selections(requests_df, "comparison", "team_a", "team_b"),
        summary_df,
    )
    return comparisons_df.selectExpr(
        "request_id", "metric", "team_a", "team_b", "value_a", "value_b"
    )


def compare_pair(summary_df: DataFrame, team_a: str, team_b: str) -> DataFrame:
    """Compare two teams by name. A team can be compared with itself."""
    teams_df = summary_df.filter(F.col("team_name").isin(team_a, team_b))
    pair_df = teams_df.limit(1).select(
        F.lit(team_a).alias("team_a"), F.lit(team_b).alias("team_b")
    )
    return compare(pair_df, teams_df)


def compare(pairs_df: DataFrame, summary_df: DataFrame) -> DataFrame:
    """Join ``team_a`` and ``team_b`` to their averages, returning one row per pair and metric."""
    joined_df = pairs_df
    for suffix in "ab":
        profile_expr = f"{struct_of(COMPARED_AVERAGES)} AS profile_{suffix}"
        profiles_df = summary_df.selectExpr(f"team_name AS team_{suffix}", profile_expr)
        joined_df = null_safe_join(joined_df, profiles_df, [f"team_{suffix}"])
    unpivot_expr = stack_rows(
        ("metric", "value_a", "value_b"),
        [
            (quoted(metric), f"profile_a.{metric}", f"profile_b.{metric}")
            for metric in COMPARED_AVERAGES
        ],
    )
    return joined_df.selectExpr(*pairs_df.columns, unpivot_expr)


def find_frequent_comparisons(
    requests_df: DataFrame, min_percent: int = 1
) -> DataFrame:
    """Return the unordered team pairs that make up at least ``min_percent`` of all comparisons."""
    pair_counts_df = (
        get_distinct_selections(requests_df, "comparison", "team_a", "team_b")
        .selectExpr(
            "least(team_a, team_b) AS team_a", "greatest(team_a, team_b) AS team_b"
        )
        .groupBy("team_a", "team_b")
        .agg(F.expr("count(*) AS requests"))
    )
    total_requests = pair_counts_df.agg(F.sum("requests")).scalar()
    return pair_counts_df.filter(
        F.expr("requests * 100") >= total_requests * min_percent
    )


def get_distinct_selections(
    requests_df: DataFrame, view_name: str, *columns: str
) -> DataFrame:
    """Return a view's requests with no nulls in ``columns``, deduplicating redelivered ones."""
    selections_df = requests_df.filter(f"view_name = {quoted(view_name)}").selectExpr(
        "request_id", *columns
    )
    return selections_df.filter(
        " AND ".join(f"{column} IS NOT NULL" for column in columns)
    ).distinct()


def _newest_first() -> list[Column | str]:
    return [F.desc_nulls_first("match_date"), "fixture_id"]
