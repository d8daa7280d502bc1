"""Dashboard queries over a dataset directory or a store's published marts."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from matchlake.dashboard import views
from matchlake.marts.build import MATCH_DETAILS, TEAM_SUMMARY, get_mart_table
from matchlake.marts.queries import match_details, team_summary
from matchlake.marts.summary import AVERAGES
from matchlake.sources.dataset import Dataset


def teams_by_possession(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank teams by average possession."""
    summary_df = _load_team_summary(spark, data_dir)
    return views.rank_by_possession(
        summary_df.select("team_name", "matches_with_stats", "avg_possession")
    )


def team_leaderboard(
    spark: SparkSession, data_dir: str, metrics: str | Sequence[str] = AVERAGES
) -> DataFrame:
    """Rank all teams by each requested metric, defaulting to all six averages."""
    return views.leaderboard(_load_team_summary(spark, data_dir), metrics)


def team_picker(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the teams available for comparison, in selector order."""
    return views.build_team_options(_load_team_summary(spark, data_dir))


def match_picker(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the matches in the details mart with their selector labels, newest first."""
    return views.build_match_options(_load_match_details(spark, data_dir))


def matches_by_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all match details with headlines and captions, sorted newest first."""
    return views.sort_by_date(views.with_captions(_load_match_details(spark, data_dir)))


def dashboard_defaults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dashboard defaults: statistics row count, latest match and team pair."""
    return views.build_defaults(
        _load_team_summary(spark, data_dir), _load_match_details(spark, data_dir)
    )


def match_side_by_side(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot match details into home and away chart series."""
    return views.build_chart_series(_load_match_details(spark, data_dir))


def match_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the score line, caption and charted metrics for each match request."""
    requests_df = Dataset(spark, data_dir).view_requests
    return views.answer_match_requests(
        requests_df, _load_match_details(spark, data_dir)
    )


def compare_teams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return both teams' five averages for each comparison request."""
    requests_df = Dataset(spark, data_dir).view_requests
    return views.answer_comparison_requests(
        requests_df, _load_team_summary(spark, data_dir)
    )


def popular_comparisons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most frequently compared team pairs so their results can be precomputed."""
    return views.find_frequent_comparisons(Dataset(spark, data_dir).view_requests)


def _load_team_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    store = Dataset(spark, data_dir).store
    return (
        get_mart_table(store, TEAM_SUMMARY).read()
        if store
        else team_summary(spark, data_dir)
    )


def _load_match_details(spark: SparkSession, data_dir: str) -> DataFrame:
    store = Dataset(spark, data_dir).store
    return (
        get_mart_table(store, MATCH_DETAILS).read()
        if store
        else match_details(spark, data_dir)
    )
