"""Staging and mart queries over a dataset folder. Any writes go to a scratch store."""

from pyspark.sql import DataFrame, SparkSession

from matchlake.loading.inserts import load_stat_records
from matchlake.marts import build, incremental, staging, summary
from matchlake.marts.matches import build_details_mart, build_results_mart
from matchlake.operators.conform import conform_metrics
from matchlake.schemas import METRIC_NAMES, FIXTURE_TEAM_KEY
from matchlake.sources.dataset import Dataset
from matchlake.sources.store import Store


def staged_teams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the staging view of team ids and names."""
    return staging.stage_teams(Dataset(spark, data_dir).teams)


def staged_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the staging view of finished matches with their match date."""
    return staging.stage_matches(Dataset(spark, data_dir).matches)


def staged_team_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the staging view of all statistics rows with their fixture and team ids."""
    return staging.stage_team_stats(Dataset(spark, data_dir).team_stats)


def stats_with_team_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the statistics rows that feed the team mart, joined to their team names."""
    dataset = Dataset(spark, data_dir)
    named_stats = summary.with_team_names(dataset.team_stats, dataset.teams)
    return named_stats.selectExpr(
        "stat_id", *FIXTURE_TEAM_KEY, "team_name", *METRIC_NAMES
    )


def match_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each finished match with its team names and winner."""
    dataset = Dataset(spark, data_dir)
    return build_results_mart(dataset.teams, dataset.matches)


def match_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each finished match with its home and away statistics in one row."""
    dataset = Dataset(spark, data_dir)
    return build_details_mart(dataset.teams, dataset.matches, dataset.team_stats)


def team_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each team's metric averages and card totals over all its statistics."""
    dataset = Dataset(spark, data_dir)
    return summary.build_summary_mart(dataset.teams, dataset.team_stats)


def team_season_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each team's metric averages and card totals per season, from finished matches."""
    dataset = Dataset(spark, data_dir)
    return summary.build_season_summary(
        dataset.teams, dataset.matches, dataset.team_stats
    )


def build_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the three staging views, write the three marts and return metadata for all six."""
    return build.describe_models(
        build.build_models(Store.copy_of(Dataset(spark, data_dir)))
    )


def update_team_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the team mart, load the incoming statistics and update the mart incrementally."""
    dataset = Dataset(spark, data_dir)
    store = Store.copy_of(dataset)
    incremental.rebuild_summary(store)
    inserted_stats = load_stat_records(store, conform_metrics(dataset.stat_records))
    counts_by_id = summary.with_team_names(
        inserted_stats.groupBy("team_id").count(), dataset.teams
    )
    counts_by_name = (
        counts_by_id.groupBy("team_name").sum("count").toDF("team_name", "rows_added")
    )
    updated_summary = incremental.update_summary(store)
    return updated_summary.join(counts_by_name, "team_name", "left").fillna(
        {"rows_added": 0}
    )
