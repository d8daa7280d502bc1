"""Monitoring reports over a dataset directory."""

from pyspark.sql import DataFrame, SparkSession

from matchlake.monitoring import calls, coverage
from matchlake.sources.dataset import Dataset


def daily_call_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily API quota usage and call outcomes per league."""
    return calls.aggregate_daily_calls(Dataset(spark, data_dir).responses)


def stats_fetch_attempts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the statistics delivery delay and the number of wasted calls per fixture."""
    return calls.summarize_fetch_attempts(Dataset(spark, data_dir).responses)


def stat_label_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report statistics label usage to detect new, misspelled or no longer populated labels."""
    return calls.summarize_label_usage(Dataset(spark, data_dir).responses)


def backlog_fetch_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Schedule a backfill of missing statistics for finished matches within the daily quota."""
    return coverage.plan_backlog(Dataset(spark, data_dir).matches)


def coverage_by_round(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count finished matches with statistics for both sides, one side or neither."""
    dataset = Dataset(spark, data_dir)
    return coverage.compute_stats_coverage(dataset.matches, dataset.team_stats)


def distinct_offer_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the feed's weekly distinct fixtures and teams, and cumulative distinct fixtures."""
    return coverage.estimate_weekly_distinct_counts(
        Dataset(spark, data_dir).fixture_records
    )
