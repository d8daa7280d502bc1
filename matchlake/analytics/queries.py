"""Analytics queries over a dataset directory."""

from pyspark.sql import DataFrame, SparkSession

from matchlake.analytics import play, rankings, records, spread
from matchlake.marts.queries import team_season_summary, team_summary
from matchlake.sources.dataset import Dataset


def league_standings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute standings per league and season from the latest landed results."""
    return records.compute_standings(Dataset(spark, data_dir).responses)


def home_away_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each team's results at home, away and overall."""
    return records.compute_venue_splits(Dataset(spark, data_dir).matches)


def head_to_head(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the head-to-head record for every pair of teams that has played each other."""
    return records.compute_head_to_head(Dataset(spark, data_dir).matches)


def team_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each team's cumulative season points and rolling five-match form after each match."""
    dataset = Dataset(spark, data_dir)
    return records.compute_form(dataset.matches, dataset.team_stats)


def team_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each team's longest winning, unbeaten and losing streaks, and its current streak."""
    return records.compute_streaks(Dataset(spark, data_dir).matches)


def stats_for_and_against(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare shots, corners and conversion rates for and against each team."""
    dataset = Dataset(spark, data_dir)
    return play.compute_stats_for_and_against(dataset.matches, dataset.team_stats)


def possession_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize match outcomes by possession bucket, at home and away."""
    dataset = Dataset(spark, data_dir)
    return play.count_outcomes_by_possession(dataset.matches, dataset.team_stats)


def metric_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations among the match metrics and goals scored."""
    dataset = Dataset(spark, data_dir)
    return play.compute_correlations(dataset.matches, dataset.team_stats)


def profile_team_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each stored metric with null counts and summary statistics."""
    return spread.profile_metrics(Dataset(spark, data_dir).team_stats)


def metric_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of every metric per season, for chart axes and benchmarks."""
    dataset = Dataset(spark, data_dir)
    return spread.estimate_season_quantiles(dataset.matches, dataset.team_stats)


def unusual_performances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag each team's extreme outliers, which may be exceptional matches or data errors."""
    return spread.find_extreme_outliers(Dataset(spark, data_dir).team_stats)


def season_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten teams per season for each of the six averages."""
    return rankings.rank_season_leaders(team_season_summary(spark, data_dir))


def team_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize the five compared averages to percentile ranks across all teams."""
    return rankings.compute_percentiles(team_summary(spark, data_dir))
