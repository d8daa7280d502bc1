"""Model queries over a dataset folder. Artifacts go to scratch space unless a folder is given."""

from pyspark.sql import DataFrame, SparkSession

from matchlake.marts.queries import team_summary
from matchlake.modelling import profiles, ratings, regression
from matchlake.modelling.forecast import forecast_latest_season
from matchlake.modelling.outlook import simulate_season
from matchlake.modelling.strengths import fit_poisson_strengths
from matchlake.sources.dataset import Dataset
from matchlake.sources.scratch import resolve_output_folder
from matchlake.sources.tables import Table


def linked_team_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of the match graph, within which teams are comparable."""
    dataset = Dataset(spark, data_dir)
    return ratings.find_connected_teams(dataset.teams, dataset.matches)


def adjusted_team_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rate all teams by wins and losses, adjusted for the strength of their opponents."""
    return ratings.compute_colley_ratings(Dataset(spark, data_dir).matches)


def monthly_elo(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each team's Elo rating history with monthly updates."""
    return ratings.compute_monthly_elo(Dataset(spark, data_dir).matches)


def attack_defence_strengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a Poisson model of team attack, team defence and home advantage to all results."""
    return fit_poisson_strengths(Dataset(spark, data_dir).matches)


def forecast_outcomes(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Train on earlier seasons and predict match outcome probabilities for the latest season."""
    dataset = Dataset(spark, data_dir)
    output_folder = resolve_output_folder(spark, folder, "forecast")
    return forecast_latest_season(dataset.matches, dataset.team_stats, output_folder)


def season_outlook(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate remaining fixtures and return each team's expected points and title probability."""
    return simulate_season(Dataset(spark, data_dir).responses)


def expected_goals(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Predict expected goals from match statistics to show which teams overperformed."""
    dataset = Dataset(spark, data_dir)
    output_folder = resolve_output_folder(spark, folder, "expected-goals")
    return regression.predict_goals(dataset.matches, dataset.team_stats, output_folder)


def impute_possession(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Impute missing possession values from the team's other match statistics."""
    output_folder = resolve_output_folder(spark, folder, "possession")
    return regression.fill_possession(
        Dataset(spark, data_dir).team_stats, output_folder
    )


def similar_teams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each team's five nearest neighbours by standardized metric averages."""
    return profiles.find_nearest_teams(team_summary(spark, data_dir))


def team_style_clusters(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Cluster teams into four playing styles and write each cluster's size and mean profile."""
    clusters = profiles.cluster_playing_styles(team_summary(spark, data_dir))
    Table(resolve_output_folder(spark, folder, "style-profiles")).replace(
        clusters.profiles
    )
    return clusters.teams
