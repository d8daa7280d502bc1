"""Data quality checks over a dataset folder."""

from pyspark.sql import DataFrame, SparkSession

from matchlake.marts.build import build_models
from matchlake.operators.conform import conform_fixtures
from matchlake.operators.keyed import union_all
from matchlake.quality import reconciliation
from matchlake.quality.clubs import build_club_summary_mart, resolve_clubs
from matchlake.sources.dataset import Dataset
from matchlake.sources.store import Store


def stale_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find matches whose stored status or score differs from the latest source data."""
    dataset = Dataset(spark, data_dir)
    return reconciliation.find_stale_matches(dataset.responses, dataset.matches)


def team_name_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find team renames that the loader ignores and duplicate names that make it fail."""
    dataset = Dataset(spark, data_dir)
    return reconciliation.find_name_conflicts(dataset.fixture_records, dataset.teams)


def resolve_duplicate_teams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve team ids into clubs, each with a canonical id and a unique name."""
    dataset = Dataset(spark, data_dir)
    return resolve_clubs(
        dataset.teams, dataset.matches, conform_fixtures(dataset.fixture_records)
    )


def club_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the team summary mart per club, aggregating statistics across its team ids."""
    clubs = resolve_duplicate_teams(spark, data_dir)
    return build_club_summary_mart(clubs, Dataset(spark, data_dir).team_stats)
