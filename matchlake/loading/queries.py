"""Loads and merges over a dataset folder. Each works on a scratch copy of the raw tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from matchlake.loading import inserts
from matchlake.loading.history import build_fixture_versions
from matchlake.loading.salvage import load_and_recover_batches
from matchlake.marts.staging import deduplicate_team_stats
from matchlake.operators.conform import conform_fixtures, conform_metrics
from matchlake.schemas import (
    FIXTURE_NAMES,
    MATCH_VALUE_COLUMNS,
    METRIC_NAMES,
    FIXTURE_TEAM_KEY,
)
from matchlake.sources.dataset import Dataset
from matchlake.sources.folders import Folder
from matchlake.sources.store import Store

_MATCH_COLUMNS = ("fixture_id", *MATCH_VALUE_COLUMNS, "has_stats")


def conform_fixture_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast incoming fixture records to the store's types and flag those with invalid values."""
    conformed = conform_fixtures(Dataset(spark, data_dir).fixture_records)
    return conformed.selectExpr("record_id", *FIXTURE_NAMES, "has_unfit").distinct()


def conform_stat_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast incoming statistics records to the store's types and flag those with invalid values."""
    conformed = conform_metrics(Dataset(spark, data_dir).stat_records)
    return conformed.selectExpr(
        "record_id", *FIXTURE_TEAM_KEY, *METRIC_NAMES, "has_unfit"
    ).distinct()


def extract_teams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each team in the incoming fixtures with its earliest name."""
    return inserts.get_first_team_names(Dataset(spark, data_dir).fixture_records).drop(
        "side"
    )


def load_teams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert new teams from the incoming fixtures and return the teams table."""
    dataset = Dataset(spark, data_dir)
    store = Store.copy_of(dataset)
    existing = store.teams.read()
    inserted = inserts.insert_new_teams(store, dataset.fixture_records)
    return _union_with_new_flag(existing, inserted, ["team_id", "team_name"])


def load_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert new fixtures without updating existing matches, and return the matches table."""
    dataset = Dataset(spark, data_dir)
    store = Store.copy_of(dataset)
    existing = store.matches.read()
    return _union_with_new_flag(
        existing,
        inserts.load_fixture_records(store, dataset.fixture_records),
        _MATCH_COLUMNS,
    )


def load_team_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert statistics for new (fixture, team) pairs and return the inserted rows."""
    dataset = Dataset(spark, data_dir)
    inserted = inserts.load_stat_records(
        Store.copy_of(dataset), conform_metrics(dataset.stat_records)
    )
    return inserted.selectExpr(*FIXTURE_TEAM_KEY, "record_id", *METRIC_NAMES)


def flag_matches_with_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update ``has_stats`` so that completed matches are never fetched again."""
    dataset = Dataset(spark, data_dir)
    store = Store.copy_of(dataset)
    flagged = inserts.update_has_stats_flags(store, dataset.stat_records)
    return (
        store.matches.read()
        .join(flagged.selectExpr("fixture_id", "true AS flagged"), "fixture_id", "left")
        .selectExpr("fixture_id", "has_stats", "flagged IS NOT NULL AS newly_flagged")
    )


def fixture_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every version of each fixture's kickoff, status and score, with its validity interval."""
    versions = build_fixture_versions(Dataset(spark, data_dir).fixture_records)
    return Store.in_scratch(spark).mart("fixture_history").replace(versions)


def _union_with_new_flag(
    existing: DataFrame, inserted: DataFrame, columns: Sequence[str]
) -> DataFrame:
    existing_with_flag = existing.selectExpr(*columns, "false AS is_new")
    return existing_with_flag.unionByName(
        inserted.selectExpr(*columns, "true AS is_new")
    )


def _with_change_type(
    table: DataFrame, changes: DataFrame, key_columns: Sequence[str]
) -> DataFrame:
    joined = table.join(
        changes.selectExpr(*key_columns, "change"), list(key_columns), "left"
    )
    return joined.fillna({"change": "unchanged"})
