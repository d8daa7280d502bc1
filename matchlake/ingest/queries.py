"""Ingest jobs that read a dataset folder and write their output to scratch space."""

from pyspark.sql import DataFrame, SparkSession

from matchlake.functions.values import match_date, parse_kickoff
from matchlake.ingest import collector, responses
from matchlake.ingest.compaction import drop_consecutive_duplicates
from matchlake.ingest.flat import (
    UNUSABLE_LISTINGS,
    UNUSABLE_STATISTICS,
    filter_records,
    report_malformed_documents,
    report_unusable_responses,
)
from matchlake.operators.conform import conform_metrics
from matchlake.schemas import FIXTURE_NAMES, METRIC_NAMES
from matchlake.sources.dataset import Dataset
from matchlake.sources.reports import Reports
from matchlake.sources.scratch import resolve_output_folder
from matchlake.sources.tables import Table

DEFAULT_LEAGUE = 39
DEFAULT_SEASON = 2024

_TEAM_RECORD_COLUMNS = ("team_id", "team_name", *METRIC_NAMES)


def classify_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each API call as a success or a quota, network, server or payload failure."""
    classified = responses.classify(Dataset(spark, data_dir).responses)
    return classified.selectExpr(
        "response_id", "endpoint", "ok", "error_code", "element_count"
    )


def parse_fixture_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten all listings into one record per listed fixture, and report unusable responses."""
    flattened = responses.flatten_listings(Dataset(spark, data_dir).responses)
    return report_unusable_responses(
        flattened, Reports.in_scratch(spark), UNUSABLE_LISTINGS
    ).selectExpr(
        "response_id",
        "pos",
        *FIXTURE_NAMES,
        f"{match_date(parse_kickoff('kickoff'))} AS match_date",
    )


def league_season_fixtures(
    spark: SparkSession,
    data_dir: str,
    league_id: int = DEFAULT_LEAGUE,
    season: int = DEFAULT_SEASON,
    round_label: str | None = None,
) -> DataFrame:
    """List the fixtures for a league and season, optionally filtered to one round."""
    raw_responses = Dataset(spark, data_dir).responses
    listings = responses.get_league_fixtures(
        raw_responses, league_id, season, round_label
    )
    return listings.selectExpr("response_id", "pos", *FIXTURE_NAMES)


def explode_stat_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode raw statistics into rows of label, metric and numeric value."""
    return responses.parse_stat_values(Dataset(spark, data_dir).responses)


def pivot_team_stats(
    spark: SparkSession, data_dir: str, fixture_id: int | None = None
) -> DataFrame:
    """Pivot each team's labelled values into the 12 typed metrics, for one or all fixtures."""
    team_stats = responses.parse_team_statistics(
        Dataset(spark, data_dir).responses, fixture_id
    )
    return report_unusable_responses(
        team_stats, Reports.in_scratch(spark), UNUSABLE_STATISTICS
    ).selectExpr(
        "response_id",
        "pos AS team_pos",
        "fixture_id",
        *_TEAM_RECORD_COLUMNS,
        "has_unfit",
    )


def fixture_statistics(
    spark: SparkSession,
    data_dir: str,
    fixture_id: int | None = None,
    folder: str | None = None,
) -> DataFrame:
    """Return the latest team statistics from the source, for one or all fixtures.

    Fixtures with no usable, non-empty response are reported, in ``folder`` if one is given.
    """
    reports = Reports(resolve_output_folder(spark, folder, "reports"))
    latest_stats = responses.get_latest_statistics(
        Dataset(spark, data_dir).responses, reports, fixture_id
    )
    return latest_stats.selectExpr(
        "fixture_id", "pos AS team_pos", "response_id", *_TEAM_RECORD_COLUMNS
    )


def completed_fixture_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the stored matches that already have statistics, which the collector skips."""
    return collector.get_completed_fixtures(
        Dataset(spark, data_dir).table_or_empty("raw_matches")
    )


def pending_fixtures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the finished fixtures that still need statistics, to avoid redundant API calls."""
    dataset = Dataset(spark, data_dir)
    listings = responses.extract_listed_fixtures(dataset.responses)
    return collector.find_pending(listings, dataset.table_or_empty("raw_matches"))


def collect_pending_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first statistics ingested for each pending fixture, across all runs."""
    raw_responses = Dataset(spark, data_dir).responses
    pending = pending_fixtures(spark, data_dir)
    first_stats = conform_metrics(
        collector.first_answers(raw_responses, ["fixture_id"], pending)
    )
    return first_stats.selectExpr(
        "fixture_id", "pos AS team_pos", "response_id", *_TEAM_RECORD_COLUMNS
    )


def compact_responses(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Write a landing table without failed calls or consecutive duplicate responses."""
    landing_table = Table(resolve_output_folder(spark, folder, "landing"))
    compacted = landing_table.replace(
        drop_consecutive_duplicates(Dataset(spark, data_dir).responses)
    )
    return compacted.selectExpr("response_id", "endpoint", "copies", "last_response_id")


def _deduplicate(records: DataFrame) -> DataFrame:
    """Deduplicate redelivered records by batch ID and record ID."""
    return records.dropDuplicates(["batch_id", "record_id"])
