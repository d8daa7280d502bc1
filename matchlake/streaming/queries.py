"""Entry points that run the streaming jobs against a dataset directory.

Each replays full tables into a scratch store in several deliveries, stopping the stream and
restarting it from its checkpoint between deliveries.
"""

from pyspark.sql import DataFrame, SparkSession

from matchlake.marts.build import TEAM_SUMMARY, get_mart_table
from matchlake.schemas import MATCH_VALUE_COLUMNS, METRIC_NAMES, FIXTURE_TEAM_KEY
from matchlake.sources.dataset import Dataset
from matchlake.sources.store import Store
from matchlake.sources.tables import Table
from matchlake.streaming import live, loads
from matchlake.streaming.replay import replay


def stream_load_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load hand-off batches as they arrive, and return the inserted statistics rows."""
    dataset = Dataset(spark, data_dir)
    store = Store.copy_of(dataset)
    replay(loads.load_arriving_batches, store, dataset, "handoff_batches")
    return _read_streamed_rows(store.team_stats, "batch_id").select(
        *FIXTURE_TEAM_KEY, "batch_id", *METRIC_NAMES
    )


def stream_ingest_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest new fixtures from API responses, and return the rows inserted into matches."""
    dataset = Dataset(spark, data_dir)
    store = Store.copy_of(dataset)
    replay(loads.ingest_arriving_matches, store, dataset, "api_responses")
    inserted_df = _read_streamed_rows(store.matches, "response_id")
    return inserted_df.select("fixture_id", *MATCH_VALUE_COLUMNS, "response_id")


def stream_ingest_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest statistics for pending fixtures from API responses, and return the inserted rows."""
    dataset = Dataset(spark, data_dir)
    store = Store.copy_of(dataset)
    replay(loads.ingest_arriving_stats, store, dataset, "api_responses")
    inserted_df = _read_streamed_rows(store.team_stats, "response_id")
    return inserted_df.select(*FIXTURE_TEAM_KEY, "response_id", *METRIC_NAMES)


def stream_fixture_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a live scoreboard with the latest status and score of each fixture."""
    store = Store.in_scratch(spark)
    replay(live.update_scoreboard, store, Dataset(spark, data_dir), "fixture_records")
    return live.scoreboard(store).read()


def stream_team_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain team averages over incoming statistics, deduplicated by fixture and team."""
    dataset = Dataset(spark, data_dir)
    store = Store.in_scratch(spark)
    dataset.copy_into(store.teams, "raw_teams")
    replay(live.update_live_summary, store, dataset, "stat_records")
    return get_mart_table(store, TEAM_SUMMARY).read()


def stream_match_sides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join two streams to emit each match once its result and both teams' statistics arrive."""
    store = Store.in_scratch(spark)
    dataset = Dataset(spark, data_dir)
    replay(
        live.emit_complete_matches, store, dataset, "fixture_records", "stat_records"
    )
    return live.complete_matches(store).read()


def stream_call_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain hourly API call metrics for monitoring the collector's health."""
    store = Store.in_scratch(spark)
    replay(live.update_hourly_calls, store, Dataset(spark, data_dir), "api_responses")
    return live.hourly_calls(store).read()


def _read_streamed_rows(table: Table, source_id_column: str) -> DataFrame:
    """Read the rows written by micro-batches, including their source ID for lineage."""
    return table.written(table.tags(), f"{table.schema}, {source_id_column} bigint")
