"""Streaming ingestion jobs. Their state lives in the store's tables, so it never needs eviction."""

from pyspark.sql import DataFrame

from matchlake.functions.expressions import exprs
from matchlake.ingest.collector import (
    LANDING_ORDER,
    get_completed_fixtures,
    first_answers,
    filter_finished_listings,
    report_unusable_statistics,
)
from matchlake.ingest.flat import UNUSABLE_LISTINGS, report_unusable_responses
from matchlake.ingest.responses import flatten_listings
from matchlake.loading.batches import Batches
from matchlake.loading.inserts import load_fixture_records, load_stat_records
from matchlake.loading.loads import load_batches
from matchlake.operators.concurrency import run_concurrently
from matchlake.operators.conform import conform_metrics
from matchlake.operators.keyed import (
    filter_to_incoming_keys,
    union_all,
    find_new_keys,
    semi_join,
)
from matchlake.schemas import METRICS_SCHEMA
from matchlake.sources.scratch import materialize
from matchlake.sources.store import FIXTURE_SHARD_EXPR, Store
from matchlake.sources.tables import Table
from matchlake.streaming.inbox import run_available_now

_FIXTURE_KEY = ["fixture_id"]
_STAGED_STATS_SCHEMA = (
    f"fixture_id bigint, team_id bigint, response_id bigint, pos int, {METRICS_SCHEMA}, "
    "has_unfit boolean"
)


def get_stats_staging_tables(store: Store) -> tuple[Table, Table]:
    """Return the ``stats`` stream's state tables: pending fixtures and first stats responses."""
    return (
        store.state("pending_fixtures", "fixture_id bigint", shard=FIXTURE_SHARD_EXPR),
        store.state("first_answers", _STAGED_STATS_SCHEMA, shard=FIXTURE_SHARD_EXPR),
    )


def load_arriving_batches(store: Store, handoff_batches: DataFrame) -> None:
    """Load each hand-off batch atomically. Batches are expected in ``batch_id`` order."""

    def process_batch(batch_df: DataFrame, tag: str) -> None:
        load_batches(store, Batches.from_table(batch_df), tag)

    run_available_now(handoff_batches, store, "batches", process_batch)


def ingest_arriving_matches(store: Store, responses: DataFrame) -> None:
    """Insert newly listed fixtures into the matches table. Existing rows are never updated."""

    def process_batch(batch_df: DataFrame, tag: str) -> None:
        listings_df = report_unusable_responses(
            flatten_listings(batch_df), store.reports, UNUSABLE_LISTINGS, tag
        )
        load_fixture_records(store, listings_df, LANDING_ORDER, tag)

    run_available_now(responses, store, "matches", process_batch, [store.matches])


def ingest_arriving_stats(store: Store, responses: DataFrame) -> None:
    """Load the first statistics response for each pending fixture.

    Fixtures and statistics can arrive in either order, so both are staged and then joined.
    """
    pending_table, stats_table = get_stats_staging_tables(store)

    def stage_pending_fixtures(fixtures_df: DataFrame, tag: str) -> DataFrame:
        return pending_table.append(
            fixtures_df.filter("newly_pending").select(_FIXTURE_KEY), tag
        )

    def stage_first_stats(
        batch_df: DataFrame, fixtures_df: DataFrame, tag: str
    ) -> DataFrame:
        report_unusable_statistics(batch_df, store.reports, tag)
        first_stats_df = first_answers(
            batch_df, _FIXTURE_KEY, fixtures_df.filter("unanswered")
        )
        return stats_table.append(conform_metrics(first_stats_df), tag)

    def find_fixtures_to_stage(
        finished_df: DataFrame, requested_df: DataFrame
    ) -> DataFrame:
        """Return the incomplete fixtures that are ``newly_pending`` or ``unanswered``."""
        incoming_df = union_all(
            [
                _flag_fixtures(finished_df, "listed"),
                _flag_fixtures(requested_df, "called"),
            ]
        )
        incomplete_df = find_new_keys(
            incoming_df,
            get_completed_fixtures(store.matches.near(incoming_df)),
            _FIXTURE_KEY,
        )
        staged_df = union_all(
            [
                _flag_fixtures(pending_table.near(finished_df), "pending"),
                _flag_fixtures(stats_table.near(requested_df), "answered"),
            ]
        )
        flagged_dfs = [
            incoming_df,
            _flag_fixtures(incomplete_df, "incomplete"),
            filter_to_incoming_keys(staged_df, incoming_df, _FIXTURE_KEY),
        ]
        flag_exprs = exprs(
            "any(incomplete) AND any(listed) AND count(pending) = 0 AS newly_pending",
            "any(incomplete) AND any(called) AND count(answered) = 0 AS unanswered",
        )
        return (
            union_all(flagged_dfs)
            .groupBy(_FIXTURE_KEY)
            .agg(*flag_exprs)
            .filter("newly_pending OR unanswered")
        )

    def process_batch(batch_df: DataFrame, tag: str) -> None:
        is_retry = tag in pending_table.tags() | stats_table.tags()
        listings_df = report_unusable_responses(
            flatten_listings(batch_df), store.reports, UNUSABLE_LISTINGS, tag
        )
        finished_df = (
            filter_finished_listings(listings_df).select(_FIXTURE_KEY).distinct()
        )
        # Micro-batches get no column pruning, so materialize to avoid rereading response bodies.
        requested_df = materialize(batch_df.select(_FIXTURE_KEY).dropna())
        fixtures_df = materialize(find_fixtures_to_stage(finished_df, requested_df))
        staged_dfs = run_concurrently(
            store.spark,
            lambda: stage_pending_fixtures(fixtures_df, tag),
            lambda: stage_first_stats(batch_df, fixtures_df, tag),
        )
        # Fixtures staged by a failed attempt drop out of fixtures_df, but still need to be loaded.
        affected_df = (
            union_all(df.select(_FIXTURE_KEY) for df in staged_dfs)
            if is_retry
            else fixtures_df
        )
        stats_df = filter_to_incoming_keys(
            stats_table.near(affected_df), affected_df, _FIXTURE_KEY
        )
        pending_df = filter_to_incoming_keys(
            pending_table.near(affected_df), affected_df, _FIXTURE_KEY
        )
        matched_df = semi_join(stats_df, pending_df, _FIXTURE_KEY)
        load_stat_records(store, matched_df, LANDING_ORDER, tag)

    run_available_now(
        responses,
        store,
        "stats",
        process_batch,
        [store.team_stats, pending_table, stats_table],
    )


def _flag_fixtures(rows: DataFrame, flag_column: str) -> DataFrame:
    return rows.selectExpr(*_FIXTURE_KEY, f"true AS {flag_column}")
