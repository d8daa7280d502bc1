"""Mart tables maintained incrementally by streaming jobs."""

from pyspark.sql import DataFrame

from matchlake.functions.expressions import exprs, struct_of
from matchlake.loading.inserts import RECORD_ORDER, load_stat_records
from matchlake.loading.merges import SOURCE_ORDER
from matchlake.marts.incremental import update_summary
from matchlake.marts.staging import join_home_and_away
from matchlake.monitoring.calls import aggregate_hourly_calls
from matchlake.operators.concurrency import run_concurrently
from matchlake.operators.conform import conform_metrics
from matchlake.operators.keyed import (
    filter_to_incoming_keys,
    first_per_new_key,
    union_all,
    anti_join,
)
from matchlake.schemas import FINISHED_STATUS, FIXTURE_TEAM_KEY
from matchlake.sources.scratch import materialize
from matchlake.sources.store import FIXTURE_SHARD_EXPR, Store
from matchlake.sources.tables import Table
from matchlake.streaming.inbox import run_available_now

_RESULT_COLUMNS = ("home_team_id", "away_team_id", "home_goals", "away_goals")
_RESULT_SCHEMA = "fixture_id bigint, home_team_id bigint, away_team_id bigint, home_goals int, away_goals int"
_TEAM_STATS_COLUMNS = ("team_id", "possession", "shots_on_target")
_TEAM_STATS_SCHEMA = (
    "fixture_id bigint, team_id bigint, possession decimal(5,2), shots_on_target int"
)


def scoreboard(store: Store) -> Table:
    schema = (
        "fixture_id bigint, record_id bigint, fetched_at timestamp_ntz, status string, "
        "home_goals int, away_goals int, first_finished_at timestamp_ntz"
    )
    return store.mart("scoreboard", schema, ["fixture_id"], FIXTURE_SHARD_EXPR)


def hourly_calls(store: Store) -> Table:
    schema = (
        "hour_start timestamp_ntz, endpoint string, calls bigint, failures bigint, "
        "over_quota bigint, body_bytes bigint"
    )
    return store.mart("hourly_calls", schema, ["hour_start", "endpoint"])


def complete_matches(store: Store) -> Table:
    schema = (
        f"{_RESULT_SCHEMA}, home_possession decimal(5,2), away_possession decimal(5,2), "
        "home_shots_on_target int, away_shots_on_target int"
    )
    return store.mart("complete_matches", schema, ["fixture_id"], FIXTURE_SHARD_EXPR)


def get_match_sides_staging_tables(store: Store) -> tuple[Table, Table]:
    """Return the state tables for each fixture's first final result and first stats per team."""
    return (
        store.state(
            "first_results", _RESULT_SCHEMA, ["fixture_id"], FIXTURE_SHARD_EXPR
        ),
        store.state(
            "first_sides", _TEAM_STATS_SCHEMA, FIXTURE_TEAM_KEY, FIXTURE_SHARD_EXPR
        ),
    )


def update_scoreboard(store: Store, fixture_records: DataFrame) -> None:
    """Upsert each fixture's latest status and score, handling out-of-order records."""
    state_struct = struct_of([*SOURCE_ORDER, "status", "home_goals", "away_goals"])
    latest_df = (
        fixture_records.filter("fixture_id IS NOT NULL")
        .groupBy("fixture_id")
        .agg(
            *exprs(
                f"max({state_struct}) AS newest",
                f"min(if(status = '{FINISHED_STATUS}', fetched_at, NULL)) AS first_finished_at",
            )
        )
        .selectExpr("fixture_id", "newest.*", "first_finished_at")
    )
    _merge_updates(latest_df, store, "scoreboard", scoreboard(store))


def update_hourly_calls(store: Store, responses: DataFrame) -> None:
    """Upsert hourly API call metrics per endpoint. Late calls count in their event-time hour."""
    _merge_updates(
        aggregate_hourly_calls(responses), store, "hourly_calls", hourly_calls(store)
    )


def update_live_summary(store: Store, stat_records: DataFrame) -> None:
    """Load incoming statistics for known teams and update the team summary mart."""

    def process_batch(batch_df: DataFrame, tag: str) -> None:
        matched_df = batch_df.join(store.teams.read(), "team_id", "left_semi")
        load_stat_records(store, conform_metrics(matched_df), tag=tag)
        update_summary(store)

    run_available_now(stat_records, store, "summary", process_batch, [store.team_stats])


def emit_complete_matches(
    store: Store, fixture_records: DataFrame, stat_records: DataFrame
) -> None:
    """Append each match once, as soon as its result and both teams' statistics have arrived."""
    results_table, stats_table = get_match_sides_staging_tables(store)
    output_table = complete_matches(store)

    def stage_new_records(table: Table, df: DataFrame, tag: str) -> DataFrame:
        inserted_df = table.append(
            first_per_new_key(df, table.near(df), table.key, RECORD_ORDER), tag
        )
        return inserted_df.select("fixture_id")

    def process_batch(batch_df: DataFrame, tag: str) -> None:
        id_columns = ("record_id", "fixture_id")
        new_results_df = batch_df.filter("team_id IS NULL").selectExpr(
            *id_columns, *_RESULT_COLUMNS
        )
        new_stats_df = batch_df.filter("team_id IS NOT NULL").selectExpr(
            *id_columns, *_TEAM_STATS_COLUMNS
        )
        affected_df = union_all(
            run_concurrently(
                store.spark,
                lambda: stage_new_records(results_table, new_results_df, tag),
                lambda: stage_new_records(stats_table, new_stats_df, tag),
            )
        )
        results_df, stats_df, emitted_df = (
            filter_to_incoming_keys(
                table.near(affected_df), affected_df, ["fixture_id"]
            )
            for table in (results_table, stats_table, output_table)
        )
        pending_df = anti_join(results_df, emitted_df, ["fixture_id"])
        output_table.append(
            join_home_and_away(pending_df, stats_df, FIXTURE_TEAM_KEY), tag
        )

    finished_df = fixture_records.filter(f"status = '{FINISHED_STATUS}'")
    team_stats_df = stat_records.filter("team_id IS NOT NULL")
    combined_df = union_all(
        [
            finished_df.selectExpr("record_id", "fixture_id", *_RESULT_COLUMNS),
            conform_metrics(
                team_stats_df.selectExpr(
                    "record_id", "fixture_id", *_TEAM_STATS_COLUMNS
                )
            ),
        ]
    )
    tables = [results_table, stats_table, output_table]
    run_available_now(
        combined_df.filter("fixture_id IS NOT NULL"),
        store,
        "complete_matches",
        process_batch,
        tables,
    )


def _merge_updates(
    aggregated_df: DataFrame, store: Store, job_name: str, table: Table
) -> None:
    """Upsert the updated rows of a streaming aggregation into ``table``."""

    def process_batch(batch_df: DataFrame, tag: str) -> None:
        if tag in table.tags():
            # Already merged, but Spark commits streaming state only if the batch is evaluated.
            materialize(batch_df)
        else:
            table.merge(batch_df, tag)

    run_available_now(aggregated_df, store, job_name, process_batch, [table], "update")
