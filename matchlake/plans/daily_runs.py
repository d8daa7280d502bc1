"""The incremental daily refresh, invoked by cron or any other scheduler.

The store tracks which collector runs have been processed. Unlike in a one-off refresh, each run
sees the changes of all earlier runs, so the result does not depend on how runs are split across
invocations. Runs must arrive atomically. A late-arriving run is processed by the next invocation.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchlake.ingest.collector import get_completed_fixtures, filter_finished_listings
from matchlake.loading.loads import Load, opened_loads
from matchlake.operators.concurrency import run_concurrently
from matchlake.operators.keyed import find_existing_keys, find_new_keys, anti_join
from matchlake.operators.ordered import sort_within_groups
from matchlake.plans.refresh import Published, begin_refresh, publish
from matchlake.sources.store import Store
from matchlake.sources.tables import Table

RUN_LOG_SCHEMA = (
    "run_id bigint, already_complete bigint, fixtures_pending bigint, accepted boolean, "
    "matches_added bigint, stats_added bigint"
)

_TAG_PREFIX = "runs_to_"


def run_log(store: Store) -> Table:
    """Return the run log table, which has one row per processed run."""
    return store.state("run_log", RUN_LOG_SCHEMA)


def find_unlogged_loads(store: Store) -> list[Load]:
    """Return the loads of invocations that failed before writing the run log."""
    return opened_loads(store, _TAG_PREFIX, but=run_log(store).tags())


def process_new_runs(store: Store, responses: DataFrame) -> Published | None:
    """Ingest unprocessed runs and publish the marts. This is a no-op if there are none."""
    published = None
    for load in find_unlogged_loads(store):
        published = _finalize_load(load)

    processed_runs = run_log(store).read()
    pending_runs = find_new_keys(responses, processed_runs, ["run_id"])
    min_run_id, max_run_id = pending_runs.selectExpr(
        "min(run_id)", "max(run_id)"
    ).first()
    if min_run_id is None:
        return published
    # The range filter enables file skipping. It only includes processed runs if a run arrived late.
    range_filter = f"run_id BETWEEN {min_run_id} AND {max_run_id}"
    new_responses = responses.filter(range_filter)
    processed_runs = processed_runs.filter(range_filter)
    if not processed_runs.isEmpty():
        new_responses = anti_join(new_responses, processed_runs, ["run_id"])
    return _finalize_load(
        begin_refresh(
            store, new_responses, f"{_TAG_PREFIX}{max_run_id}", skip_complete=True
        )
    )


def _finalize_load(load: Load) -> Published:
    """Finish the load and publish. Log last, so the next invocation resumes after any failure."""
    load.finish()
    published, log_entries = run_concurrently(
        load.store.spark, lambda: publish(load.store), lambda: _build_log_entries(load)
    )
    run_log(load.store).append(log_entries, load.tag)
    run_log(load.store).compact_if_due()
    return published


def _build_log_entries(load: Load) -> DataFrame:
    """Build one log entry per run, based on which run in the load flagged each match."""
    flagged = load.flagged_matches().selectExpr("fixture_id", "batch_id AS flagged_by")
    completed = get_completed_fixtures(load.store.matches.read())
    previously_completed = completed.join(flagged, "fixture_id", "left_anti")
    pending_counts = (
        _pending_at_start(load, previously_completed)
        .join(flagged, "fixture_id", "left")
        .filter("flagged_by IS NULL OR flagged_by >= batch_id")
        .groupBy("batch_id")
        .agg(F.expr("count(*) AS fixtures_pending"))
    )
    return (
        sort_within_groups(
            load.outcome().join(pending_counts, "batch_id", "left"), [], ["batch_id"]
        )
        .running_total("flagged_so_far", "matches_flagged")
        .rows()
        .withColumn("at_start", previously_completed.agg(F.expr("count(*)")).scalar())
        .selectExpr(
            "batch_id AS run_id",
            "at_start + flagged_so_far - matches_flagged AS already_complete",
            "zeroifnull(fixtures_pending) AS fixtures_pending",
            "accepted",
            "matches_added",
            "stats_added",
        )
    )


def _pending_at_start(load: Load, previously_completed: DataFrame) -> DataFrame:
    """Return the fixtures the collector found pending, recomputing them for a resumed load."""
    if load.pending is not None:
        return load.pending
    listed = (
        filter_finished_listings(load.batches.fixtures)
        .select("batch_id", "fixture_id")
        .distinct()
    )
    skipped = find_existing_keys(listed, previously_completed, ["fixture_id"])
    return anti_join(listed, skipped, ["fixture_id"])
