"""Collect each run's listed fixtures, pending fixtures and fetched statistics.

A fixture is *pending* if the source lists it as finished and the store has no statistics for it.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchlake.functions.expressions import exprs
from matchlake.functions.values import clean_number
from matchlake.ingest.flat import (
    UNUSABLE_LISTINGS,
    UNUSABLE_STATISTICS,
    filter_records,
    report_unusable_responses,
)
from matchlake.ingest.handoff import fixture_entries, stats_entries
from matchlake.ingest.responses import classify, flatten_listings, flatten_statistics
from matchlake.operators.concurrency import run_concurrently
from matchlake.operators.keyed import first_per_key, hint_shuffle_if_large, union_all
from matchlake.schemas import FINISHED_STATUS, METRIC_NAMES, STATISTICS_ENDPOINT
from matchlake.sources.handoff_folder import FIXTURES, STATS, HandoffFolder
from matchlake.sources.reports import Reports
from matchlake.sources.scratch import materialize

LANDING_ORDER = ("response_id", "pos")


def get_completed_fixtures(matches: DataFrame) -> DataFrame:
    """Return the IDs of stored matches that have statistics and need no further API calls."""
    return matches.filter("has_stats").select("fixture_id")


def filter_finished_listings(listings: DataFrame) -> DataFrame:
    return listings.filter(f"status = '{FINISHED_STATUS}' AND fixture_id IS NOT NULL")


def find_pending(listings: DataFrame, matches: DataFrame) -> DataFrame:
    """Return one row per pending fixture, with the first response that listed it as finished."""
    finished = filter_finished_listings(listings).selectExpr(
        "fixture_id", "response_id", "league_id"
    )
    return (
        first_per_key(finished, ["fixture_id"], ["response_id"])
        .join(matches.selectExpr("fixture_id", "has_stats"), "fixture_id", "left")
        .filter("has_stats IS NOT TRUE")
        .selectExpr(
            "fixture_id",
            "response_id AS first_response_id",
            "league_id",
            "has_stats IS NOT NULL AS is_stored",
        )
    )


def first_answers(
    responses: DataFrame, key_columns: Sequence[str], target_keys: DataFrame
) -> DataFrame:
    """Return the team records from the first non-empty response for each key in ``target_keys``.

    Bodies for other keys are not parsed, and each task shuffles only its own first response per key.
    """
    team_records = filter_records(
        flatten_statistics(responses.join(target_keys, list(key_columns), "left_semi"))
    )
    rank_expr = f"rank() OVER (PARTITION BY {', '.join(key_columns)} ORDER BY response_id) AS arrival"
    return team_records.selectExpr("*", rank_expr).filter("arrival = 1").drop("arrival")


def report_unusable_statistics(
    responses: DataFrame, reports: Reports, tag: str | None
) -> None:
    """Report unusable statistics responses without extracting records from the usable ones."""
    unusable = classify(responses.filter(f"endpoint = '{STATISTICS_ENDPOINT}'")).filter(
        "NOT ok"
    )
    reports.add(
        UNUSABLE_STATISTICS, unusable.select("response_id", "run_id", "error_code"), tag
    )


@dataclass(frozen=True)
class CollectionResult:
    """Batches produced by collector runs, with the run ID as ``batch_id``.

    ``batches`` has one row per run. It and ``pending`` are materialized, so they are cheap to reuse.
    """

    batches: DataFrame
    fixtures: DataFrame
    pending: DataFrame
    team_records: DataFrame

    def counts(self, matches: DataFrame) -> DataFrame:
        """Return fixture and team record counts for each run, including failed runs."""
        collected = self.team_records.groupBy("batch_id", "fixture_id").count()
        events = union_all(
            [
                self.batches,
                self.fixtures.selectExpr("batch_id", "true AS seen"),
                self.pending.selectExpr("batch_id", "true AS pending"),
                collected.selectExpr("batch_id", "count AS records"),
            ]
        )
        already_complete = (
            get_completed_fixtures(matches).agg(F.expr("count(*)")).scalar()
        )
        return (
            events.groupBy(F.expr("batch_id AS run_id"))
            .agg(
                *exprs(
                    "count(seen) AS fixtures_seen",
                    "count(pending) AS fixtures_pending",
                    "count(records) AS fixtures_collected",
                    "coalesce(sum(records), 0) AS team_records",
                )
            )
            .withColumn("already_complete", already_complete)
        )

    def hand_off(self, folder: HandoffFolder) -> None:
        """Write each run's fixtures and stats documents. A run whose calls failed gets empty ones."""
        team_records = self.team_records.selectExpr(
            f"* EXCEPT ({', '.join(METRIC_NAMES)})",
            *(f"{_strip_percent_sign(name)} AS {name}" for name in METRIC_NAMES),
        )
        fixtures = fixture_entries(self.fixtures, LANDING_ORDER, self.batches)
        stats = stats_entries(team_records, LANDING_ORDER, self.batches)
        folder.write({FIXTURES: fixtures, STATS: stats})


def collect_runs(
    responses: DataFrame,
    lookup_matches: Callable[[DataFrame], DataFrame],
    reports: Reports,
    tag: str | None = None,
) -> CollectionResult:
    """Build one batch per run from its usable responses, and report the unusable ones.

    A batch holds every fixture the run listed, and its first statistics for each pending fixture.
    ``lookup_matches`` returns the stored matches that may correspond to the given fixtures.
    """
    listings, runs, _ = run_concurrently(
        responses.sparkSession,
        lambda: report_unusable_responses(
            flatten_listings(responses), reports, UNUSABLE_LISTINGS, tag
        ),
        lambda: materialize(responses.select("run_id").distinct()),
        lambda: report_unusable_statistics(responses, reports, tag),
    )
    finished = filter_finished_listings(listings).select("run_id", "fixture_id")
    completed = get_completed_fixtures(lookup_matches(finished))
    pending = materialize(
        finished.distinct().join(completed, "fixture_id", "left_anti")
    )
    team_records = first_answers(
        responses, ["run_id", "fixture_id"], hint_shuffle_if_large(pending)
    )
    run_dfs = (runs, listings, pending, team_records)
    return CollectionResult(
        *(df.withColumnRenamed("run_id", "batch_id") for df in run_dfs)
    )


def _strip_percent_sign(value: str) -> str:
    """Build SQL that converts text ending in ``%`` to an exact JSON number or null.

    Other values are unchanged.
    """
    text = f"CAST({value} AS string)"
    json_number = rf"regexp_replace({clean_number(text)}, r'\A *\+?(-?)0*(?=\d)', '$1')"
    return f"if(endswith({text}, '%'), parse_json({json_number}), {value})"
