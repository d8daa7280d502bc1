"""Drift detection between the store, which is first-write-wins, and the latest source data."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchlake.functions.expressions import any_differs, exprs
from matchlake.ingest.responses import get_latest_listings
from matchlake.loading.inserts import extract_team_records
from matchlake.operators.keyed import null_safe_join, union_all
from matchlake.schemas import FINISHED_STATUS
from matchlake.sources.scratch import materialize

_COMPARED_COLUMNS = ("status", "home_goals", "away_goals")


def find_stale_matches(responses: DataFrame, matches: DataFrame) -> DataFrame:
    """Return the stored matches whose status or score differs from their latest listing.

    ``hidden_result`` flags matches that have since finished but are missing from the marts.
    """
    stored = matches.selectExpr(
        "fixture_id", *(f"{name} AS stored_{name}" for name in _COMPARED_COLUMNS)
    )
    latest_listings = get_latest_listings(responses, *_COMPARED_COLUMNS).selectExpr(
        "fixture_id",
        "response_id",
        *(f"{name} AS listed_{name}" for name in _COMPARED_COLUMNS),
    )
    column_pairs = [(f"stored_{name}", f"listed_{name}") for name in _COMPARED_COLUMNS]
    is_newly_finished = f"listed_status <=> '{FINISHED_STATUS}' AND NOT (stored_status <=> '{FINISHED_STATUS}')"
    return (
        stored.join(latest_listings, "fixture_id")
        .filter(any_differs(column_pairs))
        .selectExpr(
            "fixture_id",
            "response_id",
            *(column for pair in column_pairs for column in pair),
            f"{is_newly_finished} AS hidden_result",
        )
    )


def get_known_team_names(fixture_records: DataFrame, teams: DataFrame) -> DataFrame:
    """Return each stored or incoming (team id, name) pair, with ``is_stored`` and ``first_seen``."""
    stored = teams.selectExpr("team_id", "team_name", "true AS stored")
    return (
        union_all([extract_team_records(fixture_records, ["fetched_at"]), stored])
        .groupBy("team_id", "team_name")
        .agg(*exprs("count(stored) > 0 AS is_stored", "min(fetched_at) AS first_seen"))
    )


def find_name_conflicts(fixture_records: DataFrame, teams: DataFrame) -> DataFrame:
    """Find pairs whose id has multiple names (e.g. after a rename) or whose name has multiple ids."""
    pairs = materialize(get_known_team_names(fixture_records, teams))
    with_counts = pairs
    for key, count_col in (("team_id", "names_of_id"), ("team_name", "ids_of_name")):
        duplicate_keys = (
            pairs.groupBy(key)
            .agg(F.expr(f"count(*) AS {count_col}"))
            .filter(f"{count_col} > 1")
        )
        with_counts = null_safe_join(with_counts, duplicate_keys, [key], "left")
    return with_counts.filter(
        "names_of_id IS NOT NULL OR ids_of_name IS NOT NULL"
    ).selectExpr(
        "team_id",
        "team_name",
        "coalesce(names_of_id, 1) AS names_of_id",
        "coalesce(ids_of_name, 1) AS ids_of_name",
        "is_stored",
        "first_seen",
    )
