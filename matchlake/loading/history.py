"""Fixture history as versions with validity intervals (SCD Type 2)."""

from pyspark.sql import DataFrame

from matchlake.functions.expressions import exprs
from matchlake.loading.merges import SOURCE_ORDER
from matchlake.operators.ordered import sort_within_groups
from matchlake.sources.scratch import materialize

TRACKED_COLUMNS = ("kickoff", "status", "home_goals", "away_goals")


def build_fixture_versions(records: DataFrame) -> DataFrame:
    """Create a new version whenever a fixture's kickoff, status or score changes.

    Records are processed in source order, so late-arriving records are sequenced correctly.
    ``valid_to`` is null for the current version.
    """
    snapshots = (
        records.filter("fixture_id IS NOT NULL")
        .selectExpr("fixture_id", *SOURCE_ORDER, *TRACKED_COLUMNS)
        .distinct()
    )
    versions = materialize(
        sort_within_groups(snapshots, ["fixture_id"], SOURCE_ORDER)
        .run_number("version", TRACKED_COLUMNS)
        .rows()
        .groupBy("fixture_id", "version", *TRACKED_COLUMNS)
        .agg(*exprs("min(fetched_at) AS valid_from", "count(*) AS sightings"))
    )
    end_times = versions.filter("version > 1").selectExpr(
        "fixture_id", "version - 1 AS version", "valid_from AS valid_to"
    )
    return versions.join(end_times, ["fixture_id", "version"], "left").selectExpr(
        "fixture_id",
        "int(version) AS version",
        *TRACKED_COLUMNS,
        "valid_from",
        "valid_to",
        "sightings"
    )
