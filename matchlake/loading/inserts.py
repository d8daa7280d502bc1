"""Insert-if-absent loads that keep the first record per key and never update existing rows.

``order_by`` lists the columns that define arrival order. Each function returns the rows it wrote,
including those columns, so callers can trace each row to its source record.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchlake.functions.expressions import stack_rows
from matchlake.functions.values import too_long
from matchlake.operators.conform import conform_fixtures
from matchlake.operators.keyed import (
    first_per_key,
    first_per_new_key,
    union_all,
    unseen,
)
from matchlake.schemas import (
    MATCH_VALUE_COLUMNS,
    METRIC_NAMES,
    FIXTURE_TEAM_KEY,
    SIDES,
    MAX_TEAM_NAME_LENGTH,
)
from matchlake.sources.scratch import materialize
from matchlake.sources.store import Store

RECORD_ORDER = ("record_id",)
LOAD_TIME = "convert_timezone('UTC', localtimestamp())"

REJECTED_TEAMS = "refused_teams"
QUARANTINED_FIXTURES = "fixtures_set_aside"
QUARANTINED_STATS = "stats_set_aside"


def extract_team_records(fixtures: DataFrame, keep_columns: Sequence[str]) -> DataFrame:
    """Unpivot fixtures into teams with a non-null id and name. ``side`` sorts home before away."""
    unpivot_expr = stack_rows(
        ("side", "team_id", "team_name"),
        [
            (str(index), f"{side}_team_id", f"{side}_team")
            for index, side in enumerate(SIDES)
        ],
    )
    return fixtures.selectExpr(*keep_columns, unpivot_expr).filter(
        "team_id IS NOT NULL AND team_name IS NOT NULL"
    )


def get_first_team_names(
    fixtures: DataFrame, order_by: Sequence[str] = RECORD_ORDER
) -> DataFrame:
    """Return each team in the fixture records with its earliest name."""
    return first_per_key(
        extract_team_records(fixtures, order_by), ["team_id"], [*order_by, "side"]
    )


def append_matches(
    store: Store,
    new_records: DataFrame,
    order_by: Sequence[str],
    tag: str | None = None,
) -> DataFrame:
    """Append the first record per fixture, with ``has_stats`` false and the UTC load time."""
    incoming = new_records.selectExpr("fixture_id", *MATCH_VALUE_COLUMNS, *order_by)
    deduplicated = first_per_key(incoming, ["fixture_id"], order_by)
    new_matches = deduplicated.selectExpr(
        "*", "false AS has_stats", f"{LOAD_TIME} AS inserted_at"
    )
    return store.matches.append(new_matches, tag)


def append_team_stats(
    store: Store,
    new_records: DataFrame,
    order_by: Sequence[str],
    tag: str | None = None,
) -> DataFrame:
    """Append the first statistics record per (fixture, team), treating null team ids as equal."""
    deduplicated = first_per_key(
        new_records.selectExpr(*FIXTURE_TEAM_KEY, *METRIC_NAMES, *order_by),
        FIXTURE_TEAM_KEY,
        order_by,
    )
    return store.team_stats.append(
        with_new_stat_ids(store, deduplicated, order_by), tag
    )


def with_new_stat_ids(
    store: Store, df: DataFrame, order_by: Sequence[str]
) -> DataFrame:
    """Assign each new row a unique ``stat_id`` above the stored maximum. Ids may have gaps."""
    stat_id = store.highest_stat_id() + 1 + F.monotonically_increasing_id()
    return df.sortWithinPartitions(*order_by).withColumn("stat_id", stat_id)


def newly_flagged(matches: DataFrame, ids_with_stats: DataFrame) -> DataFrame:
    """Return unflagged matches in ``ids_with_stats`` with ``has_stats`` set. Ids must be unique."""
    unflagged = matches.filter("NOT has_stats").join(ids_with_stats, "fixture_id")
    return unflagged.withColumn("has_stats", F.lit(True))


def update_has_stats_flags(store: Store, *stat_records: DataFrame) -> DataFrame:
    """Set ``has_stats`` on matches with stored or incoming statistics, regardless of team or values."""
    fixture_ids = union_all(
        df.select("fixture_id") for df in (store.team_stats.read(), *stat_records)
    )
    return store.matches.merge(
        newly_flagged(store.matches.read(), fixture_ids.distinct())
    )


def insert_new_teams(
    store: Store, fixtures: DataFrame, order_by: Sequence[str] = RECORD_ORDER
) -> DataFrame:
    """Insert new teams under their earliest name. Report names that are too long or already in use."""
    incoming = extract_team_records(fixtures, order_by)
    name_too_long = too_long("team_name", MAX_TEAM_NAME_LENGTH)
    team_order = [*order_by, "side"]
    existing = store.teams.read()
    candidates = materialize(
        first_per_new_key(
            incoming.filter(f"NOT {name_too_long}"), existing, ["team_id"], team_order
        )
    )
    inserted = store.teams.append(
        first_per_new_key(candidates, existing, ["team_name"], team_order)
    )
    rejected = [
        incoming.filter(name_too_long)
        .distinct()
        .selectExpr("*", "'name_too_long' AS reason"),
        candidates.join(inserted, "team_id", "left_anti").selectExpr(
            "*", "'name_taken' AS reason"
        ),
    ]
    store.reports.add(REJECTED_TEAMS, union_all(rejected))
    return inserted


def load_fixture_records(
    store: Store,
    records: DataFrame,
    order_by: Sequence[str] = RECORD_ORDER,
    tag: str | None = None,
) -> DataFrame:
    """Conform raw fixture records and insert the new ones. Team references are not validated."""
    conformed = conform_fixtures(records).select(
        "fixture_id", *MATCH_VALUE_COLUMNS, *order_by, "has_unfit"
    )
    valid = quarantine_invalid_records(
        store, conformed, order_by, QUARANTINED_FIXTURES, tag
    )
    return append_matches(
        store, unseen(valid, store.matches.near(valid), ["fixture_id"]), order_by, tag
    )


def load_stat_records(
    store: Store,
    conformed: DataFrame,
    order_by: Sequence[str] = RECORD_ORDER,
    tag: str | None = None,
) -> DataFrame:
    """Insert new conformed statistics records. Fixture and team references are not validated."""
    incoming = conformed.select(
        *FIXTURE_TEAM_KEY, *METRIC_NAMES, *order_by, "has_unfit"
    )
    valid = quarantine_invalid_records(
        store, incoming, order_by, QUARANTINED_STATS, tag
    )
    return append_team_stats(
        store,
        unseen(valid, store.team_stats.near(valid), FIXTURE_TEAM_KEY),
        order_by,
        tag,
    )


def quarantine_invalid_records(
    store: Store,
    conformed: DataFrame,
    order_by: Sequence[str],
    report_name: str,
    tag: str | None = None,
) -> DataFrame:
    """Report records with a null fixture id or an invalid value, and return the valid records."""
    reason_expr = "CASE WHEN fixture_id IS NULL THEN 'null_fixture_id' WHEN has_unfit THEN 'unfit_value' END"
    validated = materialize(conformed.selectExpr("*", f"{reason_expr} AS reason"))
    invalid = validated.filter("reason IS NOT NULL").selectExpr(
        *order_by, "fixture_id", "reason"
    )
    store.reports.add(report_name, invalid, tag)
    return validated.filter("reason IS NULL")
