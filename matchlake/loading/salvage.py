"""Recovery of valid records from batches that the loader rejected.

Records are validated individually, as if loaded in batch and position order: first the teams from
valid fixtures, then all fixtures, then all statistics. Every step is idempotent and inserts only
missing rows, so an interrupted run can be completed by rerunning it.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from matchlake.functions.expressions import struct_of
from matchlake.ingest.flat import MALFORMED_DOCUMENTS, filter_records
from matchlake.ingest.handoff import flatten_fixture_documents, raw_stats_records
from matchlake.loading import inserts
from matchlake.loading.batches import Batches
from matchlake.loading.loads import load_batches
from matchlake.operators.conform import conform_fixtures, conform_metrics
from matchlake.operators.keyed import first_per_new_key, union_all, unseen
from matchlake.schemas import FIXTURE_NAMES, METRIC_NAMES, FIXTURE_TEAM_KEY, SIDES
from matchlake.sources.scratch import materialize, materialize_all
from matchlake.sources.store import Store
from matchlake.sources.tables import Table

UNFIT = "unfit"
UNKNOWN_REFERENCE = "unknown_reference"
DUPLICATE = "duplicate"
LOADED = "loaded"

_RECORD_ORDER = ("batch_id", "key_pos", "pos")
_RECORD_KEY = ("batch_id", "document", "fixture_key", "pos")
_QUARANTINE_SCHEMA = "batch_id bigint, document string, fixture_key string, pos int, record string, reason string"


def quarantine(store: Store) -> Table:
    """Return the table of unrecoverable records, with their raw values as JSON and the reason."""
    return Table(store.reports.folder / "quarantine", _QUARANTINE_SCHEMA)


def load_and_recover_batches(
    store: Store, fixture_documents: DataFrame, stats_documents: DataFrame
) -> DataFrame:
    """Load the batches, retry the rejected ones, and return each retried record's ``outcome``.

    Outcomes, in order of precedence, are ``unfit``, ``unknown_reference``, ``duplicate`` and
    ``loaded``. The first two go to the ``quarantine`` table. A null or malformed document is
    reported and yields no records, but the other document in its batch is still processed.
    """
    load_result = load_batches(
        store, Batches.from_documents(fixture_documents, stats_documents)
    )
    rejected_ids = load_result.verdicts.filter("NOT accepted").select("batch_id")
    fixtures, stats = materialize_all(
        _parse_fixtures(fixture_documents.join(rejected_ids, "batch_id", "left_semi")),
        _parse_stats(stats_documents.join(rejected_ids, "batch_id", "left_semi")),
    )
    malformed = union_all([fixtures, stats]).filter("error_code IS NOT NULL")
    store.reports.add(
        MALFORMED_DOCUMENTS, malformed.select("batch_id", "document", "error_code")
    )

    outcomes = union_all(
        [
            _recover_fixtures(store, filter_records(fixtures)),
            _recover_stats(store, filter_records(stats)),
        ]
    )
    invalid = outcomes.filter(
        f"outcome IN ('{UNFIT}', '{UNKNOWN_REFERENCE}')"
    ).selectExpr(*_RECORD_KEY, "record", "outcome AS reason")
    quarantine_table = quarantine(store)
    quarantine_table.append(
        unseen(invalid, quarantine_table.read(), [*_RECORD_KEY, "record"])
    )
    return outcomes.select(*_RECORD_KEY, "fixture_id", "outcome")


def _parse_fixtures(documents: DataFrame) -> DataFrame:
    raw = flatten_fixture_documents(documents).selectExpr(
        "*", _raw_record_expr(FIXTURE_NAMES)
    )
    return conform_fixtures(raw).selectExpr(
        "*", "'fixtures' AS document", "'' AS fixture_key", "0 AS key_pos"
    )


def _parse_stats(documents: DataFrame) -> DataFrame:
    record_expr = _raw_record_expr(["team_id", "team_name", *METRIC_NAMES])
    raw = raw_stats_records(documents).selectExpr(
        "*", record_expr, "'statistics' AS document"
    )
    return conform_metrics(raw)


def _raw_record_expr(columns: Sequence[str]) -> str:
    return f"to_json({struct_of(columns)}) AS record"


def _recover_fixtures(store: Store, records: DataFrame) -> DataFrame:
    valid = records.filter("fixture_id IS NOT NULL AND NOT has_unfit")
    inserts.insert_new_teams(store, valid, _RECORD_ORDER)
    team_ids = store.teams.read().select("team_id")
    references = {f"{side}_team_id": team_ids for side in SIDES}
    outcomes = _with_outcome(
        records, references, store.matches.near(valid), ["fixture_id"]
    )
    inserts.append_matches(
        store, outcomes.filter(f"outcome = '{LOADED}'"), _RECORD_ORDER
    )
    return outcomes


def _recover_stats(store: Store, records: DataFrame) -> DataFrame:
    matches = store.matches.near(records)
    references = {
        "team_id": store.teams.read().select("team_id"),
        "fixture_id": matches.select("fixture_id"),
    }
    outcomes = _with_outcome(
        records, references, store.team_stats.near(records), FIXTURE_TEAM_KEY
    )
    new_stats = outcomes.filter(f"outcome = '{LOADED}'")
    # Update flags first: after a restart, statistics already written would count as duplicates.
    store.matches.merge(
        inserts.newly_flagged(matches, new_stats.select("fixture_id").distinct())
    )
    inserts.append_team_stats(store, new_stats, _RECORD_ORDER)
    return outcomes


def _with_outcome(
    records: DataFrame,
    references: Mapping[str, DataFrame],
    existing: DataFrame,
    key_columns: Sequence[str],
) -> DataFrame:
    """Add the ``outcome`` column. ``references`` maps each foreign key column to its valid ids."""
    validated, orphan_conditions = records, []
    for column, ids in references.items():
        lookup = ids.toDF(column).selectExpr(column, f"true AS knows_{column}")
        validated = validated.join(lookup, column, "left")
        orphan_conditions.append(f"({column} IS NOT NULL AND knows_{column} IS NULL)")
    error_expr = (
        f"CASE WHEN has_unfit OR fixture_id IS NULL THEN '{UNFIT}' "
        f"WHEN {' OR '.join(orphan_conditions)} THEN '{UNKNOWN_REFERENCE}' END AS fault"
    )
    validated = materialize(validated.selectExpr(*records.columns, error_expr))
    valid = validated.filter("fault IS NULL").select(*key_columns, *_RECORD_ORDER)
    new_records = first_per_new_key(
        valid, existing, key_columns, _RECORD_ORDER
    ).selectExpr(*_RECORD_ORDER, f"'{LOADED}' AS taken")
    return materialize(
        validated.join(new_records, list(_RECORD_ORDER), "left").selectExpr(
            *records.columns, f"coalesce(fault, taken, '{DUPLICATE}') AS outcome"
        )
    )
