"""Incremental mart updates that avoid rereading the full history."""

from pyspark.sql import DataFrame

from matchlake.marts.build import MATCH_RESULTS, TEAM_SUMMARY, get_mart_table
from matchlake.marts.matches import build_results_mart
from matchlake.marts.summary import merge_totals, summarize_totals, team_totals
from matchlake.sources.store import Store

_TOTALS_TABLE = "team_totals"


def rebuild_summary(store: Store) -> DataFrame:
    """Recompute and save totals from all stored statistics, then publish and return the team mart."""
    return _publish_totals(store, team_totals(store.team_stats.read()))


def update_summary(store: Store) -> DataFrame:
    """Merge newly loaded statistics into the saved totals, then publish and return the team mart.

    The totals are tagged with the statistics table version they cover, so each load is counted
    exactly once, however often or late this is called. Corrections to existing rows, or compaction
    of unprocessed loads, trigger a full rebuild.
    """
    totals_table = store.state(_TOTALS_TABLE)
    last_version = max(totals_table.tags(), default=None)
    new_stats = store.team_stats.appended_since(last_version) if last_version else None
    if new_stats is None:
        return rebuild_summary(store)
    totals = totals_table.read().unionByName(team_totals(new_stats))
    return _publish_totals(store, merge_totals(totals, ["team_id"]))


def update_results(store: Store, changed_matches: DataFrame) -> DataFrame:
    """Merge changed matches into the results mart and return the changed mart rows.

    Only those rows are written, so the files for all other rows, including entire seasons, are
    untouched. ``change`` is ``added``, ``changed`` or ``removed``; removed rows keep their old values.
    """
    mart = get_mart_table(store, MATCH_RESULTS)
    old_results = mart.read().join(changed_matches, "fixture_id", "left_semi")
    new_results = build_results_mart(store.teams.read(), changed_matches)
    change_expr = "CASE WHEN old IS NULL THEN 'added' WHEN new IS NULL THEN 'removed' ELSE 'changed' END"
    changes = (
        old_results.selectExpr("fixture_id", "struct(*) AS old")
        .join(
            new_results.selectExpr("fixture_id", "struct(*) AS new"),
            "fixture_id",
            "full",
        )
        .filter("NOT (old <=> new)")
        .selectExpr("coalesce(new, old) AS shown", f"{change_expr} AS change")
        .selectExpr("shown.*", "change")
    )
    return mart.merge(changes, remove_if="change = 'removed'")


def _publish_totals(store: Store, totals: DataFrame) -> DataFrame:
    saved_totals = store.state(_TOTALS_TABLE).replace(
        totals, store.team_stats.version()
    )
    return get_mart_table(store, TEAM_SUMMARY).replace(
        summarize_totals(saved_totals, store.teams.read())
    )
