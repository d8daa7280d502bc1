"""Publish a store's staging views and rebuild its marts."""

from pyspark.sql import DataFrame

from matchlake.marts.matches import (
    RESULTS_SCHEMA,
    build_details_mart,
    build_results_mart,
)
from matchlake.marts.staging import stage_matches, stage_team_stats, stage_teams
from matchlake.marts.summary import build_summary_mart
from matchlake.operators.concurrency import run_concurrently
from matchlake.operators.keyed import union_all
from matchlake.sources.store import Store
from matchlake.sources.tables import Table

MATCH_RESULTS, MATCH_DETAILS, TEAM_SUMMARY = MARTS = (
    "match_results",
    "match_details",
    "team_summary",
)

Models = dict[str, DataFrame]


def get_mart_table(store: Store, name: str) -> Table:
    """Return the table for the named mart."""
    if name == MATCH_RESULTS:
        return store.mart(name, RESULTS_SCHEMA, ["fixture_id"])
    return store.mart(name)


def build_staging_views(
    teams: DataFrame, matches: DataFrame, team_stats: DataFrame
) -> Models:
    return {
        "stg_teams": stage_teams(teams),
        "stg_matches": stage_matches(matches),
        "stg_team_stats": stage_team_stats(team_stats),
    }


def read_published_models(store: Store) -> Models:
    """Return the staging views and the most recently built marts."""
    views = build_staging_views(*(table.read() for table in store.tables))
    return {**views, **{name: get_mart_table(store, name).read() for name in MARTS}}


def build_models(store: Store) -> Models:
    """Rebuild the three marts and register all six models as temp views for ``spark.sql``."""
    teams, matches, team_stats = (table.read() for table in store.tables)
    marts = run_concurrently(
        store.spark,
        lambda: get_mart_table(store, MATCH_RESULTS).replace(
            build_results_mart(teams, matches)
        ),
        lambda: get_mart_table(store, MATCH_DETAILS).replace(
            build_details_mart(teams, matches, team_stats)
        ),
        lambda: get_mart_table(store, TEAM_SUMMARY).replace(
            build_summary_mart(teams, team_stats)
        ),
    )
    models = {
        **build_staging_views(teams, matches, team_stats),
        **dict(zip(MARTS, marts)),
    }
    for name, model in models.items():
        model.createOrReplaceTempView(name)
    return models


def describe_models(models: Models) -> DataFrame:
    """Return one row per model with its materialization, row count and column count."""
    return union_all(
        model.selectExpr(
            f"'{name}' AS model",
            f"'{'table' if name in MARTS else 'view'}' AS materialized",
            "count(*) AS row_count",
            f"{len(model.columns)} AS column_count",
        )
        for name, model in models.items()
    )
