"""Entity resolution of team ids into clubs.

The source renames teams, changes spellings and occasionally issues a new id for an existing team.
Distinct clubs can also share a name, so a name match only makes an id a duplicate candidate. A
replacement id starts where the old one ends, so two ids are not merged if they played each other,
were scheduled for different fixtures at the same time, or have overlapping activity periods, based
on the finished matches exclusive to each. If these rules reject most candidates in a cluster, its
names are treated as placeholders and none of its ids are merged.

Each id is compared only with the highest-priority id for each of its names, so a very common name
produces just one edge per id.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchlake.functions.expressions import exprs, stack_rows
from matchlake.functions.names import normalize_name
from matchlake.loading.batches import Batches
from matchlake.marts.summary import summarize_totals, team_totals
from matchlake.operators.components import connected_components
from matchlake.operators.keyed import (
    filter_to_incoming_keys,
    first_per_key,
    null_safe_join,
    union_all,
    semi_join,
)
from matchlake.quality.reconciliation import get_known_team_names
from matchlake.schemas import FINISHED_STATUS, SIDES, MAX_TEAM_NAME_LENGTH
from matchlake.sources.scratch import materialize


def resolve_clubs(
    teams: DataFrame, matches: DataFrame, fixture_records: DataFrame
) -> DataFrame:
    """Return one row per named team id, with its ``club_id``, ``club_name`` and ``resolution``.

    A club takes the id and earliest name of its canonical member, preferring stored teams, then the
    team with the most fixtures. Club names are unique and fit the store's length limit.
    ``resolution`` is ``merged``, ``namesake`` (same name but not merged) or ``own_club``.
    The fixture records must be conformed.
    """
    names = materialize(get_known_team_names(fixture_records, teams))
    shared_names = materialize(_find_shared_normalized_names(names))
    appearances = materialize(
        filter_to_incoming_keys(
            _get_team_appearances(matches, fixture_records), shared_names, ["team_id"]
        ).distinct()
    )
    ranked_teams = materialize(_with_seniority(names, appearances))
    candidates = shared_names.join(
        ranked_teams.select("team_id", "seniority"), "team_id"
    )
    clusters = materialize(_cluster_by_name(candidates))
    resolved = materialize(
        ranked_teams.join(
            _resolve_duplicate_candidates(clusters, appearances), "team_id", "left"
        ).selectExpr(
            "team_id",
            "team_name",
            "seniority",
            "if(resolution = 'merged', club_id, team_id) AS club_id",
            "coalesce(resolution, 'own_club') AS resolution",
        )
    )
    with_club_names = null_safe_join(
        resolved,
        _assign_unique_club_names(resolved.filter("club_id = team_id")),
        ["club_id"],
    )
    return with_club_names.selectExpr(
        "team_id", "team_name", "club_id", "club_name", "resolution"
    )


def map_to_club_ids(df: DataFrame, clubs: DataFrame, *id_columns: str) -> DataFrame:
    """Replace team ids with club ids to combine each club's history. Unknown ids are unchanged."""
    columns = df.columns
    merged = clubs.filter("club_id <> team_id")
    for column in id_columns:
        df = (
            df.join(
                merged.selectExpr(f"team_id AS {column}", "club_id"), column, "left"
            )
            .withColumn(column, F.coalesce("club_id", column))
            .drop("club_id")
        )
    return df.selectExpr(*columns)


def build_club_summary_mart(clubs: DataFrame, team_stats: DataFrame) -> DataFrame:
    """Build the team summary mart with one row per club."""
    names = clubs.filter("club_id = team_id").selectExpr(
        "team_id", "club_name AS team_name"
    )
    totals = map_to_club_ids(team_totals(team_stats), clubs, "team_id")
    return summarize_totals(totals, names).withColumnRenamed("team_name", "club_name")


def map_records_to_clubs(fixture_records: DataFrame, clubs: DataFrame) -> DataFrame:
    """Map the home and away teams to their club's id and name to avoid name conflicts."""
    records = fixture_records
    for side in SIDES:
        id_col = f"{side}_team_id"
        name_col = f"{side}_team"
        club_lookup = clubs.selectExpr(f"team_id AS {id_col}", "club_id", "club_name")
        replacements = {
            id_col: F.coalesce("club_id", id_col),
            name_col: F.coalesce("club_name", name_col),
        }
        records = records.join(club_lookup, id_col, "left").withColumns(replacements)
        records = records.selectExpr(*fixture_records.columns)
    return records


def map_batches_to_clubs(
    batches: Batches, teams: DataFrame, matches: DataFrame
) -> Batches:
    """Map new teams to clubs, so that no batch is rejected because of a new team's name."""
    fixtures = materialize(batches.fixtures)
    # Use the batch id as a proxy for the time its names were fetched.
    records = fixtures.withColumnRenamed("batch_id", "fetched_at")
    # Leave stored ids unchanged, or their existing statistics would be loaded again.
    clubs = materialize(
        resolve_clubs(teams, matches, records).join(teams, "team_id", "left_anti")
    )
    stats = map_to_club_ids(batches.stats, clubs, "team_id")
    return Batches(map_records_to_clubs(fixtures, clubs), stats)


def _find_shared_normalized_names(names: DataFrame) -> DataFrame:
    """Return the (team id, normalized name) pairs whose name is shared by multiple ids."""
    normalized = materialize(
        names.select(
            "team_id", normalize_name("team_name").alias("spelling")
        ).distinct()
    )
    shared_names = (
        normalized.groupBy("spelling").count().filter("count > 1 AND spelling <> ''")
    )
    return semi_join(normalized, shared_names, ["spelling"])


def _get_team_appearances(matches: DataFrame, fixture_records: DataFrame) -> DataFrame:
    unpivot_expr = stack_rows(
        ("team_id", "opponent_id"),
        [("home_team_id", "away_team_id"), ("away_team_id", "home_team_id")],
    )
    return union_all(
        df.selectExpr(
            "fixture_id",
            "kickoff",
            f"status = '{FINISHED_STATUS}' AS played",
            unpivot_expr,
        )
        for df in (matches, fixture_records)
    )


def _with_seniority(names: DataFrame, appearances: DataFrame) -> DataFrame:
    """Return each id with its preferred name and ``seniority``, where lower values take priority.

    The stored name is preferred, then the earliest name within the length limit.
    """
    is_too_long = f"length(team_name) > {MAX_TEAM_NAME_LENGTH}"
    name_order = ["NOT is_stored", is_too_long, "first_seen", "team_name"]
    fixture_counts = appearances.groupBy("team_id").agg(
        F.expr("count(DISTINCT fixture_id) AS fixtures")
    )
    return (
        first_per_key(names, ["team_id"], name_order)
        .join(fixture_counts, "team_id", "left")
        .selectExpr(
            "team_id",
            "team_name",
            "struct(NOT is_stored AS is_new, -zeroifnull(fixtures) AS fewer, team_id) AS seniority",
        )
    )


def _cluster_by_name(candidates: DataFrame) -> DataFrame:
    """Cluster ids by shared names, using each cluster's highest-priority id as ``club_id``."""
    representatives = candidates.groupBy("spelling").agg(
        F.expr("min(team_id) AS holder_id")
    )
    edges = null_safe_join(candidates, representatives, ["spelling"]).select(
        "team_id", "holder_id"
    )
    components = (
        candidates.select("team_id", "seniority")
        .distinct()
        .join(connected_components(edges).toDF("team_id", "root"), "team_id", "left")
        .selectExpr("team_id", "seniority", "coalesce(root, team_id) AS root")
    )
    canonical_ids = components.groupBy("root").agg(
        F.expr("min(seniority).team_id AS club_id")
    )
    return null_safe_join(components, canonical_ids, ["root"]).drop("root")


def _resolve_duplicate_candidates(
    clusters: DataFrame, appearances: DataFrame
) -> DataFrame:
    """Return each non-canonical id with its cluster's ``club_id`` and its ``resolution``."""
    conflicts = _find_conflicting_candidates(clusters, appearances).selectExpr(
        "team_id", "true AS clashes"
    )
    candidates = materialize(
        clusters.filter("team_id <> club_id").join(conflicts, "team_id", "left")
    )
    cluster_flags = candidates.groupBy("club_id").agg(
        F.expr("2 * count(clashes) > count(*) AS most_clash")
    )
    return null_safe_join(candidates, cluster_flags, ["club_id"]).selectExpr(
        "team_id",
        "club_id",
        "if(clashes OR most_clash, 'namesake', 'merged') AS resolution",
    )


def _find_conflicting_candidates(
    clusters: DataFrame, appearances: DataFrame
) -> DataFrame:
    """Find ids that played against, or concurrently with, a higher-priority id in their cluster."""
    cluster_appearances = materialize(appearances.join(clusters, "team_id"))
    opponents = clusters.selectExpr(
        "club_id", "team_id AS opponent_id", "seniority AS rival"
    )
    head_to_head = cluster_appearances.join(
        opponents, ["club_id", "opponent_id"]
    ).filter("rival < seniority")
    join_keys = ["club_id", "kickoff"]
    scheduled = cluster_appearances.filter("kickoff IS NOT NULL")
    first_per_kickoff = first_per_key(
        scheduled.selectExpr(
            *join_keys, "seniority AS rival", "fixture_id AS rival_fixture_id"
        ),
        join_keys,
        ["rival", "rival_fixture_id"],
    )
    double_booked = null_safe_join(scheduled, first_per_kickoff, join_keys).filter(
        "rival < seniority AND rival_fixture_id <> fixture_id"
    )
    conflicts = (
        head_to_head,
        double_booked,
        _find_overlapping_activity(scheduled.filter("played")),
    )
    return union_all(df.select("team_id") for df in conflicts).distinct()


def _find_overlapping_activity(finished_appearances: DataFrame) -> DataFrame:
    """Find ids whose activity period overlaps that of their cluster's top-priority id for a year.

    Fixtures that the source lists under two ids of the same cluster count for neither.
    """
    exclusive_matches = (
        finished_appearances.groupBy("club_id", "fixture_id")
        .agg(
            *exprs(
                "min(team_id) = max(team_id) AS is_own",
                "min(seniority) AS seniority",
                "max(kickoff) AS kickoff",
            )
        )
        .filter("is_own")
    )
    periods = (
        exclusive_matches.groupBy("club_id", "seniority")
        .agg(*exprs("min(kickoff) AS since", "max(kickoff) AS until"))
        .selectExpr("*", "explode(sequence(year(since), year(until))) AS year")
    )
    join_keys = ["club_id", "year"]
    reference_periods = periods.groupBy(*join_keys).agg(
        F.expr("min(struct(seniority, since, until)) AS senior")
    )
    return (
        null_safe_join(periods, reference_periods, join_keys)
        .filter(
            "senior.seniority < seniority AND since < senior.until AND senior.since < until"
        )
        .select("seniority.team_id")
    )


def _assign_unique_club_names(canonical_teams: DataFrame) -> DataFrame:
    """Disambiguate shared names by appending the club id for all but the highest-priority club."""
    name_owners = canonical_teams.groupBy("team_name").agg(
        F.expr("min(seniority).team_id AS owner_id")
    )
    suffix = "concat(' #', club_id)"
    return null_safe_join(canonical_teams, name_owners, ["team_name"]).selectExpr(
        "club_id",
        f"if(club_id = owner_id AND length(team_name) <= {MAX_TEAM_NAME_LENGTH}, team_name, "
        f"concat(left(team_name, {MAX_TEAM_NAME_LENGTH} - length({suffix})), {suffix})) AS club_name",
    )
