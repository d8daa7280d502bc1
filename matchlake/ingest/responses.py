"""Parse the raw API responses in the landing table.

A response is *usable* if its status is 200 and its body is one complete JSON object. Its *elements*
are the objects in the body's ``response`` list.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchlake.functions.documents import (
    evaluate_once,
    variant_to_text,
    parse_json_strict,
)
from matchlake.functions.expressions import quoted
from matchlake.functions.values import clean_number, cast_to_double
from matchlake.ingest.flat import filter_records
from matchlake.operators.conform import conform_metrics
from matchlake.operators.keyed import last_per_key
from matchlake.schemas import (
    FIXTURE_FIELDS,
    FIXTURES_ENDPOINT,
    METRICS,
    STATISTICS_ENDPOINT,
)
from matchlake.sources.reports import Reports
from matchlake.sources.scratch import materialize

UNANSWERED_FIXTURES = "unanswered_fixtures"

# Error codes for failures that are not reported as a plain HTTP status.
QUOTA_EXCEEDED = "quota_depasse"
RETRIES_EXHAUSTED = "max_tentatives_atteint"
MALFORMED_BODY = "malformed_body"

_TEAM_SCHEMA = "struct<id: bigint, name: string>"
_LISTING_SCHEMA = (
    "struct<fixture: struct<id: bigint, date: string, status: struct<short: string>>, "
    f"league: struct<round: string, season: int>, teams: struct<home: {_TEAM_SCHEMA}, away: {_TEAM_SCHEMA}>, "
    "goals: struct<home: int, away: int>>"
)
_TEAM_STATISTICS_SCHEMA = f"struct<team: {_TEAM_SCHEMA}, statistics: array<struct<type: string, value: variant>>>"
_ANY_OBJECT_SCHEMA = "struct<>"

_CALL_COLUMNS = ("response_id", "run_id", "fetched_at", "error_code")
_POSITION_EXPR = "if(element IS NULL, NULL, place) AS pos"


def parse_bodies(responses: DataFrame, element_schema: str) -> DataFrame:
    """Add ``elements`` and ``error_code``. A body is parsed only if its status is 200."""
    strict_parse = parse_json_strict(
        "body", f"struct<response: array<{element_schema}>>"
    )
    # Any complete JSON object is usable, so fall back to per-entry parsing on a schema mismatch.
    fallback_parse = (
        f"CASE WHEN {parse_json_strict('body', _ANY_OBJECT_SCHEMA)} IS NOT NULL THEN named_struct("
        "'response', transform(from_json(body, 'response array<string>').response, entry -> "
        f"if(startswith(entry, '{{'), from_json(entry, '{element_schema}'), NULL))) END"
    )
    payload = f"CASE WHEN http_status = 200 THEN coalesce({strict_parse}, {fallback_parse}) END"
    error_code = (
        f"CASE WHEN http_status IS NULL THEN '{RETRIES_EXHAUSTED}' "
        f"WHEN http_status = 429 THEN '{QUOTA_EXCEEDED}' "
        "WHEN http_status <> 200 THEN CAST(http_status AS string) "
        f"WHEN payload IS NULL THEN '{MALFORMED_BODY}' END"
    )
    parsed = responses.selectExpr("*", f"{evaluate_once(payload)} AS payload")
    return parsed.selectExpr(
        "* EXCEPT (payload)",
        "payload.response AS elements",
        f"{error_code} AS error_code",
    )


def classify(responses: DataFrame) -> DataFrame:
    """Add ``ok``, ``error_code`` and ``element_count``; only usable responses keep their body."""
    return parse_bodies(responses, _ANY_OBJECT_SCHEMA).selectExpr(
        "* EXCEPT (body, elements)",
        "error_code IS NULL AS ok",
        "if(error_code IS NULL, coalesce(array_size(elements), 0), NULL) AS element_count",
        "if(error_code IS NULL, body, NULL) AS body",
    )


def filter_league_responses(
    responses: DataFrame,
    league_id: int | None,
    season: int | None,
    round_label: str | None = None,
) -> DataFrame:
    """Keep the responses for a league and season that may list the round. None disables a filter."""
    filtered = responses
    for column, value in (("league_id", league_id), ("season", season)):
        if value is not None:
            filtered = filtered.filter(f"{column} = {value:d}")
    if not round_label:
        return filtered
    return filtered.filter(
        f"round_label IS NULL OR round_label IN ('', {quoted(round_label)})"
    )


def flatten_listings(responses: DataFrame) -> DataFrame:
    """Flatten fixtures responses into the 11 fixture fields, leaving strings unmodified."""
    return _elements(responses, FIXTURES_ENDPOINT, _LISTING_SCHEMA).selectExpr(
        *_CALL_COLUMNS,
        _POSITION_EXPR,
        "league_id",
        "season AS requested_season",
        *(f"element.{field.path} AS {field.name}" for field in FIXTURE_FIELDS),
    )


def extract_listed_fixtures(responses: DataFrame) -> DataFrame:
    """Return one record per fixture in each usable listing."""
    return filter_records(flatten_listings(responses))


def get_league_fixtures(
    responses: DataFrame, league_id: int, season: int, round_label: str | None = None
) -> DataFrame:
    """Return the fixtures listed for a league and season. An empty round label selects all rounds."""
    listings = extract_listed_fixtures(
        filter_league_responses(responses, league_id, season, round_label)
    )
    return (
        listings.filter(F.col("round_label") == round_label)
        if round_label
        else listings
    )


def get_latest_listings(responses: DataFrame, *columns: str) -> DataFrame:
    """Return the latest listing for each fixture, by fetch time rather than ingestion order."""
    order_by = ("fetched_at", "response_id", "pos")
    listings = extract_listed_fixtures(responses).filter("fixture_id IS NOT NULL")
    return last_per_key(
        listings.selectExpr("fixture_id", *order_by, *columns), ["fixture_id"], order_by
    )


def flatten_statistics(responses: DataFrame) -> DataFrame:
    """Flatten statistics responses into one record per team, with the metrics as JSON values.

    Each metric takes the last value whose label matches exactly, even if null. No shuffle is needed.
    """
    teams = _explode_team_elements(responses).selectExpr(
        "* EXCEPT (pairs)",
        "reverse(pairs.type) AS labels",
        "reverse(pairs.value) AS figures",
    )
    return teams.selectExpr(
        "* EXCEPT (labels, figures)",
        *(
            f"get(figures, int(array_position(labels, {quoted(label)})) - 1) AS {name}"
            for name, label, _, _ in METRICS
        ),
    )


def parse_team_statistics(
    responses: DataFrame, fixture_id: int | None = None
) -> DataFrame:
    """Apply ``flatten_statistics`` and cast the metrics to their types, for one or all fixtures."""
    if fixture_id is not None:
        responses = responses.filter(f"fixture_id = {fixture_id:d}")
    return conform_metrics(flatten_statistics(responses))


def get_latest_statistics(
    responses: DataFrame, reports: Reports, fixture_id: int | None = None
) -> DataFrame:
    """Return the ``parse_team_statistics`` records of each fixture's latest response, by fetch time.

    Only usable responses with elements are considered. Requested fixtures with no such response
    are reported.
    """
    team_stats = materialize(
        parse_team_statistics(responses.filter("fixture_id IS NOT NULL"), fixture_id)
    )
    latest_id_expr = "max_by(response_id, struct(fetched_at, response_id)) FILTER (WHERE pos IS NOT NULL)"
    latest_ids = materialize(
        team_stats.groupBy("fixture_id").agg(F.expr(f"{latest_id_expr} AS response_id"))
    )
    reports.add(
        UNANSWERED_FIXTURES,
        latest_ids.filter("response_id IS NULL").select("fixture_id"),
    )
    return filter_records(team_stats).join(latest_ids, "response_id", "left_semi")


def explode_label_pairs(responses: DataFrame) -> DataFrame:
    """Return one row per label and raw value. A team with none keeps a row with a null ``stat_pos``."""
    label_to_metric_cases = " ".join(
        f"WHEN {quoted(m.label)} THEN '{m.name}'" for m in METRICS
    )
    return (
        filter_records(_explode_team_elements(responses))
        .selectExpr("* EXCEPT (pairs)", "posexplode_outer(pairs) AS (stat_pos, pair)")
        .selectExpr(
            "* EXCEPT (pair)",
            "pair.type AS label",
            f"CASE pair.type {label_to_metric_cases} END AS metric",
            f"{variant_to_text('pair.value')} AS raw_value",
        )
    )


def parse_stat_values(responses: DataFrame) -> DataFrame:
    """Return the label-value pairs with values cast to double, without rounding or validation."""
    cleaned = explode_label_pairs(responses).selectExpr(
        "*", f"{clean_number('raw_value')} AS cleaned"
    )
    return cleaned.selectExpr(
        "response_id",
        "pos AS team_pos",
        "stat_pos",
        "fixture_id",
        "team_id",
        "team_name",
        "label",
        "metric",
        f"{cast_to_double('cleaned')} AS value",
    )


def _elements(responses: DataFrame, endpoint: str, element_schema: str) -> DataFrame:
    parsed = parse_bodies(responses.filter(f"endpoint = '{endpoint}'"), element_schema)
    return parsed.selectExpr(
        "* EXCEPT (body, elements)", "posexplode_outer(elements) AS (place, element)"
    )


def _explode_team_elements(responses: DataFrame) -> DataFrame:
    """Return one row per team. ``fixture_id`` comes from the request, as the payload omits it."""
    return _elements(
        responses, STATISTICS_ENDPOINT, _TEAM_STATISTICS_SCHEMA
    ).selectExpr(
        *_CALL_COLUMNS,
        _POSITION_EXPR,
        "fixture_id",
        "element.team.id AS team_id",
        "element.team.name AS team_name",
        "element.statistics AS pairs",
    )
