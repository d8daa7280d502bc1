"""Schemas and field definitions for the data that the library reads and stores."""

from typing import NamedTuple

PERCENTAGE_TYPE = "decimal(5,2)"
COUNTER_TYPE = "int"

FINISHED_STATUS = "FT"
FIXTURES_ENDPOINT = "fixtures"
STATISTICS_ENDPOINT = "fixtures/statistics"

# Maximum string lengths accepted by the store, in code points.
MAX_TEAM_NAME_LENGTH = 150
MAX_STATUS_LENGTH = 10
MAX_ROUND_LABEL_LENGTH = 50


class Metric(NamedTuple):
    """Definition of a per-team match statistic."""

    name: str
    label: str
    handoff_key: str
    sql_type: str


class FixtureField(NamedTuple):
    """Definition of a field in a flattened fixture record."""

    name: str
    path: str
    handoff_key: str
    sql_type: str


# Column, label in a statistics response, key in a hand-off document and stored type.
METRICS = (
    Metric("possession", "Ball Possession", "possession", PERCENTAGE_TYPE),
    Metric("shots_total", "Total Shots", "tirs_total", COUNTER_TYPE),
    Metric("shots_on_target", "Shots on Goal", "tirs_cadres", COUNTER_TYPE),
    Metric("shots_off_target", "Shots off Goal", "tirs_non_cadres", COUNTER_TYPE),
    Metric("shots_blocked", "Blocked Shots", "tirs_bloques", COUNTER_TYPE),
    Metric("corners", "Corner Kicks", "corners", COUNTER_TYPE),
    Metric("fouls", "Fouls", "fautes", COUNTER_TYPE),
    Metric("yellow_cards", "Yellow Cards", "cartons_jaunes", COUNTER_TYPE),
    Metric("red_cards", "Red Cards", "cartons_rouges", COUNTER_TYPE),
    Metric("passes_total", "Total passes", "passes_total", COUNTER_TYPE),
    Metric("passes_accurate", "Passes accurate", "passes_reussies", COUNTER_TYPE),
    Metric("pass_accuracy", "Passes %", "precision_passes", PERCENTAGE_TYPE),
)
METRIC_NAMES = tuple(metric.name for metric in METRICS)

# Column, path in a fixtures response, key in a hand-off document and source type.
FIXTURE_FIELDS = (
    FixtureField("fixture_id", "fixture.id", "fixture_id", "bigint"),
    FixtureField("kickoff", "fixture.date", "date", "string"),
    FixtureField("status", "fixture.status.short", "statut", "string"),
    FixtureField("round_label", "league.round", "journee", "string"),
    FixtureField("season", "league.season", "saison", "int"),
    FixtureField("home_team", "teams.home.name", "equipe_domicile", "string"),
    FixtureField("home_team_id", "teams.home.id", "equipe_domicile_id", "bigint"),
    FixtureField("away_team", "teams.away.name", "equipe_exterieur", "string"),
    FixtureField("away_team_id", "teams.away.id", "equipe_exterieur_id", "bigint"),
    FixtureField("home_goals", "goals.home", "buts_domicile", "int"),
    FixtureField("away_goals", "goals.away", "buts_exterieur", "int"),
)
FIXTURE_NAMES = tuple(field.name for field in FIXTURE_FIELDS)

# Hand-off keys that identify the team in a statistics record.
TEAM_ID_KEY = "equipe_id"
TEAM_NAME_KEY = "equipe_nom"

# Non-key columns of a fixture record that are stored in the matches table.
MATCH_VALUE_COLUMNS = (
    "kickoff",
    "status",
    "round_label",
    "season",
    "home_team_id",
    "away_team_id",
    "home_goals",
    "away_goals",
)
SIDES = ("home", "away")
FIXTURE_TEAM_KEY = ("fixture_id", "team_id")

METRICS_SCHEMA = ", ".join(f"{metric.name} {metric.sql_type}" for metric in METRICS)

TEAMS_SCHEMA = "team_id bigint, team_name string"
MATCHES_SCHEMA = (
    "fixture_id bigint, kickoff timestamp_ntz, status string, round_label string, season int, "
    "home_team_id bigint, away_team_id bigint, home_goals int, away_goals int, "
    "has_stats boolean, inserted_at timestamp_ntz"
)
TEAM_STATS_SCHEMA = (
    f"stat_id bigint, fixture_id bigint, team_id bigint, {METRICS_SCHEMA}"
)

RESPONSES_SCHEMA = (
    "response_id bigint, run_id bigint, fetched_at timestamp_ntz, endpoint string, "
    "league_id bigint, season int, round_label string, fixture_id bigint, "
    "http_status int, quota_left int, body string"
)
HANDOFF_BATCHES_SCHEMA = (
    "batch_id bigint, written_at timestamp_ntz, fixtures_json string, stats_json string"
)
FIXTURE_RECORDS_SCHEMA = (
    "record_id bigint, batch_id bigint, fetched_at timestamp_ntz, "
    + ", ".join(f"{field.name} {field.sql_type}" for field in FIXTURE_FIELDS)
)
STAT_RECORDS_SCHEMA = (
    "record_id bigint, batch_id bigint, fetched_at timestamp_ntz, "
    "fixture_id bigint, team_id bigint, team_name string, "
) + ", ".join(f"{name} string" for name in METRIC_NAMES)
VIEW_REQUESTS_SCHEMA = (
    "request_id bigint, requested_at timestamp_ntz, view_name string, "
    "fixture_id bigint, team_a string, team_b string"
)
