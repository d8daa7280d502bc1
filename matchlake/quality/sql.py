"""DuckDB reference SQL that the tests use to verify the data quality queries."""

from matchlake.functions.sql import METRIC_COLUMNS, TYPED_KICKOFF, metric_error_reason
from matchlake.ingest.sql import LISTINGS
from matchlake.loading.sql import team_records_sql
from matchlake.marts import sql as marts
from matchlake.schemas import METRICS

LATEST_LISTINGS = f"""
(SELECT * FROM {LISTINGS} WHERE fixture_id IS NOT NULL
 QUALIFY row_number()
         OVER (PARTITION BY fixture_id ORDER BY fetched_at DESC, response_id DESC, pos DESC) = 1)
"""

_FAILURE_SQL_TEMPLATES = {
    "unique": "SELECT {column} FROM {model} GROUP BY 1 HAVING count({column}) > 1",
    "not_null": "SELECT 1 FROM {model} WHERE {column} IS NULL",
    "accepted_values": "SELECT DISTINCT {column} FROM {model} WHERE {column} <> 'FT'",
}
_COLUMN_CHECKS = (
    ("stg_teams", "team_id", "unique not_null"),
    ("stg_teams", "team_name", "not_null"),
    ("stg_matches", "fixture_id", "unique not_null"),
    ("stg_matches", "status", "accepted_values"),
    ("stg_matches", "home_team_id", "not_null"),
    ("stg_matches", "away_team_id", "not_null"),
    ("stg_team_stats", "fixture_id", "not_null"),
    ("stg_team_stats", "team_id", "not_null"),
    ("match_results", "fixture_id", "unique not_null"),
    ("match_results", "winner", "not_null"),
    ("match_details", "fixture_id", "unique not_null"),
    ("team_summary", "team_name", "unique not_null"),
)
_FAILURE_COUNTS = " UNION ALL ".join(f"""
    SELECT '{model}' AS model, '{column}' AS column_name, '{check}' AS check_name,
           count(*) AS failures
    FROM ({_FAILURE_SQL_TEMPLATES[check].format(model=model, column=column)})
    """ for model, column, checks in _COLUMN_CHECKS for check in checks.split())
QUALITY_REPORT = f"""
WITH stg_teams AS ({marts.STAGED_TEAMS}), stg_matches AS ({marts.STAGED_MATCHES}),
stg_team_stats AS ({marts.STAGED_TEAM_STATS}), match_results AS ({marts.MATCH_RESULTS}),
match_details AS ({marts.MATCH_DETAILS}), team_summary AS ({marts.TEAM_SUMMARY})
SELECT *, failures = 0 AS passed FROM ({_FAILURE_COUNTS})
"""

CHECK_UNIQUE = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name, '{key}' AS key_columns,
           CAST({key.replace("|", " || '|' || ")} AS VARCHAR) AS key_value, count(*) AS occurrences
    FROM {table} GROUP BY key_value HAVING key_value IS NOT NULL AND count(*) > 1
    """
    for table, key in (
        ("raw_teams", "team_id"),
        ("raw_teams", "team_name"),
        ("raw_matches", "fixture_id"),
        ("raw_team_stats", "fixture_id|team_id"),
        ("fixture_records", "batch_id|fixture_id"),
        ("stat_records", "batch_id|fixture_id|team_id"),
    )
)

CHECK_NOT_NULL = " UNION ".join(
    f"""
    SELECT '{table}' AS table_name, '{column}' AS column_name, {id_column} AS row_id
    FROM {table} WHERE {column} IS NULL AND {row_filter}
    """
    for table, id_column, row_filter, columns in (
        ("raw_matches", "fixture_id", "status = 'FT'", "home_team_id away_team_id"),
        ("raw_team_stats", "stat_id", "true", "fixture_id team_id"),
        ("stat_records", "record_id", "true", "fixture_id team_id"),
        (
            "fixture_records",
            "record_id",
            "true",
            "fixture_id home_team_id away_team_id",
        ),
        ("fixture_records", "record_id", "true", "home_team away_team"),
    )
    for column in columns.split()
)

CHECK_ACCEPTED_VALUES = """
SELECT table_name, status, count(*) AS row_count
FROM (SELECT 'raw_matches' AS table_name, status FROM raw_matches
      UNION ALL SELECT 'fixture_records', status FROM fixture_records)
WHERE status <> 'FT' GROUP BY table_name, status
"""

_ORPHANS = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name, '{column}' AS column_name, {column} AS missing_id,
           count(*) AS row_count
    FROM {table} ANTI JOIN {"fixtures" if column == "fixture_id" else "teams"} ON id = {column}
    WHERE {column} IS NOT NULL GROUP BY {column}
    """
    for table, columns in (
        ("raw_matches", "home_team_id away_team_id"),
        ("fixture_records", "home_team_id away_team_id"),
        ("raw_team_stats", "fixture_id team_id"),
        ("stat_records", "fixture_id team_id"),
    )
    for column in columns.split()
)
CHECK_FOREIGN_KEYS = f"""
WITH teams AS (
    SELECT team_id AS id FROM raw_teams UNION SELECT team_id FROM {team_records_sql("fixture_records")}
),
fixtures AS (SELECT fixture_id AS id FROM raw_matches UNION SELECT fixture_id FROM fixture_records)
{_ORPHANS}
"""

_DOMAIN_CHECKS = (
    (
        "fixture_records",
        "kickoff",
        f"CASE WHEN {TYPED_KICKOFF} IS NULL THEN 'bad_timestamp' END",
    ),
    ("fixture_records", "status", "CASE WHEN length(status) > 10 THEN 'too_long' END"),
    (
        "fixture_records",
        "round_label",
        "CASE WHEN length(round_label) > 50 THEN 'too_long' END",
    ),
    (
        "fixture_records",
        "home_team",
        "CASE WHEN length(home_team) > 150 THEN 'too_long' END",
    ),
    (
        "fixture_records",
        "away_team",
        "CASE WHEN length(away_team) > 150 THEN 'too_long' END",
    ),
    *(
        ("stat_records", m.name, metric_error_reason(m.name, m.sql_type))
        for m in METRICS
    ),
)
CHECK_COLUMN_DOMAINS = " UNION ".join(f"""
    SELECT '{table}' AS table_name, record_id, '{column}' AS column_name, {column} AS raw_value,
           {error_expr} AS problem
    FROM {table} WHERE raw_value IS NOT NULL AND problem IS NOT NULL
    """ for table, column, error_expr in _DOMAIN_CHECKS)

CHECK_STAT_CONSISTENCY = f"""
SELECT * FROM (
    SELECT stat_id, unnest([
               CASE WHEN least({METRIC_COLUMNS}) < 0 THEN 'negative' END,
               CASE WHEN greatest(possession, pass_accuracy) > 100 THEN 'percent_range' END,
               CASE WHEN CAST(shots_total AS BIGINT) - shots_on_target - shots_off_target
                         <> shots_blocked THEN 'shots_sum' END,
               CASE WHEN passes_accurate > passes_total THEN 'passes' END,
               CASE WHEN team_id NOT IN (home_team_id, away_team_id) THEN 'wrong_team' END,
               CASE WHEN fixture_id IS NOT NULL AND sides = 2 AND known = 2
                         AND abs(together - 100) > 1 THEN 'possession_sum' END
           ]) AS rule_name, fixture_id, team_id
    FROM (SELECT *, count(*) OVER fixture AS sides, count(possession) OVER fixture AS known,
                 sum(possession) OVER fixture AS together
          FROM raw_team_stats WINDOW fixture AS (PARTITION BY fixture_id))
    LEFT JOIN raw_matches USING (fixture_id))
WHERE rule_name IS NOT NULL
"""

STALE_MATCHES = f"""
SELECT fixture_id, response_id, kept.status AS stored_status, listed.status AS listed_status,
       kept.home_goals AS stored_home_goals, listed.home_goals AS listed_home_goals,
       kept.away_goals AS stored_away_goals, listed.away_goals AS listed_away_goals,
       coalesce(listed.status = 'FT', false) AND kept.status IS DISTINCT FROM 'FT' AS hidden_result
FROM raw_matches AS kept JOIN {LATEST_LISTINGS} AS listed USING (fixture_id)
WHERE kept.status IS DISTINCT FROM listed.status
   OR kept.home_goals IS DISTINCT FROM listed.home_goals
   OR kept.away_goals IS DISTINCT FROM listed.away_goals
"""

TEAM_NAME_CONFLICTS = f"""
SELECT team_id, team_name, count(*) OVER (PARTITION BY team_id) AS names_of_id,
       count(*) OVER (PARTITION BY team_name) AS ids_of_name,
       bool_or(fetched_at IS NULL) AS is_stored, min(fetched_at) AS first_seen
FROM (SELECT team_id, team_name, fetched_at FROM {team_records_sql("fixture_records")}
      UNION ALL SELECT team_id, team_name, NULL FROM raw_teams)
GROUP BY team_id, team_name QUALIFY names_of_id > 1 OR ids_of_name > 1
"""
