"""DuckDB reference queries that give each streaming job's expected final output for tests."""

from matchlake.functions.sql import METRIC_COLUMNS, with_typed_kickoff
from matchlake.ingest.sql import FIRST_PENDING_STATS, LISTINGS
from matchlake.loading.sql import MATCH_COLUMNS, PAIR_IS_NEW, TYPED_STAT_RECORDS
from matchlake.marts.sql import SUMMARY_COLUMNS

STREAM_INGEST_MATCHES = f"""
SELECT {MATCH_COLUMNS}, response_id
FROM {with_typed_kickoff(LISTINGS)} ANTI JOIN raw_matches USING (fixture_id)
WHERE fixture_id IS NOT NULL AND NOT has_unfit
QUALIFY row_number() OVER (PARTITION BY fixture_id ORDER BY response_id, pos) = 1
"""

STREAM_INGEST_STATS = f"""
SELECT fixture_id, team_id, response_id, {METRIC_COLUMNS}
FROM {FIRST_PENDING_STATS} AS offered WHERE NOT has_unfit AND {PAIR_IS_NEW}
QUALIFY row_number() OVER (PARTITION BY fixture_id, team_id ORDER BY team_pos) = 1
"""

STREAM_FIXTURE_STATE = """
SELECT fixture_id, record_id, fetched_at, status, home_goals, away_goals,
       min(fetched_at) FILTER (status = 'FT') OVER (PARTITION BY fixture_id) AS first_finished_at
FROM fixture_records WHERE fixture_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY fixture_id ORDER BY fetched_at DESC, record_id DESC) = 1
"""

STREAM_TEAM_SUMMARY = f"""
SELECT {SUMMARY_COLUMNS}
FROM (SELECT * EXCLUDE (team_name) FROM {TYPED_STAT_RECORDS}
      WHERE fixture_id IS NOT NULL AND NOT has_unfit
      QUALIFY row_number() OVER (PARTITION BY fixture_id, team_id ORDER BY record_id) = 1)
JOIN raw_teams USING (team_id) GROUP BY team_name
"""

STREAM_MATCH_SIDES = f"""
WITH results AS (
    SELECT * FROM fixture_records WHERE status = 'FT'
    QUALIFY row_number() OVER (PARTITION BY fixture_id ORDER BY record_id) = 1
),
sides AS (
    SELECT * FROM {TYPED_STAT_RECORDS}
    QUALIFY row_number() OVER (PARTITION BY fixture_id, team_id ORDER BY record_id) = 1
)
SELECT results.fixture_id, home_team_id, away_team_id, home_goals, away_goals,
       home.possession AS home_possession, away.possession AS away_possession,
       home.shots_on_target AS home_shots_on_target, away.shots_on_target AS away_shots_on_target
FROM results
JOIN sides AS home ON home.fixture_id = results.fixture_id AND home.team_id = home_team_id
JOIN sides AS away ON away.fixture_id = results.fixture_id AND away.team_id = away_team_id
"""

STREAM_CALL_WINDOWS = """
SELECT date_trunc('hour', fetched_at) AS hour_start, endpoint, count(*) AS calls,
       count(*) FILTER (http_status IS DISTINCT FROM 200) AS failures,
       count(*) FILTER (http_status = 429) AS over_quota,
       CAST(coalesce(sum(strlen(body)), 0) AS BIGINT) AS body_bytes
FROM api_responses GROUP BY hour_start, endpoint
"""
