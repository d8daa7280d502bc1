"""What the mart queries return, stated in DuckDB SQL for the tests to compare them with."""

from matchlake.functions.sql import METRIC_COLUMNS, rounded_mean
from matchlake.loading.sql import FIRST_STORED_STATS, LOAD_TEAM_STATS, UPSERT_MATCHES
from matchlake.marts.matches import DETAIL_METRICS
from matchlake.marts.summary import AVERAGED_METRICS
from matchlake.schemas import SIDES

SUMMARY_COLUMNS = f"""
team_name, count(*) AS matches_with_stats,
{", ".join(f"{rounded_mean(name)} AS avg_{name}" for name in AVERAGED_METRICS)},
CAST(sum(yellow_cards) AS BIGINT) AS total_yellow_cards,
CAST(sum(red_cards) AS BIGINT) AS total_red_cards
"""


def _match_results_sql(matches: str) -> str:
    return f"""
    SELECT fixture_id, CAST(kickoff AS DATE) AS match_date, round_label, season,
           home.team_name AS home_team, away.team_name AS away_team, home_goals, away_goals,
           CASE sign(CAST(home_goals AS BIGINT) - away_goals)
                WHEN 1 THEN home.team_name WHEN -1 THEN away.team_name ELSE 'Match nul'
           END AS winner,
           has_stats
    FROM {matches}
    LEFT JOIN raw_teams AS home ON home.team_id = home_team_id
    LEFT JOIN raw_teams AS away ON away.team_id = away_team_id
    WHERE status = 'FT'
    """


STAGED_TEAMS = "SELECT team_id, team_name FROM raw_teams"

STAGED_MATCHES = """
SELECT fixture_id, CAST(kickoff AS DATE) AS match_date,
       * EXCLUDE (fixture_id, kickoff, inserted_at)
FROM raw_matches WHERE status = 'FT'
"""

STAGED_TEAM_STATS = "SELECT * EXCLUDE (stat_id) FROM raw_team_stats"

STATS_WITH_TEAM_NAMES = f"""
SELECT stat_id, fixture_id, team_id, team_name, {METRIC_COLUMNS}
FROM raw_team_stats JOIN raw_teams USING (team_id)
"""

MATCH_RESULTS = _match_results_sql("raw_matches")

_HOME_AWAY_METRIC_COLUMNS = ", ".join(
    f"{side}.{name} AS {side}_{name}" for side in SIDES for name in DETAIL_METRICS
)
MATCH_DETAILS = f"""
WITH sides AS {FIRST_STORED_STATS}
SELECT results.* EXCLUDE (season, has_stats), {_HOME_AWAY_METRIC_COLUMNS}
FROM ({MATCH_RESULTS}) AS results
JOIN raw_matches AS ids ON ids.fixture_id = results.fixture_id
JOIN sides AS home ON home.fixture_id = ids.fixture_id AND home.team_id = ids.home_team_id
JOIN sides AS away ON away.fixture_id = ids.fixture_id AND away.team_id = ids.away_team_id
WHERE ids.has_stats
"""

TEAM_SUMMARY = (
    f"SELECT {SUMMARY_COLUMNS} FROM ({STATS_WITH_TEAM_NAMES}) GROUP BY team_name"
)

TEAM_SEASON_SUMMARY = f"""
SELECT season, {SUMMARY_COLUMNS}
FROM ({STATS_WITH_TEAM_NAMES}) JOIN ({STAGED_MATCHES}) USING (fixture_id)
GROUP BY season, team_name
"""

BUILD_MARTS = f"""
SELECT 'stg_teams' AS model, 'view' AS "materialized", count(*) AS row_count, 2 AS column_count
FROM raw_teams
UNION ALL SELECT 'stg_matches', 'view', count(*), 10 FROM ({STAGED_MATCHES})
UNION ALL SELECT 'stg_team_stats', 'view', count(*), 14 FROM raw_team_stats
UNION ALL SELECT 'match_results', 'table', count(*), 10 FROM ({MATCH_RESULTS})
UNION ALL SELECT 'match_details', 'table', count(*), 26 FROM ({MATCH_DETAILS})
UNION ALL SELECT 'team_summary', 'table', count(*), 10 FROM ({TEAM_SUMMARY})
"""

UPDATE_TEAM_SUMMARY = f"""
SELECT {SUMMARY_COLUMNS}, count(record_id) AS rows_added
FROM (SELECT * FROM raw_team_stats UNION ALL BY NAME SELECT * FROM ({LOAD_TEAM_STATS}))
JOIN raw_teams USING (team_id) GROUP BY team_name
"""

UPDATE_MATCH_RESULTS = f"""
WITH earlier AS ({MATCH_RESULTS}), later AS ({_match_results_sql(f"({UPSERT_MATCHES})")})
SELECT *, CASE WHEN fixture_id IN (SELECT fixture_id FROM earlier)
               THEN 'changed' ELSE 'added' END AS change
FROM (SELECT * FROM later EXCEPT SELECT * FROM earlier)
UNION ALL
SELECT *, 'removed' FROM earlier WHERE fixture_id NOT IN (SELECT fixture_id FROM later)
"""
