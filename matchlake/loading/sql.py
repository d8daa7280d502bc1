"""DuckDB SQL reference implementations of the loading queries, used by tests to verify results."""

from matchlake.functions.sql import (
    METRIC_COLUMNS,
    with_typed_kickoff,
    with_typed_metrics,
)
from matchlake.ingest.sql import (
    FIXTURE_COLUMNS,
    HANDOFF_STATS,
    READ_FIXTURE_FILES,
    STATS_KEYS,
)
from matchlake.schemas import MATCH_VALUE_COLUMNS, METRIC_NAMES

MATCH_COLUMNS = ", ".join(("fixture_id", *MATCH_VALUE_COLUMNS))
TYPED_STAT_RECORDS = with_typed_metrics("stat_records")

FIRST_STORED_STATS = """
(SELECT * FROM raw_team_stats WHERE fixture_id IS NOT NULL AND team_id IS NOT NULL
 QUALIFY row_number() OVER (PARTITION BY fixture_id, team_id ORDER BY stat_id) = 1)
"""

_VALID_FIXTURES = f"""
(SELECT * FROM {with_typed_kickoff("fixture_records")}
 WHERE fixture_id IS NOT NULL AND NOT has_unfit)
"""


def team_records_sql(fixtures: str) -> str:
    return f"""
    (SELECT * FROM (
        SELECT *, 0 AS side, home_team_id AS team_id, home_team AS team_name FROM {fixtures}
        UNION ALL
        SELECT *, 1, away_team_id, away_team FROM {fixtures})
     WHERE team_id IS NOT NULL AND team_name IS NOT NULL)
    """


CONFORM_FIXTURE_RECORDS = f"""
SELECT DISTINCT record_id, {FIXTURE_COLUMNS}, has_unfit FROM {with_typed_kickoff("fixture_records")}
"""

CONFORM_STAT_RECORDS = f"""
SELECT DISTINCT record_id, fixture_id, team_id, {METRIC_COLUMNS}, has_unfit
FROM {TYPED_STAT_RECORDS}
"""

EXTRACT_TEAMS = f"""
SELECT team_id, record_id, team_name FROM {team_records_sql("fixture_records")}
QUALIFY row_number() OVER (PARTITION BY team_id ORDER BY record_id, side) = 1
"""

LOAD_TEAMS = f"""
WITH candidates AS (
    SELECT * FROM {team_records_sql("fixture_records")}
    WHERE length(team_name) <= 150 AND team_id NOT IN (SELECT team_id FROM raw_teams)
    QUALIFY row_number() OVER (PARTITION BY team_id ORDER BY record_id, side) = 1
)
SELECT team_id, team_name, false AS is_new FROM raw_teams
UNION ALL
SELECT team_id, team_name, true FROM candidates
WHERE team_name NOT IN (SELECT team_name FROM raw_teams)
QUALIFY row_number() OVER (PARTITION BY team_name ORDER BY record_id, side) = 1
"""

LOAD_MATCHES = f"""
SELECT {MATCH_COLUMNS}, has_stats, false AS is_new FROM raw_matches
UNION ALL
SELECT {MATCH_COLUMNS}, false, true FROM {_VALID_FIXTURES}
WHERE fixture_id NOT IN (SELECT fixture_id FROM raw_matches)
QUALIFY row_number() OVER (PARTITION BY fixture_id ORDER BY record_id) = 1
"""

PAIR_IS_NEW = """
NOT EXISTS (SELECT 1 FROM raw_team_stats AS kept
            WHERE kept.fixture_id = offered.fixture_id
              AND kept.team_id IS NOT DISTINCT FROM offered.team_id)
"""

LOAD_TEAM_STATS = f"""
SELECT fixture_id, team_id, record_id, {METRIC_COLUMNS}
FROM {TYPED_STAT_RECORDS} AS offered
WHERE fixture_id IS NOT NULL AND NOT has_unfit AND {PAIR_IS_NEW}
QUALIFY row_number() OVER (PARTITION BY fixture_id, team_id ORDER BY record_id) = 1
"""

FLAG_MATCHES_WITH_STATS = """
SELECT fixture_id, has_stats OR found IS NOT NULL AS has_stats,
       NOT raw_matches.has_stats AND found IS NOT NULL AS newly_flagged
FROM raw_matches
LEFT JOIN (SELECT fixture_id, true AS found FROM raw_team_stats
           UNION SELECT fixture_id, true FROM stat_records) USING (fixture_id)
"""

UPSERT_MATCHES = f"""
WITH newest AS (
    SELECT {MATCH_COLUMNS} FROM {_VALID_FIXTURES}
    QUALIFY row_number() OVER (PARTITION BY fixture_id ORDER BY fetched_at DESC, record_id DESC) = 1
),
changed AS (SELECT * FROM newest EXCEPT SELECT {MATCH_COLUMNS} FROM raw_matches)
SELECT changed.*, coalesce(has_stats, false) AS has_stats,
       CASE WHEN kept.fixture_id IS NULL THEN 'inserted' ELSE 'updated' END AS change
FROM changed LEFT JOIN raw_matches AS kept ON kept.fixture_id = changed.fixture_id
UNION ALL
SELECT {MATCH_COLUMNS}, has_stats, 'unchanged' FROM raw_matches
WHERE fixture_id NOT IN (SELECT fixture_id FROM changed)
"""

_LATEST_VALUES = ", ".join(
    f"first({name} ORDER BY fetched_at DESC NULLS LAST, record_id DESC) "
    f"FILTER ({name} IS NOT NULL) AS {name}"
    for name in METRIC_NAMES
)
_ANY_CORRECTED = " OR ".join(
    f"merged.{name} IS DISTINCT FROM kept.{name}" for name in METRIC_NAMES
)
MERGE_STAT_CORRECTIONS = f"""
WITH kept AS {FIRST_STORED_STATS},
merged AS (
    SELECT fixture_id, team_id, {_LATEST_VALUES}
    FROM (SELECT * FROM kept UNION ALL BY NAME SELECT * FROM {TYPED_STAT_RECORDS})
    WHERE fixture_id IS NOT NULL AND team_id IS NOT NULL GROUP BY fixture_id, team_id
)
SELECT merged.*, CASE WHEN stat_id IS NULL THEN 'inserted'
                      WHEN {_ANY_CORRECTED} THEN 'updated' ELSE 'unchanged' END AS change
FROM merged LEFT JOIN kept USING (fixture_id, team_id)
"""

FIXTURE_HISTORY = """
WITH records AS (
    SELECT DISTINCT *, (kickoff, status, home_goals, away_goals) AS state
    FROM fixture_records WHERE fixture_id IS NOT NULL
),
marked AS (
    SELECT *, state IS DISTINCT FROM lag(state)
              OVER (PARTITION BY fixture_id ORDER BY fetched_at, record_id) AS starts
    FROM records
),
numbered AS (
    SELECT *, CAST(count(*) FILTER (starts)
                   OVER (PARTITION BY fixture_id ORDER BY fetched_at, record_id)
                   AS INTEGER) AS version
    FROM marked
)
SELECT fixture_id, version, kickoff, status, home_goals, away_goals, min(fetched_at) AS valid_from,
       lead(min(fetched_at)) OVER (PARTITION BY fixture_id ORDER BY version) AS valid_to,
       count(*) AS sightings
FROM numbered GROUP BY fixture_id, version, kickoff, status, home_goals, away_goals
"""

VALIDATE_HANDOFF_BATCHES = f"""
WITH fixtures AS MATERIALIZED {with_typed_kickoff(f"({READ_FIXTURE_FILES})")},
stats AS MATERIALIZED {HANDOFF_STATS},
offers AS {team_records_sql("fixtures")},
new_teams AS (
    SELECT batch_id, team_id, team_name FROM offers ANTI JOIN raw_teams USING (team_id)
    QUALIFY row_number() OVER (PARTITION BY batch_id, team_id ORDER BY pos, side) = 1
),
new_matches AS (
    SELECT * FROM fixtures ANTI JOIN raw_matches USING (fixture_id) WHERE fixture_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY batch_id, fixture_id ORDER BY pos) = 1
),
unfit AS (
    SELECT batch_id FROM fixtures WHERE has_unfit
    UNION SELECT batch_id FROM offers WHERE length(team_name) > 150
    UNION SELECT batch_id FROM {STATS_KEYS} WHERE fixture_id IS NULL
    UNION SELECT batch_id FROM stats WHERE has_unfit
),
conflicting AS (
    SELECT batch_id FROM new_teams SEMI JOIN raw_teams USING (team_name)
    UNION SELECT batch_id FROM new_teams GROUP BY batch_id, team_name HAVING count(*) > 1
),
dangling AS (
    SELECT batch_id
    FROM (SELECT batch_id, unnest([home_team_id, away_team_id]) AS team_id FROM new_matches
          UNION SELECT batch_id, team_id FROM stats)
    ANTI JOIN raw_teams USING (team_id) ANTI JOIN new_teams USING (batch_id, team_id)
    WHERE team_id IS NOT NULL
    UNION
    SELECT batch_id FROM stats
    ANTI JOIN raw_matches USING (fixture_id) ANTI JOIN fixtures USING (batch_id, fixture_id)
    WHERE fixture_id IS NOT NULL
),
faults AS (
    SELECT batch_id, NOT whole AS malformed,
           whole AND batch_id IN (SELECT batch_id FROM fixtures WHERE fixture_id IS NULL)
               AS null_fixture_id,
           whole AND batch_id IN (SELECT batch_id FROM unfit) AS unfit_value,
           whole AND batch_id IN (SELECT batch_id FROM conflicting) AS name_conflict,
           whole AND batch_id IN (SELECT batch_id FROM dangling) AS unknown_reference
    FROM (SELECT batch_id,
                 coalesce(json_valid(fixtures_json) AND json_valid(stats_json), false) AS whole
          FROM handoff_batches)
)
SELECT *, NOT (malformed OR null_fixture_id OR unfit_value OR name_conflict OR unknown_reference)
          AS loadable
FROM faults
"""
