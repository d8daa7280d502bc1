"""DuckDB reference SQL that the tests use to verify the results of the ingest queries."""

from matchlake.functions.sql import (
    METRIC_COLUMNS,
    TYPED_KICKOFF,
    extract_number_text,
    with_typed_metrics,
)
from matchlake.schemas import FIXTURE_FIELDS, FIXTURE_NAMES, METRICS

FIXTURE_COLUMNS = ", ".join(FIXTURE_NAMES)

PARSED_RESPONSES = """
(SELECT *, CASE WHEN http_status = 200 AND json_valid(body) THEN
               CASE WHEN json_type(body) = 'OBJECT' THEN json_extract(body, '$.response[*]') END
           END AS elements
 FROM api_responses)
"""

_ELEMENTS = f"""
(SELECT * EXCLUDE (body, elements), unnest(elements) AS element,
        CAST(generate_subscripts(elements, 1) - 1 AS INTEGER) AS pos
 FROM {PARSED_RESPONSES})
"""

_LISTED_FIELDS = ", ".join(
    f"CAST(element ->> '$.{field.path}' AS {field.sql_type}) AS {field.name}"
    for field in FIXTURE_FIELDS
)
LISTINGS = f"""
(SELECT response_id, run_id, fetched_at, league_id, season AS requested_season, pos,
        {_LISTED_FIELDS}
 FROM {_ELEMENTS} WHERE endpoint = 'fixtures')
"""

_TEAM_ELEMENTS = f"""
(SELECT response_id, run_id, fetched_at, pos AS team_pos, fixture_id,
        CAST(element ->> '$.team.id' AS BIGINT) AS team_id, element ->> '$.team.name' AS team_name,
        json_extract(element, '$.statistics[*]') AS pairs
 FROM {_ELEMENTS} WHERE endpoint = 'fixtures/statistics')
"""

_LABEL_TO_METRIC_CASES = " ".join(
    f"WHEN '{metric.label}' THEN '{metric.name}'" for metric in METRICS
)
LABEL_PAIRS = f"""
(SELECT *, pair ->> 'type' AS label, pair ->> 'value' AS raw_value,
        CASE (pair ->> 'type') {_LABEL_TO_METRIC_CASES} END AS metric
 FROM (SELECT response_id, fetched_at, team_pos, unnest(pairs) AS pair,
              CAST(generate_subscripts(pairs, 1) - 1 AS INTEGER) AS stat_pos
       FROM {_TEAM_ELEMENTS}))
"""

_LAST_VALUES = ", ".join(
    f"arg_max_null(raw_value, stat_pos) FILTER (metric = '{metric.name}') AS {metric.name}"
    for metric in METRICS
)
_RAW_TEAM_RECORDS = f"""
(SELECT response_id, team_pos, fixture_id, team_id, team_name, {_LAST_VALUES}
 FROM {_TEAM_ELEMENTS} LEFT JOIN {LABEL_PAIRS} USING (response_id, team_pos)
 GROUP BY response_id, team_pos, fixture_id, team_id, team_name)
"""

CLASSIFY_RESPONSES = f"""
SELECT response_id, endpoint, elements IS NOT NULL AS ok,
       CASE WHEN elements IS NOT NULL THEN NULL
            WHEN http_status = 200 THEN 'malformed_body'
            WHEN http_status = 429 THEN 'quota_depasse'
            ELSE coalesce(CAST(http_status AS VARCHAR), 'max_tentatives_atteint') END AS error_code,
       CAST(len(elements) AS INTEGER) AS element_count
FROM {PARSED_RESPONSES}
"""

PARSE_FIXTURE_RESPONSES = f"""
SELECT response_id, pos, {FIXTURE_COLUMNS}, CAST({TYPED_KICKOFF} AS DATE) AS match_date
FROM {LISTINGS}
"""

LEAGUE_SEASON_FIXTURES = f"""
SELECT response_id, pos, {FIXTURE_COLUMNS}
FROM {LISTINGS} WHERE league_id = 39 AND requested_season = 2024
"""

EXPLODE_STAT_VALUES = f"""
SELECT response_id, team_pos, stat_pos, fixture_id, team_id, team_name, label, metric,
       CAST({extract_number_text("raw_value")} AS DOUBLE) AS value
FROM {_TEAM_ELEMENTS} LEFT JOIN {LABEL_PAIRS} USING (response_id, team_pos)
"""

PIVOT_TEAM_STATS = f"SELECT * FROM {with_typed_metrics(_RAW_TEAM_RECORDS)}"

COMPLETED_FIXTURE_IDS = "SELECT fixture_id FROM raw_matches WHERE has_stats"

_PENDING_LISTINGS = f"""
(SELECT * FROM {LISTINGS}
 WHERE status = 'FT' AND fixture_id IS NOT NULL AND fixture_id NOT IN ({COMPLETED_FIXTURE_IDS}))
"""

PENDING_FIXTURES = f"""
SELECT fixture_id, min(response_id) AS first_response_id,
       arg_min(league_id, response_id) AS league_id,
       fixture_id IN (SELECT fixture_id FROM raw_matches) AS is_stored
FROM {_PENDING_LISTINGS} GROUP BY fixture_id
"""

FIRST_PENDING_STATS = f"""
(SELECT * FROM ({PIVOT_TEAM_STATS})
 WHERE fixture_id IN (SELECT fixture_id FROM {_PENDING_LISTINGS})
 QUALIFY response_id = min(response_id) OVER (PARTITION BY fixture_id))
"""

COLLECT_PENDING_STATS = f"""
SELECT fixture_id, team_pos, response_id, team_id, team_name, {METRIC_COLUMNS}
FROM {FIRST_PENDING_STATS}
"""

COLLECT_HANDOFF_FILES = f"""
WITH seen AS (SELECT run_id, count(*) AS records FROM {LISTINGS} GROUP BY run_id),
answers AS (
    SELECT run_id, fixture_id, arg_min(len(elements), response_id) AS teams
    FROM {PARSED_RESPONSES} WHERE endpoint = 'fixtures/statistics' AND len(elements) > 0
    GROUP BY run_id, fixture_id
),
asked AS (
    SELECT run_id, count(*) AS pending, count(teams) AS collected, sum(teams) AS teams
    FROM (SELECT DISTINCT run_id, fixture_id FROM {_PENDING_LISTINGS})
    LEFT JOIN answers USING (run_id, fixture_id) GROUP BY run_id
)
SELECT run_id, coalesce(records, 0) AS fixtures_seen, coalesce(pending, 0) AS fixtures_pending,
       coalesce(collected, 0) AS fixtures_collected,
       CAST(coalesce(teams, 0) AS BIGINT) AS team_records,
       (SELECT count(*) FROM raw_matches WHERE has_stats) AS already_complete
FROM (SELECT DISTINCT run_id FROM api_responses)
LEFT JOIN seen USING (run_id) LEFT JOIN asked USING (run_id)
"""

_HANDOFF_FIELDS = ", ".join(
    f"CAST(record ->> '{field.handoff_key}' AS {field.sql_type}) AS {field.name}"
    for field in FIXTURE_FIELDS
)
READ_FIXTURE_FILES = f"""
SELECT batch_id, pos, {_HANDOFF_FIELDS}
FROM (SELECT batch_id, unnest(records) AS record,
             CAST(generate_subscripts(records, 1) - 1 AS INTEGER) AS pos
      FROM (SELECT batch_id, CASE WHEN json_valid(fixtures_json)
                                  THEN json_extract(fixtures_json, '$[*]') END AS records
            FROM handoff_batches))
"""

STATS_KEYS = r"""
(SELECT *, CASE WHEN regexp_full_match(fixture_key, '\d+')
                THEN TRY_CAST(fixture_key AS BIGINT) END AS fixture_id
 FROM (SELECT batch_id, unnest(json_keys(document)) AS fixture_key,
              json_extract(unnest(json_extract(document, '$.*')), '$[*]') AS records
       FROM (SELECT batch_id, CASE WHEN json_valid(stats_json) THEN stats_json END AS document
             FROM handoff_batches)))
"""

_HANDOFF_METRICS = ", ".join(
    f"record ->> '{m.handoff_key}' AS {m.name}" for m in METRICS
)
HANDOFF_STATS = with_typed_metrics(f"""
(SELECT batch_id, fixture_key, pos, fixture_id, CAST(record ->> 'equipe_id' AS BIGINT) AS team_id,
        record ->> 'equipe_nom' AS team_name, {_HANDOFF_METRICS}
 FROM (SELECT *, unnest(records) AS record,
              CAST(generate_subscripts(records, 1) - 1 AS INTEGER) AS pos
       FROM {STATS_KEYS}))
""")

READ_STATS_FILES = f"SELECT * EXCLUDE (has_unfit) FROM {HANDOFF_STATS}"

WRITE_FIXTURE_FILES = f"""
SELECT batch_id,
       CAST(row_number() OVER (PARTITION BY batch_id ORDER BY record_id) - 1 AS INTEGER) AS pos,
       {FIXTURE_COLUMNS}
FROM (SELECT DISTINCT * FROM fixture_records)
"""

WRITE_STATS_FILES = f"""
SELECT batch_id, fixture_id,
       CAST(row_number() OVER (PARTITION BY batch_id, fixture_id ORDER BY record_id) - 1
            AS INTEGER) AS pos,
       team_id, team_name, {METRIC_COLUMNS}
FROM {with_typed_metrics("(SELECT DISTINCT * FROM stat_records)")} WHERE fixture_id IS NOT NULL
"""

COMPACT_RESPONSES = f"""
WITH usable AS (
    SELECT response_id, endpoint, body,
           (endpoint, league_id, season, nullif(round_label, ''), fixture_id) AS request
    FROM {PARSED_RESPONSES} WHERE elements IS NOT NULL
),
marked AS (
    SELECT *, body IS DISTINCT FROM lag(body) OVER (PARTITION BY request ORDER BY response_id)
              AS kept
    FROM usable
),
assigned AS (
    SELECT *, max(response_id) FILTER (kept) OVER (PARTITION BY request ORDER BY response_id)
              AS head
    FROM marked
)
SELECT head AS response_id, endpoint, count(*) AS copies,
       max(assigned.response_id) AS last_response_id
FROM assigned GROUP BY head, endpoint
"""
