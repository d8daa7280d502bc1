"""DuckDB reference SQL used by the tests to verify the monitoring queries."""

from matchlake.ingest.sql import LABEL_PAIRS, PARSED_RESPONSES

DAILY_CALL_REPORT = """
SELECT CAST(fetched_at AS DATE) AS call_date, league_id, count(DISTINCT run_id) AS runs,
       count(*) AS calls, count(*) FILTER (http_status = 200) AS answered,
       count(*) FILTER (http_status = 429) AS over_quota,
       count(*) FILTER (http_status IS NULL) AS no_reply,
       calls - answered - over_quota - no_reply AS other_failures, min(quota_left) AS min_quota_left
FROM api_responses GROUP BY 1, 2
"""

STATS_FETCH_ATTEMPTS = f"""
WITH numbered AS (
    SELECT fixture_id, fetched_at, len(elements) > 0 AS delivers,
           row_number() OVER (PARTITION BY fixture_id ORDER BY fetched_at, response_id) AS attempt
    FROM {PARSED_RESPONSES} WHERE endpoint = 'fixtures/statistics' AND fixture_id IS NOT NULL
)
SELECT fixture_id, count(*) AS calls, min(fetched_at) AS first_asked_at,
       min(fetched_at) FILTER (delivers) AS delivered_at,
       coalesce(min(attempt) FILTER (delivers) - 1, count(*)) AS calls_before,
       coalesce(count(*) - min(attempt) FILTER (delivers), 0) AS calls_after
FROM numbered GROUP BY fixture_id
"""

STAT_LABEL_DRIFT = f"""
SELECT label, count(metric) > 0 AS is_known, count(*) AS pairs,
       count(*) - count(raw_value) AS null_values, count(DISTINCT response_id) AS responses,
       min(fetched_at) AS first_seen, max(fetched_at) AS last_seen
FROM {LABEL_PAIRS} GROUP BY label
"""

BACKLOG_FETCH_PLAN = """
SELECT fixture_id, kickoff, ahead // 99 + 1 AS plan_day, CAST(ahead % 99 + 1 AS INTEGER) AS slot
FROM (SELECT *, row_number() OVER (ORDER BY kickoff NULLS LAST, fixture_id) - 1 AS ahead
      FROM raw_matches WHERE status = 'FT' AND NOT has_stats)
"""

COVERAGE_BY_ROUND = """
WITH finished AS (
    SELECT season, round_label,
           CAST(EXISTS (SELECT 1 FROM raw_team_stats AS s
                        WHERE s.fixture_id = m.fixture_id AND team_id = home_team_id) AS INTEGER)
           + CAST(EXISTS (SELECT 1 FROM raw_team_stats AS s
                          WHERE s.fixture_id = m.fixture_id AND team_id = away_team_id) AS INTEGER)
           AS sides
    FROM raw_matches AS m WHERE status = 'FT'
)
SELECT CASE WHEN grouping(season) = 1 THEN 'all' WHEN grouping(round_label) = 1 THEN 'season'
            ELSE 'round' END AS level,
       season, round_label, count(*) AS finished, count(*) FILTER (sides = 2) AS both_sides,
       count(*) FILTER (sides = 1) AS one_side, count(*) FILTER (sides = 0) AS no_side,
       count(*) FILTER (sides = 2) / nullif(count(*), 0) AS complete_share
FROM finished GROUP BY ROLLUP (season, round_label)
"""

# The exact counts that ``distinct_offer_counts`` estimates.
EXACT_OFFER_COUNTS = """
WITH weekly AS (
    SELECT *, CAST(date_trunc('week', fetched_at) AS DATE) AS week_start FROM fixture_records
)
SELECT week_start, count(*) AS records, count(DISTINCT fixture_id) AS fixtures,
       len(list_distinct(list(home_team_id) || list(away_team_id))) AS teams,
       (SELECT count(DISTINCT fixture_id) FROM weekly AS earlier
        WHERE earlier.week_start <= weekly.week_start) AS fixtures_to_date
FROM weekly GROUP BY week_start
"""
