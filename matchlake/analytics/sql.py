"""DuckDB reference queries used by the tests to verify the analytics results."""

from matchlake.functions.sql import unpivot_metrics
from matchlake.loading.sql import FIRST_STORED_STATS
from matchlake.marts.sql import TEAM_SEASON_SUMMARY, TEAM_SUMMARY
from matchlake.marts.summary import AVERAGES, COMPARED_AVERAGES
from matchlake.quality.sql import LATEST_LISTINGS
from matchlake.schemas import METRIC_NAMES


def _result_sides_sql(matches: str) -> str:
    return f"""
    (SELECT *, CASE WHEN goals > conceded THEN 'W' WHEN goals < conceded THEN 'L' ELSE 'D' END
               AS outcome,
            CASE outcome WHEN 'W' THEN 3 WHEN 'D' THEN 1 ELSE 0 END AS earned
     FROM (SELECT *, unnest(['home', 'away']) AS venue,
                  unnest([home_team_id, away_team_id]) AS team_id,
                  unnest([away_team_id, home_team_id]) AS opponent_id,
                  unnest([home_goals, away_goals]) AS goals,
                  unnest([away_goals, home_goals]) AS conceded
           FROM {matches} WHERE status = 'FT')
     WHERE goals IS NOT NULL AND conceded IS NOT NULL AND team_id <> opponent_id)
    """


RESULT_SIDES = _result_sides_sql("raw_matches")
SIDES_WITH_STATS = f"""
(SELECT * FROM {RESULT_SIDES} JOIN {FIRST_STORED_STATS} USING (fixture_id, team_id))
"""

_OUTCOME_COUNTS = """
count(*) FILTER (outcome = 'W') AS won, count(*) FILTER (outcome = 'D') AS drawn,
count(*) FILTER (outcome = 'L') AS lost
"""
_RECORD_AGGREGATES = f"""
count(*) AS played, {_OUTCOME_COUNTS},
CAST(sum(goals) AS BIGINT) AS goals_for, CAST(sum(conceded) AS BIGINT) AS goals_against
"""

LEAGUE_STANDINGS = f"""
SELECT *, row_number() OVER (PARTITION BY league_id, season
                             ORDER BY points DESC, goals_for - goals_against DESC, goals_for DESC,
                                      team_id) AS position
FROM (SELECT league_id, requested_season AS season, team_id, {_RECORD_AGGREGATES},
             CAST(sum(earned) AS BIGINT) AS points
      FROM {_result_sides_sql(LATEST_LISTINGS)} GROUP BY league_id, requested_season, team_id)
"""

HOME_AWAY_SPLITS = f"""
SELECT team_id, place AS venue, {_RECORD_AGGREGATES}, count(*) FILTER (conceded = 0) AS clean_sheets,
       CAST(sum(earned) AS DOUBLE) / count(*) AS points_per_match
FROM (SELECT *, unnest([venue, 'all']) AS place FROM {RESULT_SIDES}) GROUP BY team_id, place
"""

HEAD_TO_HEAD = f"""
SELECT team_id AS team_a_id, opponent_id AS team_b_id, count(*) AS meetings,
       count(*) FILTER (outcome = 'W') AS wins_a, count(*) FILTER (outcome = 'D') AS draws,
       count(*) FILTER (outcome = 'L') AS wins_b, CAST(sum(goals) AS BIGINT) AS goals_a,
       CAST(sum(conceded) AS BIGINT) AS goals_b,
       last(fixture_id ORDER BY kickoff NULLS FIRST, fixture_id) AS last_fixture_id
FROM {RESULT_SIDES} WHERE team_id < opponent_id GROUP BY team_id, opponent_id
"""

TEAM_FORM = f"""
SELECT team_id, fixture_id,
       row_number() OVER (PARTITION BY team_id ORDER BY kickoff, fixture_id) AS match_number,
       CAST(sum(earned) OVER (PARTITION BY team_id, season ORDER BY kickoff, fixture_id) AS BIGINT)
           AS season_points,
       string_agg(outcome, '') OVER last_five AS form,
       avg(shots_on_target) OVER last_five AS recent_shots_on_target
FROM {RESULT_SIDES} LEFT JOIN {FIRST_STORED_STATS} USING (fixture_id, team_id)
WHERE kickoff IS NOT NULL
WINDOW last_five AS (PARTITION BY team_id ORDER BY kickoff, fixture_id ROWS 4 PRECEDING)
"""

TEAM_STREAKS = f"""
WITH numbered AS (
    SELECT team_id, outcome, outcome <> 'L' AS unbeaten,
           row_number() OVER (PARTITION BY team_id ORDER BY kickoff, fixture_id) AS number
    FROM {RESULT_SIDES} WHERE kickoff IS NOT NULL
),
islands AS (
    SELECT *, number - row_number() OVER (PARTITION BY team_id, outcome ORDER BY number) AS run,
           number - row_number() OVER (PARTITION BY team_id, unbeaten ORDER BY number) AS spell
    FROM numbered
),
measured AS (
    SELECT *, count(*) OVER (PARTITION BY team_id, outcome, run) AS run_length,
           count(*) OVER (PARTITION BY team_id, unbeaten, spell) AS spell_length
    FROM islands
)
SELECT team_id, coalesce(max(run_length) FILTER (outcome = 'W'), 0) AS longest_winning,
       coalesce(max(spell_length) FILTER (unbeaten), 0) AS longest_unbeaten,
       coalesce(max(run_length) FILTER (outcome = 'L'), 0) AS longest_losing,
       arg_max(outcome, number) AS current_outcome, arg_max(run_length, number) AS current_length
FROM measured GROUP BY team_id
"""

STATS_FOR_AND_AGAINST = f"""
WITH sides AS {SIDES_WITH_STATS}
SELECT own.team_id, count(*) AS played,
       avg(own.shots_total) AS shots_for, avg(rival.shots_total) AS shots_against,
       avg(own.corners) AS corners_for, avg(rival.corners) AS corners_against,
       sum(own.goals) FILTER (own.shots_on_target IS NOT NULL)
           / nullif(sum(own.shots_on_target), 0) AS conversion_for,
       sum(rival.goals) FILTER (rival.shots_on_target IS NOT NULL)
           / nullif(sum(rival.shots_on_target), 0) AS conversion_against
FROM sides AS own
JOIN sides AS rival ON rival.fixture_id = own.fixture_id AND rival.team_id = own.opponent_id
GROUP BY own.team_id
"""

POSSESSION_OUTCOMES = f"""
SELECT venue, CAST(least(floor(possession / 10) * 10, 90) AS INTEGER) AS band, count(*) AS sides,
       {_OUTCOME_COUNTS}, won / sides AS win_rate, avg(goals) AS avg_goals
FROM {SIDES_WITH_STATS} WHERE possession BETWEEN 0 AND 100 GROUP BY venue, band
"""

METRIC_CORRELATIONS = f"""
WITH observed AS {unpivot_metrics(SIDES_WITH_STATS, ("goals", *METRIC_NAMES))},
variables AS (SELECT unnest({["goals", *METRIC_NAMES]}) AS metric),
measured AS (
    SELECT a.metric AS metric_a, b.metric AS metric_b, count(*) AS observations,
           CASE WHEN count(DISTINCT a.value) > 1 AND count(DISTINCT b.value) > 1
                THEN corr(a.value, b.value) END AS correlation
    FROM observed AS a JOIN observed AS b ON a.stat_id = b.stat_id AND a.metric < b.metric
    WHERE a.value IS NOT NULL AND b.value IS NOT NULL GROUP BY 1, 2
)
SELECT a.metric AS metric_a, b.metric AS metric_b, coalesce(observations, 0) AS observations,
       correlation
FROM variables AS a JOIN variables AS b ON a.metric < b.metric
LEFT JOIN measured ON measured.metric_a = a.metric AND measured.metric_b = b.metric
"""

PROFILE_TEAM_STATS = " UNION ALL ".join(f"""
    SELECT '{name}' AS metric, count(*) - count(value) AS null_count, count(value) AS value_count,
           count(DISTINCT value) AS distinct_count, min(value) AS min_value,
           max(value) AS max_value, avg(value) AS mean_value, stddev_samp(value) AS std_dev
    FROM (SELECT CAST({name} AS DOUBLE) AS value FROM raw_team_stats)
    """ for name in METRIC_NAMES)

# The sorted values whose quantiles ``metric_quantiles`` estimates.
SEASON_METRIC_VALUES = f"""
SELECT season, metric, list(value ORDER BY value) AS sorted_values
FROM {unpivot_metrics("raw_team_stats", METRIC_NAMES)} JOIN raw_matches USING (fixture_id)
WHERE value IS NOT NULL GROUP BY season, metric
"""

UNUSUAL_PERFORMANCES = f"""
WITH figures AS (
    SELECT * FROM {unpivot_metrics("raw_team_stats", METRIC_NAMES, "DECIMAL(14, 2)")}
    WHERE team_id IS NOT NULL AND value IS NOT NULL
),
quartiles AS (
    SELECT team_id, metric,
           list(value ORDER BY value)[CAST(ceil(count(*) / 4) AS BIGINT)] AS low,
           list(value ORDER BY value)[CAST(ceil(3 * count(*) / 4) AS BIGINT)] AS high
    FROM figures GROUP BY team_id, metric HAVING count(*) >= 10
)
SELECT stat_id, metric, fixture_id, team_id, CAST(value AS DOUBLE) AS value,
       CAST(low AS DOUBLE) AS q1, CAST(high AS DOUBLE) AS q3
FROM figures JOIN quartiles USING (team_id, metric)
WHERE low < high AND figures.value NOT BETWEEN low - 3 * (high - low) AND high + 3 * (high - low)
"""

SEASON_LEADERS = f"""
SELECT season, metric, team_name, value,
       CAST(rank() OVER (PARTITION BY season, metric ORDER BY value DESC) AS INTEGER) AS position,
       matches_with_stats
FROM {unpivot_metrics(f"({TEAM_SEASON_SUMMARY})", AVERAGES)}
WHERE season IS NOT NULL AND value IS NOT NULL QUALIFY "position" <= 10
"""

TEAM_PERCENTILES = f"""
SELECT team_name, metric, value,
       CASE WHEN value IS NOT NULL
            THEN 100 * count(value) OVER (PARTITION BY metric ORDER BY value)
                 / count(value) OVER (PARTITION BY metric) END AS percentile
FROM {unpivot_metrics(f"({TEAM_SUMMARY})", COMPARED_AVERAGES)}
"""
