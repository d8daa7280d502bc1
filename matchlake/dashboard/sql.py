"""DuckDB reference SQL that the tests use to verify the dashboard queries."""

from matchlake.dashboard.views import CHARTED_METRICS
from matchlake.functions.sql import unpivot_metrics
from matchlake.marts.sql import MATCH_DETAILS, TEAM_SUMMARY
from matchlake.marts.summary import AVERAGES, COMPARED_AVERAGES
from matchlake.schemas import SIDES

_NEWEST_FIRST = "ORDER BY match_date DESC NULLS FIRST, fixture_id"
_SCORE_LINE = ("home_team", "home_goals", "away_goals", "away_team")


def _format_label_sql(template: str, *columns: str) -> str:
    format_args = ", ".join(
        f"coalesce(CAST({column} AS VARCHAR), '?')" for column in columns
    )
    return f"format('{template}', {format_args})"


def _unnest_charted_metrics(side: str) -> str:
    values = ", ".join(f"CAST({side}_{metric} AS DOUBLE)" for metric in CHARTED_METRICS)
    return f"unnest([{values}])"


_CHARTED_NAMES = f"unnest({list(CHARTED_METRICS)})"

TEAMS_BY_POSSESSION = f"""
SELECT team_name, matches_with_stats, avg_possession,
       row_number() OVER (ORDER BY avg_possession DESC NULLS FIRST, team_name) AS position
FROM ({TEAM_SUMMARY})
"""

TEAM_LEADERBOARD = f"""
SELECT metric, team_name, value,
       row_number() OVER (PARTITION BY metric ORDER BY value NULLS LAST, team_name) AS position
FROM {unpivot_metrics(f"({TEAM_SUMMARY})", AVERAGES)}
"""

TEAM_PICKER = """
SELECT team_name, row_number() OVER (ORDER BY team_name) AS position
FROM raw_teams SEMI JOIN raw_team_stats USING (team_id) GROUP BY team_name
"""

MATCH_PICKER = f"""
SELECT fixture_id, match_date, {_format_label_sql("{} {}-{} {} ({})", *_SCORE_LINE, "match_date")} AS label,
       row_number() OVER ({_NEWEST_FIRST}) AS position
FROM ({MATCH_DETAILS})
"""

MATCHES_BY_DATE = f"""
SELECT *, {_format_label_sql("{} {} - {} {}", *_SCORE_LINE)} AS headline,
       {_format_label_sql("Vainqueur : {} · Journée {}", "winner", "round_label")} AS caption
FROM ({MATCH_DETAILS}) {_NEWEST_FIRST}
"""

DASHBOARD_DEFAULTS = f"""
WITH latest AS ({MATCHES_BY_DATE} LIMIT 1)
SELECT CAST(coalesce(sum(matches_with_stats), 0) AS BIGINT) AS stat_rows,
       (SELECT fixture_id FROM latest) AS latest_fixture_id,
       (SELECT match_date FROM latest) AS latest_match_date,
       min(team_name) AS team_a, max(team_name) AS team_b
FROM ({TEAM_SUMMARY})
"""

MATCH_SIDE_BY_SIDE = f"WITH details AS ({MATCH_DETAILS})" + " UNION ALL ".join(f"""
    SELECT fixture_id, '{side}' AS side, {_CHARTED_NAMES} AS metric, {side}_team AS team_name,
           {_unnest_charted_metrics(side)} AS value
    FROM details
    """ for side in SIDES)

MATCH_VIEW = f"""
SELECT request_id, {_CHARTED_NAMES} AS metric, fixture_id, headline, caption,
       {_unnest_charted_metrics("home")} AS home_value, {_unnest_charted_metrics("away")} AS away_value
FROM (SELECT DISTINCT * FROM view_requests WHERE view_name = 'match')
JOIN ({MATCHES_BY_DATE}) USING (fixture_id)
"""

_COMPARISON_REQUESTS = """
(SELECT DISTINCT * FROM view_requests
 WHERE view_name = 'comparison' AND team_a IS NOT NULL AND team_b IS NOT NULL)
"""

COMPARE_TEAMS = f"""
WITH averages AS {unpivot_metrics(f"({TEAM_SUMMARY})", COMPARED_AVERAGES)}
SELECT request_id, a.metric, team_a, team_b, a.value AS value_a, b.value AS value_b
FROM {_COMPARISON_REQUESTS}
JOIN averages AS a ON a.team_name = team_a
JOIN averages AS b ON b.team_name = team_b AND b.metric = a.metric
"""

POPULAR_COMPARISONS = f"""
SELECT least(team_a, team_b) AS team_a, greatest(team_a, team_b) AS team_b, count(*) AS requests
FROM {_COMPARISON_REQUESTS} GROUP BY 1, 2
QUALIFY count(*) * 100 >= sum(count(*)) OVER ()
"""
