"""Data coverage reports and backfill scheduling."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchlake.functions.expressions import exprs
from matchlake.marts.staging import join_home_and_away, stage_matches
from matchlake.operators.keyed import union_all
from matchlake.operators.ordered import with_row_number
from matchlake.schemas import FINISHED_STATUS, FIXTURE_TEAM_KEY

DAILY_QUOTA = 100

# 2^15 buckets give a standard error of about 0.6% and use at most 32 KB per sketch.
_SKETCH_BITS = 15


def plan_backlog(matches: DataFrame, daily_quota: int = DAILY_QUOTA) -> DataFrame:
    """Assign a fetch day and slot to each finished match without statistics, oldest first.

    One call from each day's quota is reserved for the fixture listing.
    """
    if daily_quota < 2:
        raise ValueError(
            "the daily quota must allow for a listing and a statistics call"
        )
    backlog = matches.filter(f"status = '{FINISHED_STATUS}' AND NOT has_stats")
    oldest_first = [F.asc_nulls_last("kickoff"), "fixture_id"]
    return with_row_number(
        backlog.select("fixture_id", "kickoff"), oldest_first
    ).selectExpr(
        "fixture_id",
        "kickoff",
        f"(position - 1) DIV {daily_quota - 1} + 1 AS plan_day",
        f"int((position - 1) % {daily_quota - 1} + 1) AS slot",
    )


def compute_stats_coverage(matches: DataFrame, team_stats: DataFrame) -> DataFrame:
    """Count finished matches by how many sides have statistics, per round, season and overall."""
    covered = (
        team_stats.selectExpr(*FIXTURE_TEAM_KEY)
        .distinct()
        .selectExpr("*", "1 AS covered")
    )
    per_round = (
        join_home_and_away(stage_matches(matches), covered, FIXTURE_TEAM_KEY, "left")
        .groupBy("season", "round_label", "home_covered", "away_covered")
        .agg(F.expr("count(*) AS matches"))
        .selectExpr("*", "zeroifnull(home_covered) + zeroifnull(away_covered) AS sides")
    )
    # A rollup over empty input has no grand total, so add a zero-count row to guarantee one.
    zero_count_row = matches.sparkSession.sql("SELECT 0L AS matches")
    count_exprs = (
        f"sum(if(sides = {sides}, matches, 0)) AS {name}"
        for name, sides in (("both_sides", 2), ("one_side", 1), ("no_side", 0))
    )
    level = "CASE grouping_id() WHEN 0 THEN 'round' WHEN 1 THEN 'season' ELSE 'all' END"
    return (
        union_all([per_round, zero_count_row])
        .rollup("season", "round_label")
        .agg(*exprs(f"{level} AS level", "sum(matches) AS finished", *count_exprs))
        .filter("finished > 0 OR level = 'all'")
        .selectExpr(
            "level",
            "* EXCEPT (level)",
            "try_divide(both_sides, finished) AS complete_share",
        )
    )


def estimate_weekly_distinct_counts(fixture_records: DataFrame) -> DataFrame:
    """Estimate distinct fixtures and teams per week, and cumulative distinct fixtures.

    Only HyperLogLog sketches are shuffled, and the running union reads one row per calendar week.
    """
    fixture_sketch, home_sketch, away_sketch = (
        f"hll_sketch_agg({column}, {_SKETCH_BITS})"
        for column in ("fixture_id", "home_team_id", "away_team_id")
    )
    day = "CAST(fetched_at AS date)"
    weekly = fixture_records.groupBy(
        F.expr(f"date_sub({day}, weekday({day})) AS week_start")
    ).agg(
        *exprs(
            "count(*) AS records",
            f"{fixture_sketch} AS sketch",
            f"hll_sketch_estimate(hll_union({home_sketch}, {away_sketch})) AS teams",
        )
    )
    return weekly.selectExpr(
        "week_start",
        "records",
        "hll_sketch_estimate(sketch) AS fixtures",
        "teams",
        "hll_sketch_estimate(hll_union_agg(sketch) OVER (ORDER BY week_start)) AS fixtures_to_date",
    )
