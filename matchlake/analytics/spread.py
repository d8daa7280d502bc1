"""Distribution profiling and outlier detection for the stored metrics."""

from pyspark.sql import DataFrame

from matchlake.functions.expressions import exprs, unpivot_metrics, quoted, stack_rows
from matchlake.schemas import METRIC_NAMES, FIXTURE_TEAM_KEY
from matchlake.sources.scratch import materialize

# The relative rank error of an approximate quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000

# Minimum number of non-null values per team and metric required for outlier detection.
MIN_SAMPLE_SIZE = 10
# Values more than this many interquartile ranges below Q1 or above Q3 are outliers.
IQR_MULTIPLIER = 3


def profile_metrics(team_stats: DataFrame) -> DataFrame:
    """Return one row per metric with exact counts, min, max, mean and sample standard deviation."""
    metric_stats = (
        team_stats.selectExpr(unpivot_metrics(METRIC_NAMES))
        .groupBy("metric")
        .agg(
            *exprs(
                "count_if(value IS NULL) AS null_count",
                "count(value) AS value_count",
                "count(DISTINCT value) AS distinct_count",
                "min(value) AS min_value",
                "max(value) AS max_value",
                "avg(value) AS mean_value",
                "stddev_samp(value) AS std_dev",
            )
        )
    )
    metric_names_sql = stack_rows(["metric"], [[quoted(name)] for name in METRIC_NAMES])
    return (
        team_stats.sparkSession.sql(f"SELECT {metric_names_sql}")
        .join(metric_stats, "metric", "left")
        .fillna(0, ["null_count", "value_count", "distinct_count"])
    )


def estimate_season_quantiles(matches: DataFrame, team_stats: DataFrame) -> DataFrame:
    """Estimate each metric's 5th, 50th and 95th percentile per season, from mergeable sketches."""
    quantiles_sql = (
        f"percentile_approx(value, array(0.05, 0.5, 0.95), {QUANTILE_ACCURACY})"
    )
    return (
        team_stats.join(matches.select("fixture_id", "season"), "fixture_id")
        .selectExpr("season", unpivot_metrics(METRIC_NAMES))
        .filter("value IS NOT NULL")
        .groupBy("season", "metric")
        .agg(*exprs("count(*) AS value_count", f"{quantiles_sql} AS cuts"))
        .selectExpr(
            "* EXCEPT (cuts)", "cuts[0] AS p05", "cuts[1] AS p50", "cuts[2] AS p95"
        )
    )


def find_extreme_outliers(team_stats: DataFrame) -> DataFrame:
    """Return values outside the IQR bounds for their team and metric.

    Values are compared as integer hundredths so rounding errors cannot push one across a bound.
    """

    def is_outlier_sql(scaled_value: str, q1: str, q3: str) -> str:
        return f"greatest({q1} - {scaled_value}, {scaled_value} - {q3}) > {IQR_MULTIPLIER} * ({q3} - {q1})"

    scaled_stats = team_stats.filter("team_id IS NOT NULL").selectExpr(
        "stat_id",
        *FIXTURE_TEAM_KEY,
        *(f"bigint({name} * 100L) AS {name}" for name in METRIC_NAMES),
    )
    metric_columns = [(name, f"q1_{name}", f"q3_{name}") for name in METRIC_NAMES]
    unpivot_sql = stack_rows(
        ("metric", "value", "q1", "q3"),
        [(quoted(columns[0]), *columns) for columns in metric_columns],
    )
    return (
        scaled_stats.join(materialize(_compute_team_quartiles(scaled_stats)), "team_id")
        .filter(" OR ".join(is_outlier_sql(*columns) for columns in metric_columns))
        .selectExpr("stat_id", *FIXTURE_TEAM_KEY, unpivot_sql)
        .filter(is_outlier_sql("value", "q1", "q3"))
        .selectExpr(
            "stat_id",
            "metric",
            *FIXTURE_TEAM_KEY,
            *(f"{name} / 100 AS {name}" for name in ("value", "q1", "q3")),
        )
    )


def _compute_team_quartiles(team_stats: DataFrame) -> DataFrame:
    """Return one row per team with ``q1_`` and ``q3_`` columns for each metric.

    Quartiles are null if the sample is too small or the IQR is zero. They are computed exactly from
    counts per distinct value, so a single task only receives a team's distinct values, regardless
    of its row count.
    """
    partition_clause = "PARTITION BY team_id, place"
    quartiles = (
        team_stats.selectExpr(
            "team_id", f"posexplode(array({', '.join(METRIC_NAMES)})) AS (place, value)"
        )
        .filter("value IS NOT NULL")
        .groupBy("team_id", "place", "value")
        .count()
        .selectExpr(
            "*",
            f"sum(count) OVER ({partition_clause} ORDER BY value ROWS UNBOUNDED PRECEDING) AS up_to_here",
            f"sum(count) OVER ({partition_clause}) AS total",
        )
        .filter(f"total >= {MIN_SAMPLE_SIZE}")
        .groupBy("team_id", "place")
        .agg(
            *exprs(
                "min(value) FILTER (WHERE 4 * up_to_here >= total) AS q1",
                "min(value) FILTER (WHERE 4 * up_to_here >= 3 * total) AS q3",
            )
        )
        .filter("q1 < q3")
    )
    pivot_exprs = (
        f"max(if(place = {metric_index}, {quartile}, NULL)) AS {quartile}_{name}"
        for metric_index, name in enumerate(METRIC_NAMES)
        for quartile in ("q1", "q3")
    )
    return quartiles.groupBy("team_id").agg(*exprs(*pivot_exprs))
