"""Team ratings from wins, draws and losses."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchlake.analytics.results import OUTCOME_COUNTS, unpivot_result_sides
from matchlake.functions.expressions import exprs
from matchlake.marts.staging import stage_matches
from matchlake.operators.components import connected_components
from matchlake.operators.keyed import null_safe_join, union_all
from matchlake.operators.linear_systems import Network, solve
from matchlake.sources.scratch import materialize, observe_metrics
from matchlake.sources.tables import empty_dataframe

ELO_START = 1500
ELO_SCALE = 400
ELO_K_FACTOR = 32


def find_connected_teams(teams: DataFrame, matches: DataFrame) -> DataFrame:
    """Find connected components over finished matches. Ratings are comparable only within one."""
    edges = stage_matches(matches).select("home_team_id", "away_team_id").dropna()
    singleton_candidates = [
        teams,
        edges.filter("home_team_id = away_team_id").toDF("team_id", "itself"),
    ]
    members = (
        union_all(
            [
                connected_components(edges).toDF("team_id", "group_id"),
                *(
                    df.selectExpr("team_id", "team_id AS group_id")
                    for df in singleton_candidates
                ),
            ]
        )
        .groupBy("team_id")
        .agg(F.expr("min(group_id) AS group_id"))
    )
    group_sizes = members.groupBy("group_id").agg(F.expr("count(*) AS group_size"))
    return null_safe_join(members, group_sizes, ["group_id"])


def compute_colley_ratings(
    matches: DataFrame, relative_error: float = 0.005
) -> DataFrame:
    """Rate teams by Colley's method, which adjusts win rate for opponent strength.

    The Colley matrix is diagonally dominant by 2, so each rating's error is bounded by half the
    largest residual, plus a quarter more for the tolerance allowed on hub nodes. The solver stops
    once this bound guarantees ``relative_error``.
    """
    matchups = (
        unpivot_result_sides(matches)
        .groupBy("team_id", F.expr("opponent_id AS other_team_id"))
        .agg(*exprs("count(*) AS played", *OUTCOME_COUNTS))
        .drop("drawn")
    )
    agg_exprs = [f"sum({column}) AS {column}" for column in ("played", "won", "lost")]
    with Network(matchups, ["team_id"], agg_exprs) as network:
        system = network.nodes.selectExpr(
            "*",
            "2D + played AS diagonal",
            "1D AS scale",
            "0.5D AS solution",
            "(won - lost) / 2 AS residual",
        )
        tolerance = f"greatest(1.5 * {relative_error} * min(abs(solution)), 1e-10)"
        solution = solve(network, system, "-played", tolerance)
    return solution.rows.selectExpr(
        "team_id", "played", "won", "lost", "solution AS rating"
    )


def compute_monthly_elo(matches: DataFrame) -> DataFrame:
    """Compute each team's Elo rating at the end of each month in which it played.

    Ratings are fixed within a month, then updated from the mean of actual minus expected score.
    Each month is one iteration, regardless of match count, and reads only its own partition.
    """
    matchups, observation = observe_metrics(
        unpivot_result_sides(matches.filter("kickoff IS NOT NULL"))
        .groupBy(
            F.expr("trunc(CAST(kickoff AS date), 'MM') AS month"),
            "team_id",
            "opponent_id",
        )
        .agg(*exprs("count(*) AS played", "sum(least(points, 2)) / 2 AS score")),
        {"months": "sort_array(collect_set(string(month)))"},
    )
    matchups = materialize(matchups, partition_by="month")
    ratings = empty_dataframe(
        matches.sparkSession,
        "team_id bigint, month_start date, played bigint, rating double",
    )
    history = [ratings]
    for month in observation.get["months"]:
        ratings = materialize(_apply_monthly_elo_update(ratings, matchups, month))
        history.append(ratings)
    return union_all(history).filter("played IS NOT NULL")


def _apply_monthly_elo_update(
    ratings: DataFrame, matchups: DataFrame, month: str
) -> DataFrame:
    """Return all ratings after one month's update. ``played`` is null for inactive teams."""
    # Both lookups use the same projection so that Spark can reuse one exchange for both joins.
    team_ratings = ratings.selectExpr("team_id AS own_id", "rating AS strength")
    opponent_ratings = ratings.selectExpr(
        "team_id AS opponent_id", "rating AS opposition"
    )
    rating_diff = f"(coalesce(strength, {ELO_START}) - coalesce(opposition, {ELO_START})) / {ELO_SCALE}"
    score_residuals = (
        matchups.filter(f"month = DATE '{month}'")
        .join(team_ratings, F.expr("team_id = own_id"), "left")
        .join(opponent_ratings, "opponent_id", "left")
        .selectExpr(
            "team_id",
            "played",
            f"score - played / (1 + power(10, -{rating_diff})) AS surprise",
        )
    )
    rating_change = f"zeroifnull({ELO_K_FACTOR} * sum(surprise) / sum(played))"
    return (
        union_all([score_residuals, ratings.select("team_id", "rating")])
        .groupBy("team_id")
        .agg(
            *exprs(
                f"DATE '{month}' AS month_start",
                "sum(played) AS played",
                f"coalesce(max(rating), {ELO_START}) + {rating_change} AS rating",
            )
        )
    )
