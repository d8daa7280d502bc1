"""Estimate attack and defence strengths with an L2-regularized Poisson model of goals.

A team's expected goals are ``base_rate * attack * the opponent's leakiness``, multiplied by
``home_factor`` at home. Each team's attack and leakiness are two nodes in a graph whose edges count
the matches between them. Log-strengths are fitted with Newton's method, and the home and away rates
are solved in closed form before each step. Each step accounts for the resulting change in the
rates; otherwise, convergence would suffer when one pair of teams accounts for many of the matches.
"""

from math import exp, sqrt

from pyspark.sql import DataFrame

from matchlake.analytics.results import unpivot_result_sides
from matchlake.functions.expressions import exprs, real, stack_rows
from matchlake.operators.linear_systems import Network, solve
from matchlake.schemas import SIDES
from matchlake.sources.scratch import materialize_with_metrics

L2_PENALTY = 5

_MAX_NEWTON_STEPS = 100
_REDUCTION_PER_STEP = 0.1
_RATE_COUPLINGS = ("home_coupling", "away_coupling")
# Keeps the home or away rate positive when no goals were scored at that venue.
_MIN_TOTAL = 1e-9


def fit_poisson_strengths(
    matches: DataFrame, log_tolerance: float = 0.005
) -> DataFrame:
    """Maximize the log-likelihood minus ``L2_PENALTY`` times the sum of squared log-strengths.

    The penalty guarantees a curvature of at least ``2 * L2_PENALTY`` in every direction. A gradient
    below that curvature times ``log_tolerance`` therefore puts the log-strengths within about
    ``log_tolerance`` of the optimum.
    """
    curvature = 2 * L2_PENALTY
    tolerance = real(curvature * log_tolerance)
    node_aggregates = [
        "sum(at_home + away) AS played",
        "sum(goals) AS goals",
        "sum(home_goals) AS home_goals",
    ]
    with Network(
        _build_attack_defence_edges(matches), ["team_id", "attacks"], node_aggregates
    ) as network:
        node_columns = network.nodes.columns
        strengths = network.nodes.selectExpr("*", "0D AS level")
        for _ in range(_MAX_NEWTON_STEPS):
            fitted, home_rate, away_rate = _fit_baseline_rates(network, strengths)
            system = fitted.selectExpr(
                *node_columns,
                "level",
                f"expected + {curvature} AS diagonal",
                "exp(level) AS scale",
                "0D AS solution",
                f"goals - expected - {curvature} * level AS residual",
                *_RATE_COUPLINGS,
            )
            weight = f"{real(home_rate)} * at_home + {real(away_rate)} * away"
            result = solve(
                network, system, weight, tolerance, _REDUCTION_PER_STEP, _RATE_COUPLINGS
            )
            if result.steps == 0:
                return _pivot_strengths_by_team(result.rows, home_rate, away_rate)
            damped_step = f"solution / {real(max(result.largest, 1))}"
            strengths = result.rows.selectExpr(
                *node_columns, f"level + {damped_step} AS level"
            )
    raise ArithmeticError(f"the strengths did not settle in {_MAX_NEWTON_STEPS} steps")


def _build_attack_defence_edges(matches: DataFrame) -> DataFrame:
    """Build edges between opposing attacks and defences, with the attacker's matches and goals."""
    edge_endpoints = stack_rows(
        ("team_id", "attacks", "other_team_id", "other_attacks"),
        [
            ("scorer", "true", "conceder", "false"),
            ("conceder", "false", "scorer", "true"),
        ],
    )
    return (
        unpivot_result_sides(matches.filter("home_goals >= 0 AND away_goals >= 0"))
        .groupBy(*exprs("team_id AS scorer", "opponent_id AS conceder"))
        .agg(
            *exprs(
                "count_if(venue = 'home') AS at_home",
                "count_if(venue = 'away') AS away",
                "sum(goals) AS goals",
                "sum(if(venue = 'home', goals, 0)) AS home_goals",
            )
        )
        .selectExpr("* EXCEPT (scorer, conceder)", edge_endpoints)
    )


def _fit_baseline_rates(
    network: Network, strengths: DataFrame
) -> tuple[DataFrame, float, float]:
    """Mean-centre the log-strengths, fit the home and away rates, and add ``expected`` goals.

    Centring moves the attack and leakiness means into the rates, which are not regularized. A
    node's coupling to a rate is its expected goals at that venue divided by the square root of the
    venue's total goals.
    """
    exposures, metrics = materialize_with_metrics(
        network.gather(
            strengths, "exp(level)", home_exposure="at_home", away_exposure="away"
        ),
        home_goals=_attack_total_expr("home_goals"),
        away_goals=_attack_total_expr("goals - home_goals"),
        home_exposure=_attack_total_expr("exp(level) * home_exposure"),
        away_exposure=_attack_total_expr("exp(level) * away_exposure"),
        attack_level="zeroifnull(avg(if(attacks, level, NULL)))",
        leak_level="zeroifnull(avg(if(attacks, NULL, level)))",
    )
    rates = {
        venue: metrics[f"{venue}_goals"] / metrics[f"{venue}_exposure"]
        for venue in SIDES
    }
    expected = {
        venue: f"{real(rates[venue])} * exp(level) * {venue}_exposure"
        for venue in SIDES
    }
    mean_level = (
        f"if(attacks, {real(metrics['attack_level'])}, {real(metrics['leak_level'])})"
    )
    centred = exposures.selectExpr(
        "* EXCEPT (level)",
        f"{' + '.join(expected.values())} AS expected",
        *(
            f"{expected[venue]} / {real(sqrt(metrics[venue + '_goals']))} AS {venue}_coupling"
            for venue in SIDES
        ),
        f"level - {mean_level} AS level",
    )
    rate_scale = exp(metrics["attack_level"] + metrics["leak_level"])
    return centred, rates["home"] * rate_scale, rates["away"] * rate_scale


def _attack_total_expr(value_expr: str) -> str:
    return f"greatest(sum(if(attacks, {value_expr}, 0D)), {real(_MIN_TOTAL)})"


def _pivot_strengths_by_team(
    strengths: DataFrame, home_rate: float, away_rate: float
) -> DataFrame:
    return strengths.groupBy("team_id").agg(
        *exprs(
            "max(played) AS played",
            "exp(max(if(attacks, level, NULL))) AS attack",
            "exp(max(if(attacks, NULL, level))) AS leakiness",
            f"{real(away_rate)} AS base_rate",
            f"{real(home_rate / away_rate)} AS home_factor",
        )
    )
