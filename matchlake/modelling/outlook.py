"""Season projections for each league by Monte Carlo simulation of its remaining fixtures.

Each simulated result is derived from a hash of the fixture id and simulation id. Both teams
therefore get the same result without sharing state, and task retries are deterministic.
"""

from itertools import chain, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchlake.analytics.results import OUTCOME_COUNTS, unpivot_result_sides
from matchlake.functions.expressions import exprs, quoted, stack_rows
from matchlake.ingest.responses import get_latest_listings
from matchlake.marts.staging import join_home_and_away
from matchlake.operators.keyed import null_safe_join, union_all
from matchlake.sources.scratch import materialize

UNPLAYED_STATUSES = ("NS", "TBD", "PST")

# With 10,240 simulations, the standard error of an estimated probability is under 0.005.
SIMULATION_BLOCKS = 16
SIMULATIONS_PER_BLOCK = 640

_LEAGUE_KEY = ["league_id", "season"]
_TEAM_KEY = [*_LEAGUE_KEY, "team_id"]
_GAMES_PER_ROW = 256


def simulate_season(
    responses: DataFrame, num_blocks: int = SIMULATION_BLOCKS
) -> DataFrame:
    """Return each team's ``points``, ``remaining`` fixtures, ``expected_points`` and ``p_first``.

    Each outcome of a remaining fixture is weighted by both teams' corresponding results that
    season, with add-one smoothing. Expected points are computed exactly. ``p_first`` is the
    fraction of simulations in which the team finishes first, with ties split equally.
    """
    if num_blocks < 1:
        raise ValueError(f"at least one block of play-outs is needed, not {num_blocks}")
    match_columns = (
        "status",
        "home_team_id",
        "away_team_id",
        "home_goals",
        "away_goals",
    )
    fixtures = materialize(
        get_latest_listings(
            responses, "league_id", "requested_season AS season", *match_columns
        )
    )
    standings = materialize(
        unpivot_result_sides(fixtures)
        .groupBy(*_TEAM_KEY)
        .agg(*exprs(*OUTCOME_COUNTS, "sum(points) AS points"))
    )
    games = materialize(_get_remaining_games(fixtures, standings))
    agg_exprs = exprs(
        "zeroifnull(sum(points)) AS points",
        "count(expected) AS remaining",
        "zeroifnull(sum(points)) + zeroifnull(sum(expected)) AS expected_points",
    )
    teams = materialize(
        union_all([standings, games]).groupBy(*_TEAM_KEY).agg(*agg_exprs)
    )
    return teams.join(
        _simulate_title_counts(_filter_title_contenders(teams), games, num_blocks),
        _TEAM_KEY,
        "left",
    ).selectExpr(
        *teams.columns,
        f"zeroifnull(titles) / {num_blocks * SIMULATIONS_PER_BLOCK} AS p_first",
    )


def _get_remaining_games(fixtures: DataFrame, standings: DataFrame) -> DataFrame:
    """Return ``expected`` points and ``game`` simulation inputs per remaining fixture and team."""
    remaining = fixtures.filter(
        f"status IN ({', '.join(map(quoted, UNPLAYED_STATUSES))}) AND home_team_id <> away_team_id"
    )
    unpivot_expr = stack_rows(
        ("team_id", "is_home", "win"),
        [("home_team_id", "true", "home"), ("away_team_id", "false", "away")],
    )
    return (
        join_home_and_away(remaining, standings, _TEAM_KEY, "left")
        .selectExpr(
            "*",
            "1 + zeroifnull(home_won) + zeroifnull(away_lost) AS home",
            "1 + zeroifnull(home_drawn) + zeroifnull(away_drawn) AS draw",
            "1 + zeroifnull(home_lost) + zeroifnull(away_won) AS away",
        )
        .selectExpr("*", "home + draw + away AS total", unpivot_expr)
        .selectExpr(
            *_TEAM_KEY,
            "(3 * win + draw) / total AS expected",
            "struct(xxhash64(fixture_id) AS seed, is_home, home / total AS draw_from, "
            "(home + draw) / total AS away_from) AS game",
        )
    )


def _filter_title_contenders(teams: DataFrame) -> DataFrame:
    """Keep the teams that can still reach their league leader's current points."""
    leader_points = teams.groupBy(*_LEAGUE_KEY).agg(F.expr("max(points) AS to_reach"))
    return null_safe_join(teams, leader_points, _LEAGUE_KEY).filter(
        "points + 3 * remaining >= to_reach"
    )


def _simulate_title_counts(
    contenders: DataFrame, games: DataFrame, num_blocks: int
) -> DataFrame:
    """Count the simulations in which each team finishes first, splitting ties equally.

    Work is partitioned by league, season and simulation block. Each task streams through the teams,
    retaining only the simulations in which a team matches or exceeds the running maximum points.
    """
    sort_columns = [*_LEAGUE_KEY, "block", "team_id", "points"]

    def sample_uniform(seeds, simulation_ids):
        # Constants and shifts are taken from the SplitMix64 generator.
        state = seeds.view(np.uint64) + simulation_ids * np.uint64(0x9E3779B97F4A7C15)
        for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
            state = (state ^ (state >> np.uint64(shift))) * np.uint64(factor)
        return (state >> np.uint64(11)) / 2.0**53

    def simulate_points(team_games, simulation_ids):
        seeds, is_home, draw_threshold, away_threshold = (
            field.to_numpy(zero_copy_only=False)[:, None]
            for field in team_games.values.flatten()
        )
        samples = sample_uniform(seeds, simulation_ids)
        home_wins = samples < draw_threshold
        away_wins = samples >= away_threshold
        return (
            3 * np.where(is_home, home_wins, away_wins) + ~(home_wins | away_wins)
        ).sum(axis=0)

    def count_titles_in_block(rows, block):
        simulation_ids = (
            block * SIMULATIONS_PER_BLOCK + np.arange(SIMULATIONS_PER_BLOCK)
        ).astype(np.uint64)
        max_points, candidates = np.zeros(SIMULATIONS_PER_BLOCK, np.int64), {}
        for (team_id, points), team_rows in groupby(rows, itemgetter(3, 4)):
            totals = points + sum(
                simulate_points(row[-1], simulation_ids) for row in team_rows
            )
            max_points = np.maximum(max_points, totals)
            if len(leading_idx := np.flatnonzero(totals == max_points)):
                candidates[team_id] = leading_idx, totals[leading_idx]
        winners = {
            team_id: idx[totals == max_points[idx]]
            for team_id, (idx, totals) in candidates.items()
        }
        winner_counts = np.bincount(np.concatenate(list(winners.values())))
        return {
            team_id: (1 / winner_counts[idx]).sum() for team_id, idx in winners.items()
        }

    def simulate_partition(batches):
        rows = chain.from_iterable(
            zip(*(batch[name].to_pylist() for name in sort_columns), batch["games"])
            for batch in batches
        )
        for (league_id, season, block), block_rows in groupby(
            rows, itemgetter(0, 1, 2)
        ):
            yield pa.RecordBatch.from_pylist(
                [
                    {
                        "league_id": league_id,
                        "season": season,
                        "team_id": team_id,
                        "titles": titles,
                    }
                    for team_id, titles in count_titles_in_block(
                        block_rows, block
                    ).items()
                ]
            )

    bucket_expr = f"pmod(game.seed, 1 + remaining DIV {_GAMES_PER_ROW}) AS part"
    return (
        contenders.join(games, _TEAM_KEY, "left")
        .groupBy(*_TEAM_KEY, "points", F.expr(bucket_expr))
        .agg(F.expr("collect_list(game) AS games"))
        .selectExpr("*", f"explode(sequence(0, {num_blocks - 1})) AS block")
        .repartition(*_LEAGUE_KEY, "block")
        .sortWithinPartitions(*sort_columns)
        .mapInArrow(
            simulate_partition,
            "league_id long, season long, team_id long, titles double",
        )
        .groupBy(*_TEAM_KEY)
        .agg(F.expr("sum(titles) AS titles"))
    )
