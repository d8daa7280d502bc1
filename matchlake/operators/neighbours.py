"""Exact k-nearest-neighbour search for low-dimensional points.

The space is partitioned into cells by repeatedly splitting oversized cells at the quartiles of
their highest-variance axis. Each point first searches its own cell. The distance found there bounds
the search radius, so only the few other cells within that radius need to be searched.
"""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchlake.functions.expressions import exprs
from matchlake.sources.scratch import materialize, materialize_with_metrics

POINTS_PER_CELL = 1024

# Number of pairwise distances a task holds in memory at a time.
_BLOCK_SIZE = 1_000_000
# A cell id is its path of child indices. ``gaps`` is a point's per-axis distance to the cell.
_ROOT_CELL_EXPRS = ("'' AS cell", "array_repeat(0D, size(point)) AS gaps")


def find_nearest_neighbours(
    points: DataFrame, k: int, points_per_cell: int = POINTS_PER_CELL
) -> DataFrame:
    """Find the ``k`` nearest other names for each row with a string ``name`` and array ``point``.

    Returns ``name``, a 1-based ``position``, ``neighbour`` and the Euclidean ``distance``.
    """
    # Names at the same point are equidistant from any query, so keeping k + 1 of them is enough.
    num_candidates = k + 1
    distinct_points = (
        points.selectExpr(
            "*", "row_number() OVER (PARTITION BY point ORDER BY name) AS place"
        )
        .where(f"place <= {num_candidates}")
        .groupBy("point")
        .agg(F.expr("sort_array(collect_list(name)) AS names"))
    )
    indexed_points, splits_by_level = partition_into_cells(
        distinct_points, points_per_cell
    )
    own_cell_results = materialize(
        _search_within_cells(indexed_points, indexed_points, num_candidates)
    )

    radius = f"coalesce(get(found, {num_candidates - 1}).distance, double('inf'))"
    queries = own_cell_results.selectExpr(
        "point", "cell AS home", f"{radius} AS reach", *_ROOT_CELL_EXPRS
    )
    for splits in splits_by_level:
        queries = _assign_to_child_cells(queries, splits)
    other_cell_results = _search_within_cells(
        queries.where("cell <> home"), indexed_points, num_candidates
    )
    nearest = (
        own_cell_results.unionByName(other_cell_results)
        .groupBy("point")
        .agg(
            *exprs(
                f"slice(sort_array(flatten(collect_list(found))), 1, {num_candidates}) AS found"
            )
        )
    )
    neighbours_expr = f"slice(filter(found, hit -> hit.name <> name), 1, {k})"
    return (
        points.join(materialize(nearest), "point")
        .selectExpr("name", f"posexplode({neighbours_expr}) AS (place, hit)")
        .selectExpr(
            "name", "place + 1 AS position", "hit.name AS neighbour", "hit.distance"
        )
    )


def partition_into_cells(
    distinct_points: DataFrame, points_per_cell: int
) -> tuple[DataFrame, list[DataFrame]]:
    """Return the distinct points with their ``cell``, and the splits made at each tree level."""
    indexed_points = distinct_points.selectExpr("*", "0D AS reach", *_ROOT_CELL_EXPRS)
    splits_by_level = []
    quartiles = "percentile_approx(value, array(0.25, 0.5, 0.75), 200)"
    # Keep thresholds below the maximum value so that every split separates the points.
    thresholds = "sort_array(array_distinct(transform(quartiles, cut -> if(cut < high, cut, low))))"
    while True:
        indexed_points = materialize(indexed_points)
        splits, metrics = materialize_with_metrics(
            indexed_points.selectExpr("cell", "posexplode(point) AS (axis, value)")
            .groupBy("cell", "axis")
            .agg(
                *exprs("count(*) AS size", "min(value) AS low", "max(value) AS high"),
                *exprs("var_pop(value) AS spread", f"{quartiles} AS quartiles"),
            )
            .where(f"size > {points_per_cell} AND low < high")
            .groupBy("cell")
            .agg(F.expr(f"max(struct(spread, axis, {thresholds} AS cuts)) AS widest"))
            .select("cell", "widest.axis", "widest.cuts"),
            cells="count(*)",
        )
        if not metrics["cells"]:
            return indexed_points, splits_by_level
        splits_by_level.append(splits)
        indexed_points = _assign_to_child_cells(indexed_points, splits)


def _assign_to_child_cells(points: DataFrame, splits: DataFrame) -> DataFrame:
    """Assign each point to its own child cell and to any other child cell closer than ``reach``."""
    axis_distance = "greatest(old, get(cuts, slab - 1) - point[axis], point[axis] - get(cuts, slab))"
    is_own_cell = "slab = size(filter(cuts, cut -> cut < point[axis]))"
    distance = "sqrt(aggregate(gaps, 0D, (total, gap) -> total + gap * gap))"
    return (
        points.join(splits, "cell", "left")
        .selectExpr("*", "explode_outer(sequence(0, array_size(cuts))) AS slab")
        .withColumn(
            "gaps",
            F.expr(f"transform(gaps, (old, i) -> if(i = axis, {axis_distance}, old))"),
        )
        .where(f"slab IS NULL OR {is_own_cell} OR {distance} < reach")
        .selectExpr(
            "* EXCEPT (cell, axis, cuts, slab)", "concat_ws('', cell, slab) AS cell"
        )
    )


def _search_within_cells(
    queries: DataFrame, indexed_points: DataFrame, k: int
) -> DataFrame:
    """Return the ``k`` nearest names in each query point's assigned cell as ``found``."""
    block_size = _BLOCK_SIZE

    def search_cell(query_pdf, candidate_pdf):
        if query_pdf.empty or candidate_pdf.empty:
            return pd.DataFrame()
        candidate_pdf = candidate_pdf.explode("names")
        targets = np.stack(candidate_pdf["point"])
        names = candidate_pdf["names"].to_numpy()
        sources = np.stack(query_pdf["point"])
        num_nearest = min(k, len(names))
        distances, neighbours = [], []
        for block in np.array_split(
            sources, 1 + len(sources) * len(targets) // block_size
        ):
            sq_distances = np.zeros((len(block), len(targets)))
            for axis in range(targets.shape[1]):
                sq_distances += np.subtract.outer(block[:, axis], targets[:, axis]) ** 2
            nearest_idx = np.argpartition(sq_distances, num_nearest - 1, axis=1)[
                :, :num_nearest
            ]
            distances.extend(
                np.sqrt(np.take_along_axis(sq_distances, nearest_idx, axis=1))
            )
            neighbours.extend(names[nearest_idx])
        return query_pdf.assign(distance=distances, name=neighbours)

    queries_by_cell = queries.selectExpr("cell AS cell", "point AS point").groupBy(
        "cell"
    )
    candidates_by_cell = indexed_points.selectExpr("cell", "point", "names").groupBy(
        "cell"
    )
    schema = (
        "cell string, point array<double>, distance array<double>, name array<string>"
    )
    return (
        queries_by_cell.cogroup(candidates_by_cell)
        .applyInPandas(search_cell, schema)
        .selectExpr("cell", "point", "sort_array(arrays_zip(distance, name)) AS found")
    )
