"""Team similarity and playing style clustering, based on the averages in the team mart."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchlake.functions.expressions import exprs, real
from matchlake.marts.summary import AVERAGES, COMPARED_AVERAGES
from matchlake.operators.neighbours import find_nearest_neighbours
from matchlake.sources.scratch import materialize_with_metrics

NUM_STYLES = 4

_SEEDS = (1, 2)


class StyleClusters(NamedTuple):
    """Each team's cluster and centroid distance, and each cluster's size and feature means."""

    teams: DataFrame
    profiles: DataFrame


def standardize_averages(summary: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop teams with null values and add a ``point`` array of z-scores for ``columns``.

    A column with zero variance gets a z-score of 0.
    """
    complete_teams, column_stats = materialize_with_metrics(
        summary.select("team_name", *columns).dropna(),
        **{f"mean_{name}": f"avg({name})" for name in columns},
        **{
            name: f"if(min({name}) < max({name}), stddev_pop({name}), 0D)"
            for name in columns
        },
    )
    z_score_exprs = (
        (
            f"({name} - {real(column_stats['mean_' + name])}) / {real(column_stats[name])}"
            if column_stats[name]
            else "0D"
        )
        for name in columns
    )
    return complete_teams.selectExpr("*", f"array({', '.join(z_score_exprs)}) AS point")


def find_nearest_teams(summary: DataFrame, num_neighbours: int = 5) -> DataFrame:
    """Find each team's exact nearest neighbours on the standardized ``COMPARED_AVERAGES``."""
    points = standardize_averages(summary, COMPARED_AVERAGES).selectExpr(
        "team_name AS name", "point"
    )
    return find_nearest_neighbours(points, num_neighbours).selectExpr(
        "name AS team_name", "position", "neighbour AS similar_team", "distance"
    )


def cluster_playing_styles(
    summary: DataFrame, num_clusters: int = NUM_STYLES
) -> StyleClusters:
    """Cluster teams by k-means on their six averages, numbering styles by ascending possession."""
    teams = standardize_averages(summary, AVERAGES)
    centroids = sorted(_fit_centroids(teams, num_clusters)) or [[0.0] * len(AVERAGES)]
    assignments = teams.selectExpr(
        "*", f"{_centroid_distances_expr(centroids)} AS distances"
    ).selectExpr(
        "* EXCEPT (distances)",
        "int(array_position(distances, array_min(distances))) - 1 AS style",
    )
    axes = range(len(AVERAGES))
    cluster_means = assignments.groupBy("style").agg(
        *exprs(
            "count(*) AS teams",
            *(f"avg({name}) AS {name}" for name in AVERAGES),
            f"array({', '.join(f'avg(point[{axis}])' for axis in axes)}) AS centre",
        )
    )
    # The means are small enough to broadcast, with only one row per cluster.
    team_styles = assignments.join(
        F.broadcast(cluster_means.select("style", "centre")), "style"
    ).selectExpr(
        "team_name",
        "style",
        f"{_distance_expr([f'centre[{axis}]' for axis in axes])} AS distance",
    )
    return StyleClusters(team_styles, cluster_means.drop("centre"))


def _fit_centroids(teams: DataFrame, num_clusters: int) -> list[list[float]]:
    """Return the centroids of the lowest-cost k-means run on distinct points weighted by count.

    Each empty cluster is reseeded with the point farthest from its nearest centroid.
    """
    points, metrics = materialize_with_metrics(
        teams.groupBy("point").count(), places="count(*)"
    )
    if metrics["places"] <= num_clusters:
        return [row.point for row in points.take(num_clusters)]
    training = points.select(array_to_vector(F.col("point")).alias("features"), "count")
    models = (
        KMeans(
            k=num_clusters, weightCol="count", seed=seed, maxIter=100, tol=0.005
        ).fit(training)
        for seed in _SEEDS
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    sizes = best_model.summary.clusterSizes
    centroids = [
        centroid.tolist()
        for centroid, size in zip(best_model.clusterCenters(), sizes)
        if size
    ]
    while len(centroids) < num_clusters:
        farthest_point_expr = (
            f"max_by(point, array_min({_centroid_distances_expr(centroids)}))"
        )
        centroids.append(points.selectExpr(farthest_point_expr).first()[0])
    return centroids


def _centroid_distances_expr(centroids: Sequence[Sequence[float]]) -> str:
    return f"array({', '.join(_distance_expr(list(map(real, centroid))) for centroid in centroids)})"


def _distance_expr(centroid: Sequence[str]) -> str:
    squared_diffs = (
        f"power(point[{axis}] - {value}, 2)" for axis, value in enumerate(centroid)
    )
    return f"sqrt({' + '.join(squared_diffs)})"
