"""Connected components using alternating large-star and small-star steps.

The algorithm is from Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The
iteration count is roughly logarithmic in the length of the longest path, and the edge count never
grows. Neighbours are processed only through a min aggregate and a join, so high-degree nodes need
no special handling.
"""

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchlake.functions.expressions import exprs, stack_rows
from matchlake.operators.keyed import null_safe_join
from matchlake.sources.scratch import materialize, materialize_with_metrics


def connected_components(pairs: DataFrame) -> DataFrame:
    """Given pairs of ids, return each ``node`` with the lowest id in its component as ``root``.

    Isolated nodes are excluded.
    """
    edges = (
        pairs.toDF("one", "other")
        .filter("one <> other")
        .selectExpr("greatest(one, other) AS high", "least(one, other) AS low")
    )
    bidirectional_expr = stack_rows(
        ("node", "neighbour"), [("high", "low"), ("low", "high")]
    )
    while True:
        edges = materialize(edges.distinct())
        roots, metrics = materialize_with_metrics(
            edges.selectExpr(bidirectional_expr)
            .groupBy("node")
            .agg(*exprs("least(node, min(neighbour)) AS root", "count(*) AS degree")),
            unsettled="count_if(root < node AND degree > 1)",
        )
        if not metrics["unsettled"]:
            return roots.drop("degree")
        edges = _small_star(_large_star(edges, roots))


def compress_paths(pairs: DataFrame) -> DataFrame:
    """Compress paths within each partition of bigint id pairs, preserving the components.

    Each task runs an in-memory union-find, so path segments within a partition need no extra
    iterations in ``connected_components``.
    """

    def compress_partition(batches):
        parents = {}

        def find_root(node):
            while (parent := parents.setdefault(node, node)) != node:
                parents[node] = node = parents[parent]
            return node

        for batch in batches:
            for pair in zip(*batch.to_pydict().values()):
                low, high = sorted(map(find_root, pair))
                parents[high] = low
        if nodes := list(parents):
            yield pa.record_batch({"node": nodes, "root": list(map(find_root, nodes))})

    return pairs.dropna().mapInArrow(compress_partition, "node bigint, root bigint")


def _large_star(edges: DataFrame, roots: DataFrame) -> DataFrame:
    """Connect each node's higher-id neighbours to the lowest id in its neighbourhood."""
    low_node_roots = roots.selectExpr("node AS low", "root")
    return (
        edges.join(low_node_roots, "low").selectExpr("high", "root AS low").distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its lower-id neighbours to the lowest id among them."""
    min_neighbours = edges.groupBy("high").agg(F.expr("min(low) AS root"))
    return null_safe_join(edges, min_neighbours, ["high"]).selectExpr(
        "if(low = root, high, low) AS high", "root AS low"
    )
