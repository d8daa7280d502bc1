"""Solve sparse symmetric linear systems with the matrix and vectors stored as DataFrames."""

import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from matchlake.functions.expressions import exprs, real
from matchlake.sources.scratch import materialize, materialize_with_metrics

EDGES_PER_REPLICA = 250_000
MAX_ITERATIONS = 1000

_MIN_EDGES_PER_PARTITION = 20_000


class Network:
    """A weighted graph whose edges stay partitioned on the executors during message passing.

    ``links`` contains each edge in both directions, identified by the ``key`` columns and the same
    columns prefixed with ``other_``. ``node_aggregates`` are computed over each node's edges and
    stored in ``nodes``. The edges of high-degree nodes are salted across replicas to avoid skew.
    Use as a context manager so that the cached edges are unpersisted on exit.
    """

    def __init__(
        self,
        links: DataFrame,
        key: Sequence[str],
        node_aggregates: Sequence[str] = (),
        edges_per_replica: int = EDGES_PER_REPLICA,
    ):
        self._key = list(key)
        self._as_other = [f"{column} AS other_{column}" for column in key]
        other_key = [f"other_{column}" for column in key]
        self._sender = [*other_key, "copy"]

        edges = materialize(links)
        size_exprs = (
            "count(*) AS degree",
            f"int(ceil(count(*) / {edges_per_replica})) AS copies",
        )
        self.nodes, metrics = materialize_with_metrics(
            edges.groupBy(*key).agg(*exprs(*size_exprs, *node_aggregates)),
            links="coalesce(sum(degree), 1)",
        )
        self.link_count = metrics["links"]
        hubs = self.nodes.filter("copies > 1").selectExpr(*self._as_other, "copies")
        # Adaptive execution does not coalesce cached partitions, so use fewer for a small graph.
        shuffle_partitions = int(
            links.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        num_partitions = min(
            shuffle_partitions, math.ceil(self.link_count / _MIN_EDGES_PER_PARTITION)
        )
        self._links = (
            edges.join(hubs, other_key, "left")
            .selectExpr(
                "* EXCEPT (copies)",
                f"pmod(hash({', '.join(key)}), coalesce(copies, 1)) AS copy",
            )
            .repartition(num_partitions, *self._sender)
            .sortWithinPartitions(*self._sender)
        )

    def __enter__(self) -> "Network":
        self._links.persist()
        return self

    def __exit__(self, *_) -> None:
        self._links.unpersist()

    def gather(self, nodes: DataFrame, value_expr: str, **weights: str) -> DataFrame:
        """Add a column per weight: the weighted sum of ``value_expr`` over a node's neighbours."""
        messages = nodes.selectExpr(
            *self._as_other,
            "explode(sequence(0, copies - 1)) AS copy",
            f"{value_expr} AS sent",
        )
        sum_exprs = (
            f"sum(({weight}) * sent) AS {name}" for name, weight in weights.items()
        )
        # Force sort-merge joins, or Spark would collect and broadcast both vectors every iteration.
        edge_messages = self._links.join(messages.hint("merge"), self._sender)
        neighbour_sums = edge_messages.groupBy(*self._key).agg(*exprs(*sum_exprs))
        return nodes.join(neighbour_sums.hint("merge"), self._key)


class SolverResult(NamedTuple):
    """The updated system, the iteration count and the solution's maximum absolute value."""

    rows: DataFrame
    steps: int
    largest: float


def solve(
    network: Network,
    system: DataFrame,
    weight: str,
    tolerance: str,
    relative_tolerance: float = 0.0,
    low_rank_columns: Sequence[str] = (),
) -> SolverResult:
    """Refine the ``solution`` column using conjugate gradients with a Jacobi preconditioner.

    ``system`` contains the network's nodes with their ``diagonal``, an initial ``solution`` and its
    ``residual``. The matrix entry for two adjacent nodes is the edge's ``weight`` times the
    ``scale`` of both. The outer product of each column in ``low_rank_columns`` with itself is
    subtracted from that matrix.

    Iteration stops when no residual exceeds the larger of the aggregate expression ``tolerance``
    and ``relative_tolerance`` times the largest initial residual. High-degree nodes are allowed a
    larger residual because their many neighbours constrain them. If every edge weight is at least
    half of a row's diagonal dominance margin, these nodes together add at most 25% to the error.

    Uses the Chronopoulos and Gear (1989) formulation, so each iteration is one Spark job that
    computes the inner products as observed metrics while writing the vectors.
    """
    columns = system.columns
    static_columns = [
        column for column in columns if column not in ("solution", "residual")
    ]
    precond_residual = "residual / diagonal"
    sparse_product = "residual + scale * pulled"
    tolerance_factor = f"(1 + degree / 12 * degree / {network.link_count})"
    state = system.selectExpr("*", "0D AS direction", "0D AS image")
    rho = math.inf
    alpha = 1.0
    residual_threshold = 0.0
    for iteration in range(MAX_ITERATIONS):
        state, metrics = materialize_with_metrics(
            network.gather(state, f"scale * {precond_residual}", pulled=weight),
            energy=f"sum(residual * {precond_residual})",
            curvature=f"sum(({sparse_product}) * {precond_residual})",
            worst=f"zeroifnull(max(abs(residual) / {tolerance_factor}))",
            largest="zeroifnull(max(abs(solution)))",
            tolerance=f"double({tolerance})",
            **{
                column: f"sum({column} * {precond_residual})"
                for column in low_rank_columns
            },
        )
        if iteration == 0:
            residual_threshold = relative_tolerance * metrics["worst"]
        if metrics["worst"] <= max(metrics["tolerance"], residual_threshold):
            return SolverResult(
                state.selectExpr(*columns), iteration, metrics["largest"]
            )

        product = " - ".join(
            [sparse_product, *(f"{real(metrics[c])} * {c}" for c in low_rank_columns)]
        )
        curvature = metrics["curvature"] - sum(
            metrics[column] ** 2 for column in low_rank_columns
        )
        beta = metrics["energy"] / rho
        rho = metrics["energy"]
        alpha = rho / (curvature - beta * rho / alpha)
        direction = f"({precond_residual} + {real(beta)} * direction)"
        direction_product = f"({product} + {real(beta)} * image)"
        state = state.selectExpr(
            *static_columns,
            f"solution + {real(alpha)} * {direction} AS solution",
            f"residual - {real(alpha)} * {direction_product} AS residual",
            f"{direction} AS direction",
            f"{direction_product} AS image",
        )
    raise ArithmeticError(f"the system was not solved in {MAX_ITERATIONS} steps")
