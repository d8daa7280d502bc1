"""Exact means computed from sums and counts, which are additive across partitions and loads."""

from matchlake.schemas import PERCENTAGE_TYPE


def exact_sum(column: str, sql_type: str) -> str:
    """Sum a metric, widening percentages so that trillions of rows do not overflow."""
    return (
        f"sum(CAST({column} AS decimal(8,2)))"
        if sql_type == PERCENTAGE_TYPE
        else f"sum({column})"
    )


def rounded_mean(total: str, count: str) -> str:
    """Round ``total / count`` once to one decimal, half away from zero; null if there are no values.

    Integer division avoids the intermediate rounding in ``avg``, which can misround a near tie.
    """
    numerator = (
        f"CAST({total} AS decimal(24,2)) * 20 + if({total} < 0, -{count}, {count})"
    )
    return f"CASE WHEN {count} > 0 THEN (({numerator}) DIV (2 * {count})) / 10 END"
