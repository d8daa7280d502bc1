"""Deduplication, join and union helpers for keyed DataFrames."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchlake.functions.expressions import exprs, struct_of

MAX_BROADCAST_ROWS = 100_000


def first_per_key(
    df: DataFrame, key: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the earliest full row per key. Null keys are equal; ``order_by`` must be non-null.

    Uses partial aggregation, so each task shuffles one row per key regardless of duplicates.
    """
    return _deduplicate_by_key(df, key, order_by, "min_by")


def last_per_key(
    df: DataFrame, key: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the latest row per key. See ``first_per_key`` for details."""
    return _deduplicate_by_key(df, key, order_by, "max_by")


def null_safe_join(
    left: DataFrame, right: DataFrame, key: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on ``key`` using null-safe equality.

    Also use this to join a DataFrame to its own aggregate. A plain join would reuse the aggregate's
    shuffle, and adaptive execution only splits a skewed key when each side has its own shuffle.
    """
    aliases = {column: f"_other_{column}" for column in key}
    condition = F.expr(
        " AND ".join(f"{column} <=> {alias}" for column, alias in aliases.items())
    )
    return left.join(right.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )


def hint_shuffle_if_large(df: DataFrame, *sources: DataFrame) -> DataFrame:
    """Add a shuffle hash hint to the right side of a join if it has too many rows to broadcast.

    Spark estimates size from the files, where keys take little space, and would otherwise collect
    millions of rows for every join. This eagerly scans ``df``, or the ``sources`` it derives from,
    until the row limit is exceeded, so the scanned DataFrames should already be materialized.
    """
    source_rows = union_all(source.select() for source in sources or [df])
    exceeds_limit = len(source_rows.offset(MAX_BROADCAST_ROWS).take(1)) > 0
    return df.hint("shuffle_hash") if exceeds_limit else df


def semi_join(left: DataFrame, right: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return rows whose key is in ``right`` (null-safe). ``right`` should have few rows per key."""
    return null_safe_join(left, right.selectExpr(*key), key, "left_semi")


def anti_join(left: DataFrame, right: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return rows whose key is not in ``right``, the complement of ``semi_join``."""
    return null_safe_join(left, right.selectExpr(*key), key, "left_anti")


def filter_to_incoming_keys(
    existing: DataFrame, incoming: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return existing rows that match an incoming key. Small batches do not shuffle the table."""
    return semi_join(existing, incoming.selectExpr(*key).distinct(), key)


def find_existing_keys(
    incoming: DataFrame, existing: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return the distinct incoming keys that are already in ``existing``."""
    return filter_to_incoming_keys(existing.selectExpr(*key), incoming, key).distinct()


def find_new_keys(
    incoming: DataFrame, existing: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return the distinct incoming keys that are not in ``existing``."""
    incoming_keys = incoming.selectExpr(*key).distinct()
    return anti_join(incoming_keys, find_existing_keys(incoming, existing, key), key)


def unseen(incoming: DataFrame, existing: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the incoming rows whose key is not in ``existing``."""
    return anti_join(incoming, find_existing_keys(incoming, existing, key), key)


def first_per_new_key(
    incoming: DataFrame,
    existing: DataFrame,
    key: Sequence[str],
    order_by: Sequence[str],
) -> DataFrame:
    """Return the earliest incoming row per new key, like ordered inserts that ignore conflicts."""
    return anti_join(
        first_per_key(incoming, key, order_by),
        find_existing_keys(incoming, existing, key),
        key,
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def _deduplicate_by_key(
    df: DataFrame, key: Sequence[str], order_by: Sequence[str], agg_func: str
) -> DataFrame:
    value_columns = [column for column in df.columns if column not in key]
    grouped = df.groupBy(*key)
    if len(order_by) == 1:
        # Unlike a struct, plain columns allow hash aggregation and column pruning.
        return grouped.agg(
            *exprs(
                *(
                    f"{agg_func}({name}, {order_by[0]}) AS {name}"
                    for name in value_columns
                )
            )
        )
    selected_row = F.expr(
        f"{agg_func}({struct_of(value_columns)}, {struct_of(order_by)}) AS _chosen"
    )
    return grouped.agg(selected_row).selectExpr(*key, "_chosen.*")
