"""Generic data quality checks. Each returns its violations, so an empty result means it passed."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchlake.functions.expressions import quoted, stack_rows


def find_duplicate_keys(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return duplicate keys with their ``occurrences``, ignoring keys that contain nulls."""
    non_null = df.filter(" AND ".join(f"{column} IS NOT NULL" for column in key))
    return (
        non_null.groupBy(*key)
        .agg(F.expr("count(*) AS occurrences"))
        .filter("occurrences > 1")
    )


def find_null_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each row once per null in ``columns``, naming the null column in ``column_name``."""
    null_names = ", ".join(
        f"if({column} IS NULL, '{column}', NULL)" for column in columns
    )
    return (
        df.filter(" OR ".join(f"{column} IS NULL" for column in columns))
        .selectExpr("*", f"explode(array({null_names})) AS column_name")
        .filter("column_name IS NOT NULL")
    )


def find_unaccepted_values(
    df: DataFrame, column: str, accepted_values: Sequence[str]
) -> DataFrame:
    """Return values not in ``accepted_values``, with their ``row_count``. Nulls are ignored."""
    invalid = df.filter(f"{column} NOT IN ({', '.join(map(quoted, accepted_values))})")
    return invalid.groupBy(column).agg(F.expr("count(*) AS row_count"))


def find_orphaned_keys(
    df: DataFrame, columns: Sequence[str], parent_ids: DataFrame
) -> DataFrame:
    """Return non-null foreign keys not in single-column ``parent_ids``, with their ``row_count``."""
    ids = stack_rows(
        ("column_name", "missing_id"), [(quoted(column), column) for column in columns]
    )
    return (
        df.selectExpr(ids)
        .filter("missing_id IS NOT NULL")
        .groupBy("column_name", "missing_id")
        .agg(F.expr("count(*) AS row_count"))
        .join(parent_ids.toDF("missing_id").distinct(), "missing_id", "left_anti")
    )
