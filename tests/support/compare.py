"""Helpers for comparing query results regardless of row order."""

import math

import duckdb
from pyspark.sql import DataFrame

from matchlake.sources.dataset import TABLE_SCHEMAS


def sort_rows(rows) -> list[tuple]:
    def get_sort_key(row):
        non_floats = [
            (value is None, value) for value in row if not isinstance(value, float)
        ]
        return repr(non_floats), [
            round(value, 6) for value in row if isinstance(value, float)
        ]

    return sorted(map(tuple, rows), key=get_sort_key)


def collect_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples, preserving the order returned by Spark."""
    table = (df.selectExpr(*columns) if columns else df).toArrow()
    return list(zip(*(column.to_pylist() for column in table.columns)))


def assert_same_rows(actual, expected) -> None:
    """Assert that both inputs contain the same rows, ignoring order.

    Doubles are compared with a tolerance because summation order can affect them. All other
    values must match exactly.
    """
    actual, expected = (
        sort_rows(collect_rows(rows) if isinstance(rows, DataFrame) else rows)
        for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        rows_match = len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        )
        assert rows_match, f"{actual_row} should be {expected_row}"
    assert len(actual) == len(expected), f"{len(actual)} rows should be {len(expected)}"


def run_sql(data_dir: str, statement: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB statement against a dataset and return the column names and rows."""
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            connection.sql(f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'")
        result = connection.sql(statement)
        return list(result.columns), result.fetchall()


def get_executed_plan(df: DataFrame) -> str:
    """Execute the query and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def _values_match(found, wanted) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return found == wanted
