"""Skew-resistant row numbers, running totals, trailing windows and run numbering.

A window function processes each group in a single task. Here the rows are instead range-partitioned
by group and sort order into slices of similar size, so a large group spans many slices. Windows run
within each slice, and the values in its last rows are carried over to the following slices.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchlake.functions.expressions import exprs, stack_rows, struct_of
from matchlake.operators.keyed import null_safe_join
from matchlake.sources.scratch import materialize

_CUMULATIVE_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW"
_PRECEDING_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"


def sort_within_groups(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[str | Column]
) -> OrderedGroups:
    """Sort the rows into ``OrderedGroups``. If ``group_by`` is empty, all rows form one group."""
    return OrderedGroups(
        _sliced(df, [*group_by, *order_by]), tuple(group_by) or ("_table",)
    )


def with_row_number(
    df: DataFrame, order_by: Sequence[str | Column], group_by: Sequence[str] = ()
) -> DataFrame:
    """Add ``position``, a consecutive 1-based row number within each group."""
    if group_by:
        return sort_within_groups(df, group_by, order_by).position("position").rows()
    # Global numbering only needs an offset per slice, which avoids shuffling the rows again.
    sliced = _sliced(df, order_by)
    preceding_count = (
        f"sum(size) OVER (PARTITION BY _table ORDER BY _slice {_PRECEDING_FRAME})"
    )
    offsets = (
        sliced.groupBy("_table", "_slice")
        .agg(*exprs("count(*) AS size", "min(_place) AS first_place"))
        .selectExpr("_slice", f"zeroifnull({preceding_count}) - first_place AS _shift")
    )
    return sliced.join(F.broadcast(offsets), "_slice").selectExpr(
        "* EXCEPT (_table, _slice, _place, _shift)", "_place + _shift + 1 AS position"
    )


class _RunningColumnSpec(NamedTuple):
    """The SQL expressions that compute one running column.

    ``local`` holds window expressions within a slice, each of which may reference earlier ones.
    ``carried`` holds window expressions over the last rows of all slices. Its final entry is the
    carry-over value that is joined back to the slice's rows.
    """

    name: str
    local: dict[str, str]
    carried: dict[str, str]
    value: str
    per: tuple[str, ...] = ()


@dataclass(frozen=True)
class OrderedGroups:
    """Builder for window columns over sorted rows. Expressions may only reference input columns."""

    _sliced: DataFrame
    _group: tuple[str, ...]
    _columns: tuple[_RunningColumnSpec, ...] = ()

    def position(self, name: str) -> OrderedGroups:
        """Add a 1-based row number within each group."""
        return self.running_total(name, "1")

    def running_total(
        self, name: str, value: str, per: Sequence[str] = ()
    ) -> OrderedGroups:
        """Add the cumulative sum of a non-null value, further partitioned by ``per``.

        ``per`` must have low cardinality (e.g. season), so that few totals cross slice boundaries.
        """
        local_col = f"_{name}"
        carry_col = f"_{name}_carry"
        return self._with(
            name,
            {
                local_col: f"sum({value}) OVER ({self._within_slice(per)} {_CUMULATIVE_FRAME})"
            },
            {
                carry_col: f"sum({local_col}) OVER ({self._across_slices(name, per)} {_PRECEDING_FRAME})"
            },
            f"zeroifnull({carry_col}) + {local_col}",
            tuple(per),
        )

    def trailing(self, name: str, value: str, length: int) -> OrderedGroups:
        """Collect the last ``length`` values up to each row, oldest first. They must be non-null."""
        local_col = f"_{name}"
        carry_col = f"_{name}_carry"
        local_window = f"{self._within_slice()} ROWS BETWEEN {length - 1} PRECEDING AND CURRENT ROW"
        carry_window = f"{self._across_slices(name)} ROWS BETWEEN {length} PRECEDING AND 1 PRECEDING"
        combined = f"concat(coalesce({carry_col}, array()), {local_col})"
        return self._with(
            name,
            {local_col: f"collect_list({value}) OVER ({local_window})"},
            {carry_col: f"flatten(collect_list({local_col}) OVER ({carry_window}))"},
            f"slice({combined}, -least(size({combined}), {length}), {length})",
        )

    def run_number(self, name: str, values: Sequence[str]) -> OrderedGroups:
        """Number each group's runs of consecutive equal values from 1, using null-safe equality."""
        value = struct_of(values)
        local_col = f"_{name}"
        carry_col = f"_{name}_carry"
        local_window = self._within_slice()
        carry_window = self._across_slices(name)
        local_exprs = {
            f"{local_col}_opening": f"first({value}) OVER ({local_window} {_CUMULATIVE_FRAME})",
            f"{local_col}_starts": f"NOT ({value} <=> lag({value}) OVER ({local_window}))",
            local_col: f"count_if({local_col}_starts) OVER ({local_window} {_CUMULATIVE_FRAME})",
        }
        carry_exprs = {
            f"{local_col}_goes_on": f"{local_col}_opening <=> lag({value}) OVER ({carry_window})",
            carry_col: f"sum({local_col} - int({local_col}_goes_on)) OVER ({carry_window} {_CUMULATIVE_FRAME}) - {local_col}",
        }
        return self._with(
            name, local_exprs, carry_exprs, f"zeroifnull({carry_col}) + {local_col}"
        )

    def rows(self) -> DataFrame:
        """Return the rows with all new columns, which share one shuffle and one carry-over table."""
        num_partitions = int(
            self._sliced.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        windowed = self._with_local(
            self._sliced.repartitionById(num_partitions, "_slice")
        )
        per = sorted({name for spec in self._columns for name in spec.per})
        # Safe to broadcast: only boundary groups have a carry-over, so the slice count bounds them.
        carryovers = F.broadcast(self._carries(per))
        joined = null_safe_join(
            windowed, carryovers, [*self._group, "_slice", *per], "left"
        )
        return joined.selectExpr(
            *self._sliced.drop("_table", "_slice", "_place").columns,
            *(f"{spec.value} AS {spec.name}" for spec in self._columns),
        )

    def _with(self, *spec_args) -> OrderedGroups:
        return replace(self, _columns=(*self._columns, _RunningColumnSpec(*spec_args)))

    def _with_local(self, df: DataFrame) -> DataFrame:
        for spec in self._columns:
            df = _add_columns_sequentially(df, spec.local)
        return df

    def _carries(self, per: Sequence[str]) -> DataFrame:
        """Compute the carry-over values for each slice's first and last group, split by ``per``."""
        boundary_keys = [
            [f"{agg_func}({key}, _place)" for key in self._group]
            for agg_func in ("min_by", "max_by")
        ]
        boundary_groups = self._sliced.groupBy("_slice").agg(
            F.expr(stack_rows(self._group, boundary_keys))
        )
        boundary_rows = null_safe_join(
            self._sliced,
            F.broadcast(boundary_groups),
            [*self._group, "_slice"],
            "left_semi",
        )
        keys_by_prefix = {
            "": per,
            **{f"_{spec.name}": spec.per for spec in self._columns},
        }
        is_last_exprs = {
            f"{prefix}_is_last": f"lead(_place) OVER ({self._within_slice(keys)}) IS NULL"
            for prefix, keys in keys_by_prefix.items()
        }
        windowed = self._with_local(boundary_rows.repartition(*self._group, "_slice"))
        last_rows = (
            _add_columns_sequentially(windowed, is_last_exprs)
            .filter("_is_last")
            .repartition(*self._group)
        )
        for spec in self._columns:
            carry_col = f"_{spec.name}_carry"
            last_carry = (
                f"first({carry_col}) OVER ({self._within_slice(spec.per)} DESC)"
            )
            last_rows = _add_columns_sequentially(last_rows, spec.carried).withColumn(
                carry_col, F.expr(last_carry)
            )
        carry_cols = (f"_{spec.name}_carry" for spec in self._columns)
        return last_rows.select(*self._group, "_slice", *per, *carry_cols)

    def _within_slice(self, per: Sequence[str] = ()) -> str:
        return (
            f"PARTITION BY {', '.join([*self._group, '_slice', *per])} ORDER BY _place"
        )

    def _across_slices(self, name: str, per: Sequence[str] = ()) -> str:
        return f"PARTITION BY {', '.join([*self._group, *per])}, _{name}_is_last ORDER BY _slice"


def _sliced(df: DataFrame, sort_cols: Sequence[str | Column]) -> DataFrame:
    """Range-partition, sort and materialize, so later passes and retries see the same slices."""
    return materialize(
        df.repartitionByRange(*sort_cols)
        .sortWithinPartitions(*sort_cols)
        .selectExpr(
            "*",
            "0 AS _table",
            "spark_partition_id() AS _slice",
            "monotonically_increasing_id() AS _place",
        )
    )


def _add_columns_sequentially(df: DataFrame, columns: dict[str, str]) -> DataFrame:
    for name, expression in columns.items():
        df = df.selectExpr("*", f"{expression} AS {name}")
    return df
