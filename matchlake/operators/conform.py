"""Cast incoming records to the store's column types."""

from collections import defaultdict

from pyspark.sql import DataFrame

from matchlake.functions.documents import variant_to_text
from matchlake.functions.values import (
    clean_number,
    too_long,
    parse_kickoff,
    cast_metric,
)
from matchlake.schemas import (
    METRIC_NAMES,
    METRICS,
    MAX_ROUND_LABEL_LENGTH,
    MAX_STATUS_LENGTH,
)


def conform_fixtures(records: DataFrame) -> DataFrame:
    """Parse ``kickoff`` and flag an invalid kickoff, status or round label in ``has_unfit``."""
    invalid_conditions = (
        "(kickoff IS NOT NULL AND _typed IS NULL)",
        too_long("status", MAX_STATUS_LENGTH),
        too_long("round_label", MAX_ROUND_LABEL_LENGTH),
    )
    return records.selectExpr("*", f"{parse_kickoff('kickoff')} AS _typed").selectExpr(
        "* EXCEPT (kickoff, _typed)",
        "_typed AS kickoff",
        f"{' OR '.join(invalid_conditions)} AS has_unfit",
    )


def conform_metrics(records: DataFrame) -> DataFrame:
    """Cast any metric columns present from raw text or JSON values to their target types.

    Invalid values become null and set ``has_unfit``.
    """
    input_types = dict(records.dtypes)
    metrics_by_type = defaultdict(list)
    for metric in METRICS:
        if metric.name in input_types:
            metrics_by_type[metric.sql_type].append(metric.name)

    # Process metrics of the same type as one array. With per-column expressions, the generated
    # code would be too large for the JVM to compile.
    clean_exprs = []
    cast_exprs = []
    metric_exprs = []
    invalid_conditions = []
    for n, (sql_type, names) in enumerate(metrics_by_type.items()):
        raw_values = f"array({', '.join(names)})"
        if input_types[names[0]] == "variant":
            raw_values = f"transform({raw_values}, raw -> {variant_to_text('raw')})"
        clean_exprs.append(
            f"transform({raw_values}, raw -> {clean_number('raw')}) AS cleaned_{n}"
        )
        cast_exprs.append(
            f"transform(cleaned_{n}, x -> {cast_metric('x', sql_type)}) AS typed_{n}"
        )
        metric_exprs += [
            f"typed_{n}[{index}] AS {name}" for index, name in enumerate(names)
        ]
        invalid_conditions.append(
            f"size(array_compact(typed_{n})) < size(array_compact(cleaned_{n}))"
        )
    other_columns = [column for column in input_types if column not in METRIC_NAMES]
    return (
        records.selectExpr(*other_columns, *clean_exprs)
        .selectExpr("*", *cast_exprs)
        .selectExpr(
            *other_columns,
            *metric_exprs,
            f"{' OR '.join(invalid_conditions)} AS has_unfit",
        )
    )
