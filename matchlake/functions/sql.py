"""Casting and rounding rules in DuckDB SQL, for the reference queries used in tests."""

from matchlake.schemas import METRIC_NAMES, METRICS, PERCENTAGE_TYPE

METRIC_COLUMNS = ", ".join(METRIC_NAMES)

TYPED_KICKOFF = r"""
CASE WHEN regexp_full_match(kickoff, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d(Z|[+-]\d\d:\d\d)?')
     THEN TRY_CAST(kickoff[:19] AS TIMESTAMP) END
"""


def extract_number_text(raw: str) -> str:
    stripped = (
        f"CASE WHEN ends_with({raw}, '%') THEN replace({raw}, '%', '') ELSE {raw} END"
    )
    return rf"nullif(regexp_extract({stripped}, '^ *([+-]?\d+(\.\d+)?) *$', 1), '')"


def cast_metric(raw: str, sql_type: str) -> str:
    number = f"TRY_CAST({extract_number_text(raw)} AS DECIMAL(36, 18))"
    if sql_type == PERCENTAGE_TYPE:
        return f"TRY_CAST(round({number}, 2) AS DECIMAL(5, 2))"
    rounded_half_even = f"CASE WHEN abs({number} % 2) = 0.5 THEN trunc({number}) ELSE round({number}) END"
    return f"TRY_CAST({rounded_half_even} AS INTEGER)"


def metric_error_reason(raw: str, sql_type: str) -> str:
    return f"""
    CASE WHEN {extract_number_text(raw)} IS NULL AND NOT ends_with({raw}, '%') THEN 'not_a_number'
         WHEN {extract_number_text(raw)} IS NOT NULL AND {cast_metric(raw, sql_type)} IS NULL
         THEN 'out_of_range' END
    """


def with_typed_metrics(source: str) -> str:
    cast_exprs = ", ".join(
        f"{cast_metric('raw.' + m.name, m.sql_type)} AS {m.name}" for m in METRICS
    )
    error_exprs = ", ".join(
        metric_error_reason("raw." + m.name, m.sql_type) for m in METRICS
    )
    return f"""
    (SELECT * REPLACE ({cast_exprs}), coalesce({error_exprs}) IS NOT NULL AS has_unfit FROM {source} AS raw)
    """


def with_typed_kickoff(source: str) -> str:
    return f"""
    (SELECT * EXCLUDE (typed) REPLACE (typed AS kickoff),
            coalesce((kickoff IS NOT NULL AND typed IS NULL)
                     OR length(status) > 10 OR length(round_label) > 50, false) AS has_unfit
     FROM (SELECT *, {TYPED_KICKOFF} AS typed FROM {source}))
    """


def rounded_mean(column: str) -> str:
    sum_hundredths = f"sum(CAST(CAST({column} AS DECIMAL(14, 2)) * 100 AS HUGEINT))"
    mean_tenths = f"(abs({sum_hundredths}) + 5 * count({column})) // (10 * nullif(count({column}), 0))"
    return f"CAST(sign({sum_hundredths}) * ({mean_tenths}) AS DOUBLE) / 10"


def unpivot_metrics(
    source: str, columns: tuple[str, ...], sql_type: str = "DOUBLE"
) -> str:
    """Unpivot the columns into (``metric``, ``value``) rows, keeping all source columns."""
    names = ", ".join(f"'{column}'" for column in columns)
    values = ", ".join(f"CAST({column} AS {sql_type})" for column in columns)
    return f"(SELECT *, unnest([{names}]) AS metric, unnest([{values}]) AS value FROM {source})"
