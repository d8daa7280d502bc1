"""Parsing and casting of raw kickoffs and metrics to the store's column types.

A value is invalid (flagged as *unfit*) if the store cannot accept it. Null is always valid.
"""

from matchlake.schemas import PERCENTAGE_TYPE

_NUMBER_PATTERN = r"r'\A *[+-]?[0-9]+(\.[0-9]+)? *\z'"
_KICKOFF_PATTERN = r"r'\A(?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(Z|[+-]\d\d:\d\d)?\z'"


def parse_kickoff(raw: str) -> str:
    """Parse an ISO-8601 string as local time, ignoring any UTC offset; null if invalid."""
    return f"CASE WHEN {raw} RLIKE {_KICKOFF_PATTERN} THEN try_cast(left({raw}, 19) AS timestamp_ntz) END"


def match_date(kickoff: str) -> str:
    """Extract the date from a kickoff timestamp."""
    return f"CAST({kickoff} AS date)"


def too_long(text: str, max_length: int) -> str:
    """Return a predicate that is true if the text exceeds ``max_length`` code points; false for null."""
    return f"coalesce(length({text}) > {max_length}, false)"


def clean_number(raw: str) -> str:
    """Extract the numeric string from a raw metric value.

    Values ending in ``%`` have every ``%`` removed and become null if the rest is not numeric. Other
    non-numeric values become an empty string, which distinguishes them from missing values.
    """
    stripped = f"if(endswith({raw}, '%'), replace({raw}, '%'), {raw})"
    return (
        f"CASE WHEN trim(LEADING '0123456789' FROM {raw}) = '' THEN {raw} "
        f"WHEN {stripped} RLIKE {_NUMBER_PATTERN} THEN {stripped} WHEN NOT endswith({raw}, '%') THEN '' END"
    )


def cast_to_double(cleaned: str) -> str:
    """Cast a cleaned numeric string to double, without rounding or range checks."""
    return f"CASE WHEN {cleaned} <> '' THEN CAST({cleaned} AS double) END"


def cast_metric(cleaned: str, sql_type: str) -> str:
    """Cast a cleaned numeric string to its column type, returning null if it is out of range.

    Percentages round half away from zero to two decimals. Counts round half to even.
    """
    direct_cast_clause = f"WHEN {cleaned} <> '' THEN try_cast({cleaned} AS {sql_type})"
    if sql_type == PERCENTAGE_TYPE:
        return f"CASE {direct_cast_clause} END"
    rounded = f"try_cast(bround(try_cast({cleaned} AS decimal(38,27))) AS {sql_type})"
    return f"CASE WHEN contains({cleaned}, '.') THEN {rounded} {direct_cast_clause} END"


def metric_error_reason(cleaned: str, typed: str) -> str:
    """Return the reason a metric is invalid, or null if it is valid."""
    return (
        f"CASE WHEN {cleaned} = '' THEN 'not_a_number' "
        f"WHEN {cleaned} IS NOT NULL AND {typed} IS NULL THEN 'out_of_range' END"
    )
