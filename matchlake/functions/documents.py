"""Strict parsing and lossless serialization of JSON documents."""

import uuid
from collections.abc import Mapping

from matchlake.functions.expressions import quoted

_STRICT_JSON_OPTIONS = (
    "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false', "
    "'columnNameOfCorruptRecord', 'failure')"
)
# Randomly generated so that it cannot collide with a key in an input document.
_END_SENTINEL = uuid.uuid4().hex


def parse_json_strict(json_expr: str, schema: str) -> str:
    """Parse JSON, returning null unless it is exactly one complete value matching ``schema``.

    ``from_json`` ignores trailing content and returns partial results for truncated input. To catch
    both, the input is wrapped in an envelope and accepted only if the sentinel key directly follows.
    """
    envelope = f"""concat('{{"envelope":{{"found":', {json_expr}, ',"{_END_SENTINEL}":null}}}}')"""
    envelope_schema = f"envelope map<string, {schema}>, failure string"
    return (
        f"transform(array(from_json({envelope}, '{envelope_schema}', {_STRICT_JSON_OPTIONS})), parsed -> "
        f"if(parsed.failure IS NULL AND map_keys(parsed.envelope) = array('found', '{_END_SENTINEL}'), "
        "parsed.envelope['found'], NULL))[0]"
    )


def evaluate_once(expression: str) -> str:
    """Wrap an expensive expression in a one-row generator so later filters do not re-evaluate it."""
    return f"explode(array({expression}))"


def variant_to_text(variant: str) -> str:
    """Cast a JSON scalar to string. Numbers use fixed-point, so only strings can have an exponent."""
    return (
        f"if(schema_of_variant({variant}) = 'DOUBLE', "
        f"format_string('%.40f', try_cast({variant} AS double)), CAST({variant} AS string))"
    )


def to_json_record(columns_by_key: Mapping[str, str]) -> str:
    """Serialize columns to a JSON object, keeping null fields and leaving non-ASCII unescaped."""
    fields = ", ".join(
        f"{quoted(key)}, {column}" for key, column in columns_by_key.items()
    )
    return f"to_json(named_struct({fields}), map('ignoreNullFields', 'false'))"
