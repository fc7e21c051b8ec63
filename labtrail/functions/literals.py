"""Render identifiers and Python values as Spark SQL."""

import json
from datetime import datetime
from typing import Any


def quote_identifier(name: str) -> str:
    """Quote and escape a column name for safe use in a SQL expression."""
    return "`" + name.replace("`", "``") + "`"


def string_literal(value: str) -> str:
    """Build a string literal, hex-encoded so quotes, backslashes and `${...}` aren't interpreted."""
    return f"CAST(X'{value.encode().hex()}' AS STRING)"


def double_literal(value: float | None) -> str:
    """Build a double literal without loss of precision."""
    return (
        "CAST(NULL AS DOUBLE)"
        if value is None
        else f"CAST('{float(value)!r}' AS DOUBLE)"
    )


def time_literal(value: datetime) -> str:
    """Build a TIMESTAMP_NTZ literal from the wall-clock time of `value`, dropping its time zone."""
    return f"TIMESTAMP_NTZ '{value.replace(tzinfo=None).isoformat(' ')}'"


def json_literal(value: Any, sql_type: str) -> str:
    """Build an array or map literal of any size as one expression that Spark constant-folds."""
    return f"from_json({string_literal(json.dumps(value))}, '{sql_type}')"


def let(name: str, value: str, body: str) -> str:
    """Bind `value` to `name` within `body`, so that it is evaluated only once."""
    return f"transform(array({value}), {name} -> {body})[0]"
