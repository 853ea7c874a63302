"""Helpers for rendering Python values as SQL literals and expressions."""

from collections.abc import Iterable, Mapping
from datetime import UTC, date, datetime, timedelta

EPOCH = datetime(1970, 1, 1, tzinfo=UTC)
MICROSECOND = timedelta(microseconds=1)

# Escape opening braces so that Spark does not apply variable substitution to "${...}".
_ESCAPES = str.maketrans({"\\": "\\\\", "'": "\\'", "{": "\\{"})

LiteralValue = str | int | date | datetime | list | None


def literal(value: LiteralValue) -> str:
    """Render `value` as a SQL literal. Datetimes must be timezone-aware."""
    match value:
        case None:
            return "NULL"
        case str():
            return f"'{value.translate(_ESCAPES)}'"
        case datetime():
            return f"timestamp_micros({(value - EPOCH) // MICROSECOND})"
        case date():
            return f"DATE '{value}'"
        case int():
            return str(value)
        case list():
            return f"array({', '.join(map(literal, value))})"
    raise TypeError(f"no SQL literal for {value!r}")


def is_in(expr: str, values: Iterable[LiteralValue]) -> str:
    """Build an IN predicate on `expr`, or `false` if `values` is empty."""
    values_sql = ", ".join(map(literal, values))
    return f"{expr} IN ({values_sql})" if values_sql else "false"


def case_when(
    expr: str, branches: Mapping[LiteralValue, str], otherwise: str = "NULL"
) -> str:
    """Build a CASE expression mapping values of `expr` to the SQL expressions in `branches`."""
    cases = " ".join(
        f"WHEN {literal(key)} THEN {result}" for key, result in branches.items()
    )
    return f"CASE {expr} {cases} ELSE {otherwise} END" if cases else otherwise


def translate(
    expr: str, mapping: Mapping[LiteralValue, LiteralValue], otherwise: str = "NULL"
) -> str:
    """Build a CASE expression that looks up the value of `expr` in `mapping`."""
    return case_when(
        expr, {key: literal(value) for key, value in mapping.items()}, otherwise
    )


def coalesce_sql(*expressions: str) -> str:
    """Build a `coalesce` call that returns the first non-null expression."""
    return f"coalesce({', '.join(expressions)})"


def alias_expressions(expressions: Mapping[str, str]) -> list[str]:
    """Format each entry as `expression AS name` for use in `selectExpr` or `struct`."""
    return [f"{expression} AS {name}" for name, expression in expressions.items()]
