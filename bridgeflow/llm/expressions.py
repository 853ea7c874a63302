"""SQL expression helpers for operators that run without Python workers."""

import json
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame, SparkSession

from bridgeflow.functions.literals import literal


def let(body: str, /, **bindings: str) -> str:
    """Wrap `body` in named bindings that are each evaluated once.

    Later bindings can reference earlier ones. Spark does not eliminate common subexpressions
    inside lambda functions, so a repeated expression would otherwise be re-evaluated.
    """
    for name, value in reversed(bindings.items()):
        body = f"transform(array({value}), {name} -> {body})[0]"
    return body


def complex_literal(value: object, data_type: str) -> str:
    """Encode nested lists and dicts as a single `data_type` literal, parsed at planning time."""
    return f"from_json({literal(json.dumps(value, separators=(',', ':')))}, {literal(data_type)})"


def create_literal_table(
    spark: SparkSession, rows: list[dict], schema: str
) -> DataFrame:
    """Create a small DataFrame with `schema` (e.g. "name: string") without a Python worker."""
    return spark.range(1, numPartitions=1).selectExpr(
        f"inline({complex_literal(rows, f'array<struct<{schema}>>')})"
    )


def ascii_lower(text: str) -> str:
    """Build an expression that lowercases A-Z in `text` and leaves other characters unchanged."""
    return f"translate({text}, '{ascii_uppercase}', '{ascii_lowercase}')"
