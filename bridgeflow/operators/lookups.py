"""Configuration lookup tables that are applied to every row of a large table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from bridgeflow.functions.literals import literal, is_in
from bridgeflow.operators.joins import lookup_join

MAX_INLINE_ROWS = 1000


class Lookup:
    """A lookup table whose first column is a string key.

    A table with at most `max_inline_rows` rows is inlined into the query plan as a literal, which
    avoids a join on every scan that uses it. A larger table is joined, with the same result.
    """

    def __init__(self, table: DataFrame, max_inline_rows: int = MAX_INLINE_ROWS):
        self.table = table
        self._key, *self._values = table.schema.fields
        rows = table.take(max_inline_rows + 1)
        self._rows = rows if len(rows) <= max_inline_rows else None

    def attach(self, df: DataFrame) -> DataFrame:
        """Add the value columns to `df`, null where unmatched. Lookup keys must be unique."""
        key = self._key.name
        if self._rows is None:
            return df.join(self.table, key, "left")
        columns = []
        for field in self._values:
            entries = ", ".join(
                literal(v) for row in self._rows for v in (row[0], row[field.name])
            )
            map_type = f"map<string, {field.dataType.simpleString()}>"
            columns.append(f"cast(map({entries}) AS {map_type})[{key}] AS {field.name}")
        return df.selectExpr("*", *columns)

    def flag(self, df: DataFrame, name: str, key_exprs: Sequence[str]) -> DataFrame:
        """Add a boolean column `name`, true if any of the SQL `key_exprs` matches a lookup key."""
        if self._rows is not None:
            keys = sorted({row[0] for row in self._rows})
            condition = " OR ".join(is_in(expr, keys) for expr in key_exprs)
            return df.selectExpr("*", f"({condition}) IS TRUE AS {name}")
        keys = self.table.selectExpr(
            f"{self._key.name} AS _probe", "true AS _hit"
        ).distinct()
        df = df.selectExpr("*", f"false AS {name}")
        for expr in key_exprs:
            joined = lookup_join(
                df.selectExpr("*", f"{expr} AS _probe"), keys, ["_probe"]
            )
            df = joined.selectExpr(
                f"* EXCEPT (_probe, _hit, {name})", f"{name} OR _hit IS TRUE AS {name}"
            )
        return df
