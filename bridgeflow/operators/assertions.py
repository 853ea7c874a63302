"""Declarative data quality tests, evaluated together in one pass over a table."""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from bridgeflow.functions.literals import literal, alias_expressions, is_in
from bridgeflow.operators.frames import aggregate, union_all


class DataTestFailure(RuntimeError):
    """Raised when at least one assertion has failing rows."""


@dataclass(frozen=True)
class Assertion:
    """A named test on `column`; `fails` is a SQL predicate that is true for failing rows."""

    column: str
    name: str
    fails: str


def not_null(*columns: str) -> list[Assertion]:
    return [Assertion(column, "not_null", f"{column} IS NULL") for column in columns]


def accepted_values(column: str, values: Iterable[str]) -> Assertion:
    """Build an assertion that `column` is in `values`. Nulls pass; check them with `not_null`."""
    return Assertion(column, "accepted_values", f"NOT {is_in(column, values)}")


def evaluate_assertions(
    df: DataFrame,
    assertions: Sequence[Assertion],
    subject_expr: str = "'all'",
    expected_subjects: Sequence[str] = ("all",),
) -> DataFrame:
    """Return one report row per assertion and value of the SQL expression `subject_expr`.

    `expected_subjects` are reported even if they have no rows.
    """
    flags = {
        f"fails_{index}": assertion.fails for index, assertion in enumerate(assertions)
    }
    flagged_df = df.selectExpr(
        f"{subject_expr} AS subject", "true AS checked", *alias_expressions(flags)
    )
    subjects_df = df.sparkSession.sql(
        f"SELECT explode({literal(list(expected_subjects))}) AS subject"
    )
    counts = aggregate(
        union_all([flagged_df, subjects_df]),
        ["subject"],
        checked_rows="count(checked)",
        **{flag: f"count_if({flag})" for flag in flags},
    )
    stack_args = ", ".join(
        f"{literal(assertion.column)}, {literal(assertion.name)}, checked_rows, {flag}, {flag} = 0"
        for assertion, flag in zip(assertions, flags, strict=True)
    )
    columns = "column_name, assertion, checked_rows, failing_rows, passed"
    return counts.selectExpr(
        "subject", f"stack({len(flags)}, {stack_args}) AS ({columns})"
    )


def check_key_uniqueness(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return a single-row report counting the duplicate keys and surplus rows in `df`."""
    return aggregate(
        aggregate(df, keys, copies="count(*)"),
        [],
        key_columns=literal(", ".join(keys)),
        checked_rows="coalesce(sum(copies), 0)",
        repeated_keys="count_if(copies > 1)",
        surplus_rows="coalesce(sum(copies - 1), 0)",
        passed="count_if(copies > 1) = 0",
    )


def raise_on_failures(report: DataFrame) -> None:
    """Raise `DataTestFailure` listing every failed assertion in `report`, if there are any."""
    if failures := report.filter("NOT passed").drop("passed").collect():
        raise DataTestFailure("; ".join(str(failure.asDict()) for failure in failures))
