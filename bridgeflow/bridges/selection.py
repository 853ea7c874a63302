"""Filter logs by pattern and assign them to decoders."""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame

from bridgeflow.bridges.definitions import Decoder, LogPattern
from bridgeflow.bridges.logs import normalize_logs
from bridgeflow.functions.literals import literal, is_in
from bridgeflow.sources.inputs import Inputs


def label_logs(inputs: Inputs, logs: DataFrame) -> DataFrame:
    """Add the event name and contract role columns used by patterns to normalized logs."""
    return inputs.config.with_roles(inputs.config.with_event_names(logs))


def build_prefilter(patterns: Sequence[LogPattern]) -> str:
    """Build a cheap predicate that keeps all logs matching any pattern, allowing false positives."""
    events = sorted({event for pattern in patterns for event in pattern.events})
    conditions = [pattern.condition for pattern in patterns if not pattern.events]
    return " OR ".join([is_in("event_name", events), *conditions])


def matches_any_pattern(patterns: Sequence[LogPattern]) -> str:
    """Build a predicate for labelled logs matching any pattern, omitting redundant conditions.

    Spark's planning time doubles with each condition that is also selected as a column.
    """
    unconditional_events = {
        event
        for pattern in patterns
        if pattern.where == "true"
        for event in pattern.events
    }
    conditions = [
        p.condition
        for p in patterns
        if not (p.events and unconditional_events.issuperset(p.events))
    ]
    return " OR ".join([is_in("event_name", sorted(unconditional_events)), *conditions])


def assign_decoders(logs: DataFrame, decoders: Sequence[Decoder]) -> DataFrame:
    """Return one row per labelled log and matching decoder, with its name in a `decoder` column."""
    match_exprs = ", ".join(
        f"if({d.condition}, {literal(d.name)}, NULL)" for d in decoders
    )
    return (
        logs.filter(build_prefilter(decoders))
        .selectExpr("*", f"explode(array({match_exprs})) AS decoder")
        .filter("decoder IS NOT NULL")
    )


def filter_staged_logs(
    inputs: Inputs, staged: DataFrame, decoders: Iterable[Decoder]
) -> DataFrame:
    """Filter staged logs to the events `decoders` need and drop the large `topics` array."""
    patterns = [pattern for d in decoders for pattern in (d, *d.staged_siblings)]
    logs = inputs.config.with_event_names(staged.drop("topics"))
    return logs.filter(build_prefilter(patterns)).drop("event_name")


def filter_raw_logs(
    inputs: Inputs, siblings: Sequence[LogPattern], *, with_registered: bool = False
) -> DataFrame:
    """Return unmodified raw logs from the start date on that may match any of `siblings`.

    If `with_registered` is set, also include the rows that pass the staging filter.
    """
    predicate = build_prefilter(siblings)
    raw_logs = inputs.since_start("raw_logs").selectExpr("*", "struct(*) AS raw")
    if with_registered:
        logs = normalize_logs(
            inputs.config.with_registered_flag(raw_logs), "raw", "registered"
        )
        predicate = f"registered OR {predicate}"
    else:
        logs = normalize_logs(raw_logs, "raw")
    return label_logs(inputs, logs).filter(predicate).selectExpr("raw.*")
