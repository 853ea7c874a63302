"""Enrich bridge logs with the transaction context their decoders need.

Regardless of the number of decoders, the raw tables are pruned to the required columns and reduced
to one context row per transaction in a single aggregation. The staged logs are joined to the
result once, so transactions with many Transfers do not cause join fan-out.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from bridgeflow.bridges.definitions import Decoder, SiblingExpansion, SiblingLog
from bridgeflow.bridges.logs import HAS_KEY, NEWEST_FIRST, normalize_logs
from bridgeflow.bridges.selection import (
    assign_decoders,
    build_prefilter,
    matches_any_pattern,
    label_logs,
)
from bridgeflow.functions.abi import truncate_payload, native_text, topic_address
from bridgeflow.functions.literals import alias_expressions
from bridgeflow.functions.packing import to_bytes, to_text
from bridgeflow.operators.frames import aggregate, first_per_group, union_all
from bridgeflow.operators.joins import (
    KEY_HASH,
    lookup_join,
    build_key_prefilter,
    with_key_hash,
)
from bridgeflow.schemas import LOG_KEY, TRANSACTION_KEY
from bridgeflow.sources.chain_config import ROLES
from bridgeflow.sources.inputs import Inputs

HASH_BYTES = "transaction_hash_bytes"

_BINARY_JOIN_KEY = (HASH_BYTES, "chain")
_RECENCY_SORT_KEYS = ", ".join(NEWEST_FIRST)
_TRANSACTION_STRUCT = (
    f"struct({_RECENCY_SORT_KEYS}, from_address, {native_text('value')} AS value)"
)


def join_transaction_context(
    inputs: Inputs,
    staged: DataFrame,
    decoders: Sequence[Decoder],
    repeat_logs: DataFrame | None = None,
    include_topic_addresses: bool = True,
) -> DataFrame:
    """Return the labelled logs matching `decoders`, with a struct for `tx` and for each sibling.

    `staged` is scanned multiple times. Sibling expansion reads from `repeat_logs`, if provided.
    If `include_topic_addresses` is false, topic addresses are null for first-match siblings.

    The join is a `lookup_join` that retains its key hash, so grouping by that hash, `HASH_BYTES`
    and chain needs no extra shuffle. Role columns are cheaper to look up again than to shuffle.
    """
    if raw_decoders := [d for d in decoders if d.reads_raw_tables]:
        prefilter = build_key_prefilter(
            staged.filter(build_prefilter(raw_decoders)).select(*TRANSACTION_KEY)
        )
        raw_tables = ("raw_logs", "raw_transactions")
        inputs = inputs.with_tables(
            **{name: prefilter(inputs[name]) for name in raw_tables}
        )
    expansion_inputs = (
        inputs if repeat_logs is None else inputs.with_tables(raw_logs=repeat_logs)
    )

    multi_row_decoders = [d for d in decoders if d.repeat]
    dfs = [
        _expand_by_siblings(assign_decoders(staged, [d]), expansion_inputs, d)
        for d in multi_row_decoders
    ]
    if single_row_decoders := [d for d in decoders if not d.repeat]:
        dfs.append(assign_decoders(staged, single_row_decoders))

    logs = with_key_hash(
        _with_binary_hash(union_all(dfs).drop(*ROLES)), _BINARY_JOIN_KEY
    )
    if any(d.reads_raw_tables or d.siblings for d in decoders):
        context = with_key_hash(
            _build_transaction_context(
                inputs, staged, decoders, include_topic_addresses
            ),
            _BINARY_JOIN_KEY,
        )
        logs = logs.join(context, [KEY_HASH, *_BINARY_JOIN_KEY], "left")
    logs = logs.selectExpr("*", f"{to_text(HASH_BYTES)} AS transaction_hash")
    for name in (d.repeat.sibling.name for d in multi_row_decoders):
        logs = logs.selectExpr(
            f"* EXCEPT ({name})", f"coalesce(each_{name}, {name}) AS {name}"
        )
    return inputs.config.with_roles(logs)


def get_distinct_siblings(inputs: Inputs, expansion: SiblingExpansion) -> DataFrame:
    """Return the first sibling log for each transaction and distinct `expansion.value`."""
    name = expansion.sibling.name
    log_versions = _read_labelled_logs(inputs).filter(expansion.sibling.condition)
    latest_logs = aggregate(
        log_versions,
        LOG_KEY,
        **{name: f"min({_sibling_struct_sql([expansion.sibling])})"},
    )
    group_keys = [*TRANSACTION_KEY, f"{expansion.value} AS value"]
    return aggregate(latest_logs, group_keys, **{name: f"min({name})"})


def _read_labelled_logs(inputs: Inputs) -> DataFrame:
    return label_logs(
        inputs, normalize_logs(inputs.since_start("raw_logs").filter(HAS_KEY))
    )


def _with_binary_hash(df: DataFrame) -> DataFrame:
    binary_hash_expr = f"{to_bytes('transaction_hash')} AS {HASH_BYTES}"
    return df.selectExpr("* EXCEPT (transaction_hash)", binary_hash_expr)


def _build_transaction_context(
    inputs: Inputs,
    staged: DataFrame,
    decoders: Sequence[Decoder],
    include_topic_addresses: bool,
) -> DataFrame:
    """Build one row per bridge transaction with its latest record and first sibling per pattern.

    Bridge logs are unioned in as marker rows, so the aggregation also acts as a semi-join without
    a second shuffle.
    """
    raw_siblings = list(
        dict.fromkeys(sibling for d in decoders for sibling in d.raw_siblings)
    )
    staged_siblings = list(
        dict.fromkeys(sibling for d in decoders for sibling in d.staged_siblings)
    )
    agg_exprs = {
        s.name: f"min(candidate) FILTER (WHERE {s.name})"
        for s in raw_siblings + staged_siblings
    }
    candidates = [
        staged.filter(build_prefilter(decoders)).selectExpr(
            *TRANSACTION_KEY, "true AS wanted"
        )
    ]
    if raw_siblings:
        candidates.append(
            _candidates(
                _read_labelled_logs(inputs), raw_siblings, include_topic_addresses
            )
        )
    if staged_siblings:
        bridge_logs = staged.filter(
            build_prefilter([d for d in decoders if d.staged_siblings])
        )
        prefilter = build_key_prefilter(bridge_logs.select(*TRANSACTION_KEY))
        candidates.append(
            _candidates(prefilter(staged), staged_siblings, include_topic_addresses)
        )
    if any(d.needs_transaction for d in decoders):
        transactions = inputs.since_start("raw_transactions")
        candidates.append(
            transactions.selectExpr(*TRANSACTION_KEY, f"{_TRANSACTION_STRUCT} AS tx")
        )
        agg_exprs["tx"] = "min(tx)"
    all_candidates = _with_binary_hash(union_all(candidates))
    context = aggregate(
        all_candidates, _BINARY_JOIN_KEY, wanted="bool_or(wanted)", **agg_exprs
    )
    return context.filter("wanted").drop("wanted")


def _candidates(
    logs: DataFrame, siblings: Sequence[SiblingLog], include_topic_addresses: bool
) -> DataFrame:
    """Return the logs matching any of `siblings`, with a boolean match column per pattern."""
    match_flags = alias_expressions(
        {sibling.name: sibling.condition for sibling in siblings}
    )
    return logs.filter(matches_any_pattern(siblings)).selectExpr(
        *TRANSACTION_KEY,
        f"{_sibling_struct_sql(siblings, include_topic_addresses)} AS candidate",
        *match_flags,
    )


def _sibling_struct_sql(
    siblings: Sequence[SiblingLog], include_topic_addresses: bool = True
) -> str:
    """Build the sibling struct SQL, ordered so `min` picks the latest version of the first log."""
    longest_first = sorted(siblings, key=lambda sibling: -sibling.words)
    word_count_cases = " ".join(
        f"WHEN {build_prefilter([s])} THEN {s.words}" for s in longest_first
    )
    topics = {
        n: f"topic{n}" if include_topic_addresses else "cast(NULL AS string)"
        for n in (1, 2)
    }
    address_fields = ", ".join(
        f"{topic_address(topic)} AS party{n}" for n, topic in topics.items()
    )
    data = truncate_payload(f"CASE {word_count_cases} END")
    return f"struct(log_index, {_RECENCY_SORT_KEYS}, address, {address_fields}, {data} AS data)"


def _expand_by_siblings(logs: DataFrame, inputs: Inputs, decoder: Decoder) -> DataFrame:
    """Expand each transaction's top-ranked log to one row per distinct sibling, plus a fallback.

    The fallback row has a null sibling. If the context has one, the row takes that first sibling
    and is later dropped as a duplicate. This allows an inner join, in which Spark can split skewed
    transactions with many siblings.
    """
    name = decoder.repeat.sibling.name
    siblings = get_distinct_siblings(inputs, decoder.repeat).selectExpr(
        *TRANSACTION_KEY, f"{name} AS each_{name}"
    )
    top_ranked = first_per_group(logs, TRANSACTION_KEY, [decoder.rank, "log_index"])
    return union_all(
        [top_ranked, lookup_join(siblings, top_ranked, TRANSACTION_KEY, "inner")]
    )
