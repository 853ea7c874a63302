"""Apply one or more decoders to staged logs in a single pass."""

import statistics
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame

from bridgeflow.bridges.context import HASH_BYTES, join_transaction_context
from bridgeflow.bridges.definitions import (
    DEPOSIT,
    FILL,
    Amount,
    Bridge,
    Decoder,
    BridgeSide,
)
from bridgeflow.bridges.selection import assign_decoders, label_logs, filter_staged_logs
from bridgeflow.functions import abi
from bridgeflow.functions.literals import (
    case_when,
    coalesce_sql,
    literal,
    alias_expressions,
)
from bridgeflow.operators.frames import first_per_group, union_all
from bridgeflow.operators.joins import KEY_HASH
from bridgeflow.schemas import LEG, TRANSACTION_KEY, conform_to_schema
from bridgeflow.sources.inputs import Inputs
from bridgeflow.sources.scratch import materialize

# Maps each decoder to its output columns and their SQL expressions.
DecoderOutputs = Mapping[Decoder, Mapping[str, str | Amount]]

_LOG_COLUMNS = {
    "chain": "chain",
    "tx_hash": "transaction_hash",
    "log_index": "log_index",
    "block_time": "block_timestamp",
    "block_number": "block_number",
}


def decode(inputs: Inputs, staged: DataFrame, decoder: Decoder) -> DataFrame:
    """Run one decoder and return the log metadata columns followed by all decoded fields."""
    return _decode_all(inputs, staged, {decoder: {**_LOG_COLUMNS, **decoder.fields}})


def decode_legs(
    inputs: Inputs,
    staged: DataFrame,
    bridges: Iterable[Bridge],
    *,
    every_fill: bool = False,
    repeat_logs: DataFrame | None = None,
) -> DataFrame:
    """Decode the deposits and fills of `bridges` into the common `LEG` schema.

    When a fill log expands to multiple rows, only the first can be matched. The others require an
    extra scan of the raw logs and are omitted unless `every_fill` is set. Callers that have
    already run that scan can pass the resulting raw rows as `repeat_logs`.
    """
    outputs = {}
    for bridge in bridges:
        fill_decoder = (
            bridge.fills.decoder
            if every_fill
            else bridge.fills.decoder.first_row_only()
        )
        outputs[bridge.deposits.decoder] = _leg_columns(
            bridge, DEPOSIT, bridge.deposits
        )
        outputs[fill_decoder] = _leg_columns(bridge, FILL, bridge.fills)
    # The amount parsing expression is large, so it is shared across all decoders.
    amount_expr = coalesce_sql(
        abi.first_amount("amount_words"), abi.decimal_amount("native_text")
    )
    legs = _decode_all(inputs, staged, outputs, repeat_logs)
    return conform_to_schema(
        legs.selectExpr("*", f"{amount_expr} AS amount"), LEG, "decoded legs"
    )


def stated_ids(
    inputs: Inputs, staged: DataFrame, bridges: Iterable[Bridge]
) -> DataFrame:
    """Extract each bridge log's correlation id, or null if the id comes from a sibling log."""
    outputs = {}
    for bridge in bridges:
        for side in (bridge.deposits, bridge.fills):
            id_expr = side.decoder.fields[side.id] if side.id_in_log else "NULL"
            outputs[side.decoder] = {
                "bridge_name": literal(bridge.name),
                "correlation_id": f"cast({id_expr} AS string)",
            }
    logs = assign_decoders(label_logs(inputs, staged), list(outputs))
    return logs.selectExpr(
        *TRANSACTION_KEY, "block_timestamp", *_output_columns(outputs)
    )


def _leg_columns(bridge: Bridge, side_name: str, side: BridgeSide) -> dict[str, str]:
    fields = side.decoder.fields
    scope_args = "".join(
        f", cast({fields[name]} AS string), '/'" for name in side.scope
    )
    return {
        "bridge_name": literal(bridge.name),
        "side": literal(side_name),
        "correlation_id": f"cast({fields[side.id]} AS string)",
        "scope": f"concat(''{scope_args})",
        "chain": "chain",
        "tx_hash": "transaction_hash",
        "log_index": side.position,
        "block_time": "block_timestamp",
        "wallet": fields[side.wallet] if side.wallet else "cast(NULL AS string)",
        "token": fields[side.token],
        "amount_words": f"array({', '.join(fields[side.amount].words)})",
        "native_text": fields[side.amount].native_text,
        "pending_chain": f"cast({side.pending_chain} AS string)",
        "pending_token": f"cast({side.pending_token} AS string)",
    }


def _decode_all(
    inputs: Inputs,
    staged: DataFrame,
    outputs: DecoderOutputs,
    repeat_logs: DataFrame | None = None,
) -> DataFrame:
    """Run decoders that share an output schema. Those that need only the log avoid a shuffle."""
    log_only_outputs = {
        d: columns for d, columns in outputs.items() if d.reads_log_alone
    }
    context_outputs = {
        d: columns for d, columns in outputs.items() if d not in log_only_outputs
    }
    if context_outputs:
        staged = materialize(filter_staged_logs(inputs, staged, outputs))
    staged = label_logs(inputs, staged)
    dfs = []
    if log_only_outputs:
        dfs.append(
            _apply_decoders(
                assign_decoders(staged, list(log_only_outputs)), log_only_outputs
            )
        )
    if context_outputs:
        include_topic_addresses = any(
            d.reads_parties(columns.values()) for d, columns in context_outputs.items()
        )
        logs = join_transaction_context(
            inputs, staged, list(context_outputs), repeat_logs, include_topic_addresses
        )
        dfs.append(_apply_decoders(logs, context_outputs))
    return union_all(dfs)


def _apply_decoders(logs: DataFrame, outputs: DecoderOutputs) -> DataFrame:
    """Filter, decode and deduplicate logs according to their assigned decoders."""
    valid_logs = logs.filter(_case_by_decoder({d: d.requirement for d in outputs}))
    if not any(d.once_per or d.repeat for d in outputs):
        return valid_logs.selectExpr(*_output_columns(outputs))
    helper_columns = {
        "_transaction": KEY_HASH,
        "_hash": HASH_BYTES,
        "_decoder": "decoder",
        "_identity": _case_by_decoder(
            {d: f"cast({d.identity} AS string)" for d in outputs}
        ),
        "_rank": _case_by_decoder({d: d.rank for d in outputs}),
        "_index": "log_index",
    }
    decoded = valid_logs.selectExpr(
        *_output_columns(outputs), *alias_expressions(helper_columns)
    )
    dedup_keys = ["_transaction", "_hash", "chain", "_decoder", "_identity"]
    return first_per_group(decoded, dedup_keys, ["_rank", "_index"]).drop(
        *helper_columns
    )


def _output_columns(outputs: DecoderOutputs) -> list[str]:
    names = next(iter(outputs.values()))
    return alias_expressions(
        {
            name: _case_by_decoder({d: outputs[d][name] for d in outputs})
            for name in names
        }
    )


def _case_by_decoder(expressions: Mapping[Decoder, str | Amount]) -> str:
    """Build a SQL CASE that selects the expression for each log's assigned decoder."""
    branches = {decoder.name: str(sql) for decoder, sql in expressions.items()}
    default = statistics.mode(branches.values())
    return case_when(
        "decoder",
        {name: sql for name, sql in branches.items() if sql != default},
        default,
    )
