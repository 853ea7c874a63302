"""Example-based tests for bridge event decoding and matching, plus query plan checks."""

from datetime import timedelta

import pytest

from bridgeflow.bridges import (
    ACROSS,
    BRIDGES,
    allbridge,
    debridge,
    mayan,
    stargate_v1,
    stargate_v2,
    wormhole,
)
from bridgeflow.bridges.decoding import decode, decode_legs
from bridgeflow.bridges.definitions import Amount, Bridge, Decoder, BridgeSide
from bridgeflow.bridges.logs import summarize_transactions
from bridgeflow.functions import abi
from bridgeflow.functions.chains import NATIVE_TOKEN, ZERO_ADDRESS
from bridgeflow.ledger.matching import build_legs, build_ledger_flows
from bridgeflow.ledger.queries import bridge_legs
from bridgeflow.ledger.staging import staged_logs
from bridgeflow.operators import joins
from bridgeflow.sources.inputs import Inputs
from tests.compare import get_executed_plan, values
from tests.rows import (
    across_deposit,
    across_fill,
    address,
    day,
    log,
    transaction,
    transfer,
    word,
)


@pytest.fixture
def decoded(make_inputs):
    def run_decoder(decoder, logs, *columns):
        inputs = make_inputs(
            raw_logs=logs, raw_transactions=[transaction(), transaction("0xt2")]
        )
        return values(decode(inputs, staged_logs(inputs), decoder), *columns)

    return run_decoder


def test_staging_keeps_latest_block_when_stale_version_arrives_last(make_inputs):
    latest = across_deposit(1, at=day(2))
    stale = across_deposit(1, at=day(1), delivered=day(5))
    staged = staged_logs(
        make_inputs(raw_logs=[latest, stale, across_deposit(2, at=day(-1))])
    )
    assert values(staged, "block_number") == [(latest["block_number"],)]


def test_debridge_order_uses_first_transfer_to_contract_or_native_value(decoded):
    logs = [
        transfer("fee", "ann", "broker", 1, index=0),
        transfer("usd", "ann", "debridge_source", 500, index=1),
        transfer("gold", "ann", "debridge_source", 2, index=2),
        *(
            log("CreatedOrder", "debridge_source", index=3, tx=f"0xt{n}")
            for n in (1, 2, 3)
        ),
    ]
    assert decoded(
        debridge.CREATED, logs, "tx_hash", "token_sent_address", "amount_sent"
    ) == [
        ("0xt1", address("usd"), 500),
        ("0xt2", NATIVE_TOKEN, 7),
    ]


def test_mayan_fill_requires_payout_and_is_deduplicated_by_key(decoded):
    logs = [
        transfer("usd", "mayan_destination", "bob", 9, index=0),
        *(
            log("OrderFulfilled", "mayan_destination", words=[1], index=index)
            for index in (1, 2)
        ),
        log("OrderFulfilled", "mayan_destination", words=[2], tx="0xt2"),
    ]
    assert decoded(mayan.RECEIVED, logs, "log_index", "recipient") == [
        (1, address("bob"))
    ]


def test_stargate_v1_emits_highest_priority_send_for_each_nonce(decoded):
    logs = [
        log("SendCredits", "pool", words=[1, 2, 3, 4], index=0),
        log("Swap", "pool", words=[1, 2, 3, 4], index=1),
        log("Packet", "relay", words=[0, 0, 8 << 192], index=2),
        log("Packet", "relay", words=[0, 0, 8 << 192], index=3),
        log("Packet", "relay", words=[0, 0, 9 << 192], index=4),
        log("SendCredits", "pool", words=[1, 2, 3, 4], tx="0xt2"),
    ]
    assert decoded(stargate_v1.SENT, logs, "nonce", "event_type", "amount_sent") == [
        (0, "SendCredits", 3),
        (8, "Swap", 4),
        (9, "Swap", 4),
    ]


def test_stargate_v2_unknown_pool_requires_router_log_in_same_transaction(decoded):
    logs = [
        *(
            log("OFTReceived", "stranger", [5], [1, 2], tx=tx)
            for tx in ("0xt1", "0xt2")
        ),
        log("Unlisted", "stargate_v2_router", index=1),
    ]
    assert decoded(stargate_v2.RECEIVED, logs, "tx_hash") == [("0xt1",)]


def test_wormhole_redemption_emits_one_row_per_token_and_ignores_burns(decoded):
    logs = [
        log("TransferRedeemed", "wormhole_portal", [2, address("wormhole_portal"), 77]),
        log("Transfer", "usd", [address("ann"), ZERO_ADDRESS], [1], index=1),
        transfer("usd", "portal", "bob", 2, index=2),
        transfer("usd", "portal", "bob", 3, index=3),
        transfer("gold", "portal", "bob", 4, index=4),
    ]
    assert decoded(wormhole.RECEIVED, logs, "sequence", "amount_received") == [
        (77, 2),
        (77, 4),
    ]


def test_debridge_fill_uses_swapped_token_or_falls_back_to_first_transfer(decoded):
    logs = [
        *(transfer("usd", "bot", "bob", 1, tx=tx) for tx in ("0xt1", "0xt2")),
        log("RouterSwap", "debridge_router", words=[0, 0, 0, ZERO_ADDRESS], index=1),
        log("FulfilledOrder", "debridge_destination", words=[0, 5, 900], index=2),
        log(
            "RouterSwap",
            "stranger",
            words=[0, 0, 0, address("gold")],
            index=1,
            tx="0xt2",
        ),
        log("FulfilledOrder", "debridge_destination", words=[0, 6], index=2, tx="0xt2"),
    ]
    columns = "order_id", "fulfiller", "token_received_address", "amount_received"
    assert decoded(debridge.FULFILLED, logs, *columns) == [
        (f"0x{word(5)}", address("sender"), NATIVE_TOKEN, 900),
        (f"0x{word(6)}", address("sender"), address("usd"), 6),
    ]


def test_mayan_order_is_deduplicated_and_uses_transfer_to_contract(decoded):
    logs = [
        transfer("usd", "ann", "mayan_source", 30),
        *(
            log("OrderCreated", "mayan_source", words=[1], index=index)
            for index in (1, 2)
        ),
        transfer("usd", "ann", "broker", 40, tx="0xt2"),
        log("OrderCreated", "mayan_source", words=[2], index=1, tx="0xt2"),
    ]
    columns = "order_key", "log_index", "token_sent_address", "amount_sent"
    assert decoded(mayan.SENT, logs, *columns) == [
        (word(1), 1, address("usd"), 30),
        (word(2), 1, NATIVE_TOKEN, 7),
    ]


def make_wormhole_message(application: str, sequence: int, **log_kwargs) -> dict:
    topics = [address(application)]
    return log(
        "LogMessagePublished", "wormhole_core", topics, [sequence, 3], **log_kwargs
    )


def test_wormhole_decodes_only_portal_messages_and_truncates_sequence_to_64_bits(
    decoded,
):
    logs = [
        make_wormhole_message("wormhole_portal", 2**64 + 77),
        make_wormhole_message("oracle", 78, index=1),
        transfer("usd", "ann", "anyone", 50, index=2),
        make_wormhole_message("wormhole_portal", 79, tx="0xt2"),
    ]
    columns = "sequence", "nonce", "token_sent_address", "amount_sent"
    assert decoded(wormhole.SENT, logs, *columns) == [
        (77, 3, address("usd"), 50),
        (79, 3, NATIVE_TOKEN, 7),
    ]


def test_stargate_v2_reads_single_send_amount_and_batched_send_guid_from_payload(
    decoded,
):
    logs = [
        transfer("usd", "ann", "pool", 99),
        log("OFTSent", "pool", [5, address("ann")], [30110, 98], index=1),
        log("BusDriven", "stargate_v2_router", words=[30111, 97, 0, 6], tx="0xt2"),
        log("OFTSent", "stranger", [7], [1, 2], index=1, tx="0xt2"),
    ]
    columns = (
        "destination_endpoint_id",
        "guid",
        "sender",
        "token_sent_address",
        "amount_sent",
    )
    assert decoded(stargate_v2.SENT, logs, *columns) == [
        (30110, f"0x{word(5)}", address("ann"), address("usd"), 98),
        (30111, word(6), address("sender"), address("stargate_v2_router"), 7),
    ]


def test_allbridge_decodes_send_layout_per_transport(decoded):
    words = [10, address("ann"), 12, 13, 14]
    logs = [
        transfer("unstaged", "ann", "pool", 99),
        log("CctpSent", "allbridge_cctp", words=words, index=1),
        log("CoreSent", "allbridge_core", words=words, index=2),
        log("OFTSent", "any", [15, address("allbridge_oft")], [16, 17], index=3),
    ]
    columns = (
        "correlation_id",
        "depositor",
        "token_address",
        "raw_amount",
        "destination_chain_id",
    )
    assert decoded(allbridge.SENT, logs, "log_index", *columns) == [
        (1, f"0x{word(14)}", address("ann"), None, 10, 13),
        (2, f"0x{word(14)}", address("ann"), None, 10, 12),
        (3, f"0x{word(15)}", address("allbridge_oft"), None, 17, 16),
    ]


def test_allbridge_decodes_receive_layout_per_transport(decoded):
    logs = [
        log(
            "CctpReceived",
            "allbridge_cctp",
            [0, address("id")],
            [0] * 5 + [address("bob"), 21],
        ),
        log("CoreReceived", "allbridge_core", words=[22, address("cy"), 23], index=1),
        log("OFTReceived", "allbridge_oft", [24, address("dee")], [0, 25], index=2),
        log("OFTReceived", "stranger", [26, address("eve")], [0, 27], index=3),
    ]
    assert decoded(
        allbridge.RECEIVED, logs, "raw_amount", "correlation_id", "recipient"
    ) == [
        (21, address("id"), address("bob")),
        (22, f"0x{word(23)}", address("cy")),
        (25, f"0x{word(24)}", address("dee")),
    ]


def test_wormhole_deposit_joins_to_fill_using_only_leg_columns(spark, make_inputs):
    logs = [make_wormhole_message("wormhole_portal", 77)]
    for tx, portal in {"0xours": "wormhole_portal", "0xtheirs": "other_portal"}.items():
        logs.append(
            log("TransferRedeemed", "wormhole_portal", [2, address(portal), 77], tx=tx)
        )
        logs.append(transfer("usd", "portal", "bob", 2, index=1, tx=tx))
    legs = bridge_legs(
        spark, make_inputs(raw_logs=logs, raw_transactions=[transaction()]).folder
    )
    join_keys = ["bridge_name", "correlation_id", "scope"]
    deposits = legs.filter(f"wallet = '{address('sender')}'").select(join_keys)
    assert values(
        legs.filter("side = 'fill'").join(deposits, join_keys), "tx_hash"
    ) == [("0xours",)]


def test_matches_earliest_deposit_to_earliest_fill(make_inputs):
    logs = [
        across_deposit(1, at=day(2)),
        across_deposit(1, at=day(3), tx="0xagain"),
        across_fill(1, at=day(2) - timedelta(seconds=1.5)),
        across_fill(1, at=day(4), tx="0xdouble"),
        across_deposit(2),
    ]
    flows = build_ledger_flows(build_legs(make_inputs(raw_logs=logs), [ACROSS]))
    columns = "deposit_tx_hash", "destination_tx_hash", "status", "time_to_fill_seconds"
    assert values(flows, *columns, "destination_chain") == [
        ("0xd1", "0xf1", "COMPLETED", -1, "arbitrum"),
        ("0xd2", None, "PENDING", None, "arbitrum"),
    ]


def test_new_bridge_requires_only_a_definition(make_inputs):
    fields = {
        "ticket": abi.hex_to_bigint("topic1"),
        "coin": "address",
        "size": Amount(abi.word(0)),
    }
    sides = [
        BridgeSide(
            Decoder(event, (event,), fields=fields),
            id="ticket",
            token="coin",
            amount="size",
        )
        for event in ("BusRode", "BusDriven")
    ]
    bridges = [Bridge("Ferry", "ferry", *sides)]
    logs = [
        log("BusRode", "usd", [4], [10]),
        log("BusDriven", "usd", [4], [9], chain="polygon"),
    ]
    flows = build_ledger_flows(build_legs(make_inputs(raw_logs=logs), bridges), bridges)
    columns = "bridge_name", "correlation_id", "destination_chain", "amount_received"
    assert values(flows, *columns) == [("Ferry", "4", "polygon", 9)]


@pytest.fixture
def nothing_is_small(configure, monkeypatch):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(joins, "BROADCAST_LIMIT_ROWS", 0)
    monkeypatch.setattr(joins, "BROADCAST_LIMIT_HASHES", 0)


def test_raw_tables_share_one_shuffle_for_transaction_context(
    spark, nothing_is_small, hostile_dir
):
    inputs = Inputs(spark, hostile_dir)
    plan = get_executed_plan(decode(inputs, staged_logs(inputs), mayan.SENT))
    assert plan.count("Exchange hashpartitioning(transaction_hash") == 1
    assert plan.count("Exchange") == 3


def test_summaries_shuffle_only_bridge_transaction_rows(spark, hostile_dir):
    plan = get_executed_plan(summarize_transactions(Inputs(spark, hostile_dir)))
    semi_joins = [line for line in plan.splitlines() if "LeftSemi" in line]
    assert len(semi_joins) == 2 and all(
        "BroadcastHashJoin" in line for line in semi_joins
    )
    assert plan.count("Exchange hashpartitioning") == 3


@pytest.mark.parametrize(
    "decoder", [mayan.SENT, wormhole.RECEIVED, stargate_v1.SENT], ids=lambda d: d.name
)
def test_aqe_splits_skewed_transaction_in_plain_session(
    plain_session, make_inputs, decoder
):
    def make_logs(tx: str, count: int) -> list[dict]:
        logs = [log("Swap", "pool", tx=tx)]
        logs.append(log("TransferRedeemed", "wormhole_portal", tx=tx, index=1))
        for n in range(1, count + 1):
            logs.append(
                log("OrderCreated", "mayan_source", words=[n], tx=tx, index=3 * n)
            )
            logs.append(
                log("Packet", "relay", words=[0, 0, n << 192], tx=tx, index=3 * n + 1)
            )
            logs.append(
                transfer(f"token {n}", "portal", "bob", n, tx=tx, index=3 * n + 2)
            )
        return logs

    counts = {"0xhot": 3000} | {f"0x{n}": 1 for n in range(30)}
    folder = make_inputs(
        raw_logs=[row for tx, count in counts.items() for row in make_logs(tx, count)],
        raw_transactions=list(map(transaction, counts)),
    ).folder
    for setting in (
        "skewJoin.skewedPartitionThresholdInBytes",
        "advisoryPartitionSizeInBytes",
    ):
        plain_session.conf.set(f"spark.sql.adaptive.{setting}", "10k")
    plain_session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    plain_session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    inputs = Inputs(plain_session, folder)
    df = decode(inputs, staged_logs(inputs), decoder)
    plan = get_executed_plan(df)
    sort_merge_joins = [line for line in plan.splitlines() if "SortMergeJoin" in line]
    assert sort_merge_joins and all(
        "skew=true" in line for line in sort_merge_joins
    ), plan
    assert len(df.collect()) == 3030


def test_all_decoders_share_scans_and_avoid_python_udfs(spark, configure, hostile_dir):
    configure({"spark.sql.maxMetadataStringLength": "2000"})
    inputs = Inputs(spark, hostile_dir)
    plan = get_executed_plan(decode_legs(inputs, staged_logs(inputs), BRIDGES))
    assert plan.count("raw_logs.parquet") == 2
    assert plan.count("raw_transactions.parquet") == 1
    assert plan.count("GreaterThanOrEqual(block_timestamp") == 3
    assert not any(node in plan for node in ("Python", "Cartesian", "NestedLoop"))
