"""Stateful streaming aggregations of the feeds. Spark manages state and emits updated groups."""

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame

from bridgeflow import schemas
from bridgeflow.functions.times import (
    from_micros,
    shift_timestamp,
    time_bucket,
    utc_day,
    utc_hour,
)
from bridgeflow.ledger import tokens
from bridgeflow.ledger.feeds import union_feeds, deduplicate_events
from bridgeflow.ledger.matching import IS_DEPOSIT
from bridgeflow.operators.frames import aggregate, union_all
from bridgeflow.operators.joins import broadcast_if_small
from bridgeflow.reports.wallets import with_wallet
from bridgeflow.schemas import DOUBLE, LONG, STRING, STRINGS, TIMESTAMP
from bridgeflow.sources.inputs import Inputs
from bridgeflow.sources.scratch import materialize
from bridgeflow.sources.stored import (
    DayPartition,
    TableLayout,
    StoredTable,
    collect_distinct_days,
)
from bridgeflow.streaming.runner import StreamingJob

HOURLY_VOLUME = TableLayout(
    schemas.build_struct(
        hour_start=TIMESTAMP,
        bridge_name=STRING,
        source_chain=STRING,
        symbol=STRING,
        deposit_count=LONG,
        volume=DOUBLE,
    ),
    ["hour_start", "bridge_name", "source_chain", "symbol"],
    DayPartition("day", "hour_start"),
    cluster_by=["hour_start"],
)
DISCOVERED_TOKENS = TableLayout(
    schemas.build_struct(schemas.DIMENSION_TOKEN, first_seen=TIMESTAMP),
    tokens.TOKEN_KEY,
    DayPartition("first_seen_day", "first_seen"),
)
SESSIONS = TableLayout(
    schemas.build_struct(
        wallet=STRING,
        session_start=TIMESTAMP,
        session_end=TIMESTAMP,
        deposit_count=LONG,
        bridge_count=LONG,
    ),
    ["wallet", "session_start"],
    DayPartition("end_day", "session_end"),
    cluster_by=["wallet"],
)
_SESSION_SLOTS = TableLayout(
    schemas.build_struct(
        wallet=STRING,
        slot=TIMESTAMP,
        first_at=TIMESTAMP,
        last_at=TIMESTAMP,
        deposits=LONG,
        bridges=STRINGS,
    ),
    ["wallet", "slot"],
    DayPartition("day", "slot"),
    cluster_by=["wallet"],
)


class HourlyVolume(StreamingJob):
    """Aggregates distinct deposits and volume in token units by hour, bridge, chain and symbol."""

    streams = ("feed_deposits",)

    @property
    def table(self) -> StoredTable:
        return self.warehouse.table("hourly_volume", HOURLY_VOLUME)

    def transform(self, inputs: Inputs) -> DataFrame:
        deposits_df = deduplicate_events(inputs["feed_deposits"])
        tokens_df = inputs["dim_tokens"]
        hour_expr = f"{utc_hour('block_timestamp')} AS hour_start"
        return aggregate(
            tokens.with_token_metadata(
                deposits_df, tokens_df, "token", "token_address", "source_chain"
            ),
            [hour_expr, "bridge_name", "source_chain", "token.symbol AS symbol"],
            deposit_count="count(*)",
            volume=f"coalesce(sum({tokens.scale_by_decimals('raw_amount', 'token')}), 0)",
        )

    def apply(self, batch_df: DataFrame) -> None:
        self.table.merge(batch_df)


class TokenDiscovery(StreamingJob):
    """Resolves feed tokens missing from the dimension and records when each was first seen."""

    streams = ("feed_deposits", "feed_fills")

    @property
    def table(self) -> StoredTable:
        return self.warehouse.table("discovered_tokens", DISCOVERED_TOKENS)

    def transform(self, inputs: Inputs) -> DataFrame:
        chain_expr = f"if({IS_DEPOSIT}, source_chain, destination_chain)"
        return aggregate(
            union_feeds(inputs),
            [
                "lower(token_address) AS token_address",
                f"lower({chain_expr}) AS blockchain",
            ],
            first_seen="min(block_timestamp)",
        )

    def apply(self, batch_df: DataFrame) -> None:
        inputs = self.inputs
        unmapped_df = tokens.find_unmapped_tokens(batch_df, inputs["dim_tokens"])
        self.table.synchronize(
            tokens.resolve_token_metadata(
                unmapped_df, inputs["pool_overrides"], inputs["coin_quotes"]
            ),
            within=batch_df.selectExpr(*tokens.TOKEN_KEY),
        )


@dataclass
class WalletSessions(StreamingJob):
    """Sessionizes each wallet's deposits, allowing at most `gap` between consecutive deposits.

    Deposits in the same tumbling window (slot) of length `gap` always share a session, so the
    stream pre-aggregates by slot. Sessions are built from slots, at most a few dozen per wallet per
    day, and a late deposit can still merge two sessions. Each micro-batch recomputes only the
    sessions within `gap` of its deposits and prunes earlier date partitions.
    """

    gap: timedelta = timedelta(minutes=30)
    streams = ("feed_deposits",)

    @property
    def table(self) -> StoredTable:
        return self.warehouse.table("wallet_sessions", SESSIONS)

    def transform(self, inputs: Inputs) -> DataFrame:
        slot_expr = f"{time_bucket('block_timestamp', self.gap)} * {int(self.gap.total_seconds())}"
        return aggregate(
            with_wallet(deduplicate_events(inputs["feed_deposits"])),
            ["wallet", f"timestamp_seconds({slot_expr}) AS slot"],
            first_at="min(block_timestamp)",
            last_at="max(block_timestamp)",
            deposits="count(*)",
            bridges="collect_set(bridge_name)",
        )

    def apply(self, batch_df: DataFrame) -> None:
        slots_table = self.warehouse.table("live/session_slots", _SESSION_SLOTS)
        slots_table.merge(batch_df)
        bounds_df = aggregate(
            batch_df,
            ["wallet"],
            begins=shift_timestamp("min(first_at)", -self.gap),
            ends=shift_timestamp("max(last_at)", self.gap),
        )
        affected_df = _read_overlapping_rows(
            self.table, bounds_df, "session_start", "session_end"
        )
        affected_df = materialize(
            affected_df.select("wallet", "session_start", "session_end")
        )
        ranges_df = aggregate(
            bounds_df.union(affected_df),
            ["wallet"],
            begins="min(begins)",
            ends="max(ends)",
        )
        sessions_df = materialize(
            self._sessions(
                _read_overlapping_rows(
                    slots_table, ranges_df, "first_at", "last_at", self.gap
                )
            )
        )
        self.table.merge(
            sessions_df,
            replacing=union_all(
                df.select(*SESSIONS.key) for df in (affected_df, sessions_df)
            ),
            days=collect_distinct_days(affected_df, utc_day("session_end")),
        )

    def _sessions(self, slots_df: DataFrame) -> DataFrame:
        window = "OVER (PARTITION BY wallet ORDER BY slot)"
        exceeds_gap = (
            f"first_at > {shift_timestamp(f'lag(last_at) {window}', self.gap)}"
        )
        sessionized_df = slots_df.selectExpr(
            "*", f"{exceeds_gap} AS after_pause"
        ).selectExpr("*", f"count_if(after_pause) {window} AS session")
        return aggregate(
            sessionized_df,
            ["wallet", "session"],
            session_start="min(first_at)",
            session_end="max(last_at)",
            deposit_count="sum(deposits)",
            bridge_count="bigint(size(array_distinct(flatten(collect_set(bridges)))))",
        )


def _read_overlapping_rows(
    table: StoredTable,
    ranges_df: DataFrame,
    start_col: str,
    end_col: str,
    lookback: timedelta = timedelta(0),
) -> DataFrame:
    """Read rows whose [`start_col`, `end_col`] overlaps their wallet's [begins, ends] range.

    The table's partitioning timestamp must be at most `lookback` before `end_col`.
    """
    ranges_df = materialize(ranges_df)
    (min_micros,) = ranges_df.selectExpr(
        "coalesce(unix_micros(min(begins)), 0)"
    ).first()
    df = table.read(since=from_micros(min_micros) - lookback).join(
        broadcast_if_small(ranges_df), "wallet"
    )
    return df.filter(f"{end_col} >= begins AND {start_col} <= ends").drop(
        "begins", "ends"
    )
