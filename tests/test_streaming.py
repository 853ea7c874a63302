"""Test streaming job output across micro-batches and after mid-batch failures."""

from decimal import Decimal
from functools import partial
from itertools import count
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from bridgeflow.bridges import ACROSS, STARGATE_V1
from bridgeflow.streaming.aggregates import HourlyVolume, WalletSessions
from bridgeflow.streaming.feeds import LiveFeedFlows, StuckAlerts
from bridgeflow.streaming.logs import LiveLedger, LiveStaging
from tests.compare import corrupt_day_partition, values
from tests.rows import (
    across_deposit,
    across_fill,
    day,
    feed_event,
    log,
    transaction,
    write_table,
)


@pytest.fixture
def deliver(tmp_path):
    """Write one input file per stream, run the job to completion, and return its output table."""
    file_ids = count()

    def run(job, **tables):
        for name in job.streams:
            path = tmp_path / "landing" / name / f"{next(file_ids)}.parquet"
            write_table(path, name, tables.get(name, []))
        job.start(str(tmp_path / "landing")).awaitTermination()
        return job.table.read()

    return run


@pytest.fixture
def deliver_and_fail(deliver, monkeypatch):
    """Like `deliver`, but fail the batch after its merges so Spark replays it on restart."""

    def run(job, **tables):
        original_apply = job.apply

        def apply_and_fail(batch):
            original_apply(batch)
            raise OSError("lost")

        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="lost"
        ):
            patch.setattr(job, "apply", apply_and_fail)
            deliver(job, **tables)

    return run


def test_flow_is_emitted_after_transaction_arrives_and_replaced_on_id_change(
    make_inputs, warehouse, deliver, deliver_and_fail
):
    job = LiveLedger(make_inputs(), warehouse, [STARGATE_V1])
    assert deliver(job, raw_logs=[log("Swap", "pool", words=[1, 2, 3, 4])]).isEmpty()
    assert values(deliver(job, raw_transactions=[transaction()]), "correlation_id") == [
        ("0",)
    ]
    deliver_and_fail(
        job, raw_logs=[log("Packet", "relay", words=[0, 0, 8 << 192], index=1)]
    )
    assert values(deliver(job), "correlation_id") == [("8",)]


def test_alerts_open_as_event_time_advances_and_are_resolved_or_retracted(
    make_inputs, warehouse, deliver
):
    job = StuckAlerts(make_inputs(), warehouse)
    columns = ("correlation_id", "alert_state")
    deposits = [
        feed_event("a", day(0)),
        feed_event("b", day(0)),
        feed_event(None, day(7)),
    ]
    assert deliver(job, feed_deposits=deposits).isEmpty()
    alerts_df = deliver(job, feed_fills=[feed_event(None, day(7, seconds=1))])
    assert values(alerts_df, *columns) == [("a", "OPEN"), ("b", "OPEN")]
    alerts_df = deliver(
        job, feed_fills=[feed_event("a", day(7)), feed_event("b", day(8))]
    )
    assert values(alerts_df, *columns) == [("b", "RESOLVED")]
    assert warehouse.quarantine("feeds").read().count() == 2


def test_late_deposit_merges_two_sessions(make_inputs, warehouse, deliver):
    job = WalletSessions(make_inputs(), warehouse)
    deposits = [
        feed_event("a", day(1, minutes=-30)),
        feed_event("b", day(1, minutes=30)),
    ]
    assert values(deliver(job, feed_deposits=deposits), "deposit_count") == [(1,), (1,)]
    merged_df = deliver(
        job, feed_deposits=[feed_event("c", day(1), bridge_name="Other")]
    )
    assert values(merged_df, "deposit_count", "bridge_count") == [(3, 2)]


def test_redelivered_events_and_replayed_batches_are_not_double_counted(
    make_inputs, warehouse, deliver, deliver_and_fail
):
    job = HourlyVolume(make_inputs(), warehouse)
    deposit = feed_event("a", day(1), raw_amount=Decimal(2_500_000))
    deliver_and_fail(job, feed_deposits=[deposit])
    next_batch = [
        deposit | {"ingested_at": day(40)},
        feed_event("b", day(1, minutes=59)),
    ]
    assert values(
        deliver(job, feed_deposits=next_batch), "deposit_count", "volume"
    ) == [(2, 3.5)]


@pytest.mark.parametrize(
    "make_job",
    [
        LiveStaging,
        partial(LiveLedger, bridges=[ACROSS]),
        StuckAlerts,
        HourlyVolume,
        WalletSessions,
    ],
    ids=["staging", "ledger", "alerts", "volume", "sessions"],
)
def test_batch_prunes_unaffected_day_partitions(
    make_inputs, warehouse, deliver, make_job
):
    def make_events(*days: int) -> dict[str, list[dict]]:
        return {
            "raw_logs": [
                make_log(n, at=day(n))
                for n in days
                for make_log in (across_deposit, across_fill)
            ],
            "feed_deposits": [feed_event(str(n), day(n)) for n in days],
        }

    job = make_job(make_inputs(), warehouse, state_partitions=1)
    deliver(job, **make_events(1, 20))
    corrupt_day_partition(warehouse.root, "2026-08-07")
    deliver(job, **make_events(30, 40))
    assert not job.table.read(since=day(30)).isEmpty()
    state_store_dirs = Path(f"{job.table.path}_checkpoint/state/0").glob("[0-9]*")
    assert [path.name for path in state_store_dirs] == ["0"]


def test_earlier_deposit_supersedes_later_one_even_on_chains_not_tracked_in_state(
    make_inputs, warehouse, deliver
):
    def make_deposits(timestamp) -> list[dict]:
        return [
            feed_event("a", timestamp, source_chain=chain)
            for chain in ("ethereum", "far", "further")
        ]

    job = LiveFeedFlows(make_inputs(), warehouse)
    deliver(
        job, feed_deposits=make_deposits(day(5)), feed_fills=[feed_event("a", day(6))]
    )
    flows_df = deliver(job, feed_deposits=make_deposits(day(4))[:2])
    days_to_fill = values(flows_df, "source_chain", "time_to_fill_seconds DIV 86400")
    assert days_to_fill == [("ethereum", 2), ("far", 2), ("further", 1)]
