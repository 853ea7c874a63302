"""Ledger time windows and default dates for the built-in queries."""

from datetime import UTC, datetime, timedelta

# How far before its high-water mark an incremental run rereads, to capture late-arriving rows.
INCREMENTAL_LOOKBACK = timedelta(days=3)
# How long incremental runs keep looking for the fill of a pending transfer.
RECHECK_WINDOW = timedelta(days=30)
# How long a transfer may stay pending before it counts as stuck.
STUCK_THRESHOLD = timedelta(days=7)

# Blocks before this timestamp are excluded from the ledger.
START_DATE = datetime(2026, 8, 6, tzinfo=UTC)
# Built-in queries use this fixed time instead of the wall clock, so results are reproducible.
NOW = datetime(2026, 10, 5, 2, tzinfo=UTC)
# Queries that demonstrate an incremental run first build the tables as of this timestamp.
PREVIOUS_RUN = datetime(2026, 9, 25, 2, tzinfo=UTC)
