-- uses: daily_ledger_run
WITH periods(period_start, as_of) AS (
    VALUES
        (TIMESTAMPTZ '2026-08-06 00:00:00+00', TIMESTAMPTZ '2026-10-05 02:00:00+00'),
        (TIMESTAMPTZ '2026-09-01 00:00:00+00', TIMESTAMPTZ '2026-09-25 02:00:00+00')
),
counted AS (
    SELECT *, fill_timestamp IS NULL OR fill_timestamp >= as_of AS is_open
    FROM periods JOIN daily_ledger_run ON deposit_timestamp >= period_start AND deposit_timestamp < as_of
)
SELECT
    period_start, as_of, bridge_name, source_chain, destination_chain, token_deposited_symbol,
    count(*) FILTER (NOT is_open) AS completed_count, count(*) FILTER (is_open) AS pending_count,
    count(*) FILTER (is_open AND as_of - deposit_timestamp > INTERVAL 168 HOURS) AS stuck_count,
    sum(ifnull(amount_deposited_normalized, 0)) AS volume,
    sum(if(is_open, ifnull(amount_deposited_normalized, 0), 0)) AS pending_volume,
    avg(time_to_fill_seconds) FILTER (NOT is_open) AS mean_seconds,
    max(time_to_fill_seconds) FILTER (NOT is_open) AS max_seconds
FROM counted GROUP BY ALL
