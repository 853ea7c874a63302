-- uses: staged
WITH ranges AS (
    SELECT
        chain, count(transaction_hash) AS staged_logs,
        coalesce(min(block_timestamp), TIMESTAMPTZ '1970-01-01 00:00:00+00') AS min_ts,
        coalesce(max(block_timestamp), TIMESTAMPTZ '2099-12-31 23:59:59+00') AS max_ts,
        coalesce(max(block_timestamp) - INTERVAL 72 HOUR, TIMESTAMPTZ '2026-08-06 00:00:00+00') AS next_scan_from
    FROM (SELECT DISTINCT chain FROM bridge_registry) LEFT JOIN staged USING (chain) GROUP BY chain
)
SELECT
    *,
    (SELECT count(*) FROM raw_logs r WHERE r.chain = ranges.chain AND block_timestamp BETWEEN min_ts AND max_ts)
        AS log_rows,
    (SELECT count(*) FROM raw_transactions r WHERE r.chain = ranges.chain AND block_timestamp BETWEEN min_ts AND max_ts)
        AS transaction_rows
FROM ranges
