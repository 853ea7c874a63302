-- uses: log_rows, configured_addresses
WITH logs AS (
    SELECT DISTINCT ON (chain, transaction_hash, log_index) chain, address, event_name, registered, block_timestamp
    FROM log_rows WHERE since_start AND has_key AND event_name != 'Transfer'
    ORDER BY block_timestamp DESC, ingested_at DESC
)
SELECT
    chain, address AS emitter, event_name, count(*) AS log_count, count(*) FILTER (registered) AS staged_count,
    count(known.address) > 0 AS configured, min(block_timestamp) AS first_seen, max(block_timestamp) AS last_seen
FROM logs LEFT JOIN configured_addresses known USING (chain, address)
WHERE address IS NOT NULL GROUP BY 1, 2, 3
