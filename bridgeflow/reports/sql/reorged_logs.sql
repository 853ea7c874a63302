WITH versions AS (
    SELECT
        *, first(block_number) OVER newest_first AS final_block,
        ingested_at = max(ingested_at) OVER (PARTITION BY chain, transaction_hash, log_index) AS arrived_last
    FROM raw_logs WHERE transaction_hash IS NOT NULL AND log_index IS NOT NULL
    WINDOW newest_first AS (PARTITION BY chain, transaction_hash, log_index ORDER BY block_timestamp DESC, ingested_at DESC)
)
SELECT
    chain, transaction_hash, log_index, count(DISTINCT block_number) AS block_count, count(*) AS deliveries,
    first(block_number ORDER BY block_timestamp, ingested_at) AS first_block, final_block,
    date_sub('second', min(block_timestamp), max(block_timestamp)) AS moved_seconds,
    count(DISTINCT timezone('UTC', block_timestamp)::DATE) > 1 AS changed_day,
    bool_or(arrived_last AND block_number != final_block) AS stale_arrived_last
FROM versions GROUP BY chain, transaction_hash, log_index, final_block HAVING block_count > 1
