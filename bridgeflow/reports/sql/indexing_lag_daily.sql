WITH first_deliveries AS (
    SELECT DISTINCT ON (chain, transaction_hash, log_index)
        chain, timezone('UTC', block_timestamp)::DATE AS block_day, date_sub('second', block_timestamp, ingested_at) AS delay
    FROM raw_logs WHERE transaction_hash IS NOT NULL AND log_index IS NOT NULL ORDER BY ingested_at
)
SELECT
    chain, block_day, count(*) AS log_count,
    list(delay ORDER BY delay)[(count(*) + 1) // 2] AS median_lag,
    list(delay ORDER BY delay)[(95 * count(*) + 99) // 100] AS p95_lag,
    max(delay) AS max_lag, count(*) FILTER (delay > 259200) AS beyond_overlap
FROM first_deliveries GROUP BY 1, 2
