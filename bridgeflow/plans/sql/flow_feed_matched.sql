-- uses: run_parameters
WITH deposits AS (FROM feed_deposits, run_parameters WHERE ingested_at < delivered_before),
fills AS (FROM feed_fills, run_parameters WHERE ingested_at < delivered_before)
SELECT DISTINCT ON (bridge_name, correlation_id, source_chain)
    bridge_name, correlation_id, source_chain, d.destination_chain,
    d.block_timestamp AS deposit_timestamp, f.block_timestamp AS fill_timestamp,
    date_sub('second', d.block_timestamp, f.block_timestamp) AS time_to_fill_seconds,
    if(f.transaction_hash IS NULL, 'PENDING', 'COMPLETED') AS status,
    lower(d.user_address) AS user_address,
    d.transaction_hash AS deposit_tx_hash, f.transaction_hash AS destination_tx_hash,
    lower(d.token_address) AS token_deposited, lower(f.token_address) AS token_received,
    d.raw_amount AS amount_deposited, f.raw_amount AS amount_received,
    lower(f.user_address) AS recipient_address
FROM deposits d LEFT JOIN fills f USING (bridge_name, correlation_id)
WHERE correlation_id IS NOT NULL
ORDER BY d.block_timestamp, d.transaction_hash, d.ingested_at, f.block_timestamp, f.transaction_hash, f.ingested_at
