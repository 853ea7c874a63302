-- uses: all_deposits, all_fills
SELECT
    d.bridge_name, d.correlation_id, d.chain AS source_chain,
    coalesce(f.chain, d.requested) AS destination_chain,
    d.block_time AS deposit_timestamp, f.block_time AS fill_timestamp,
    date_sub('second', d.block_time, f.block_time) AS time_to_fill_seconds,
    if(f.tx_hash IS NULL, 'PENDING', 'COMPLETED') AS status,
    d.wallet AS user_address, d.tx_hash AS deposit_tx_hash, f.tx_hash AS destination_tx_hash,
    d.token AS token_deposited,
    if(d.bridge_name = 'Allbridge', coalesce(f.token, d.token), f.token) AS token_received,
    d.amount AS amount_deposited, f.amount AS amount_received
FROM all_deposits d LEFT JOIN all_fills f USING (bridge_name, match_key)
WHERE d.correlation_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY d.bridge_name, if(d.bridge_name = 'Allbridge', [d.tx_hash], [d.correlation_id, d.chain])
    ORDER BY d.block_time, d.tx_hash, d.chain, d.log_index, f.block_time, f.tx_hash, f.chain, f.log_index
) = 1
