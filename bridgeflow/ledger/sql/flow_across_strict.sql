-- uses: flow_across_matched, across_deposits, across_fills, chain_ids
WITH by_origin AS (
    SELECT DISTINCT ON (d.deposit_id, d.chain)
        'Across V3' AS bridge_name, d.deposit_id AS correlation_id, d.chain AS source_chain,
        coalesce(f.chain, requested.chain_name, 'unknown') AS destination_chain,
        d.block_time AS deposit_timestamp, f.block_time AS fill_timestamp,
        date_sub('second', d.block_time, f.block_time) AS time_to_fill_seconds,
        if(f.tx_hash IS NULL, 'PENDING', 'COMPLETED') AS status,
        d.depositor AS user_address, d.tx_hash AS deposit_tx_hash, f.tx_hash AS destination_tx_hash,
        d.input_token AS token_deposited, f.output_token AS token_received,
        d.input_amount AS amount_deposited, f.output_amount AS amount_received
    FROM across_deposits d
    LEFT JOIN chain_ids origin ON origin.chain_name = d.chain
    LEFT JOIN chain_ids requested ON requested.chain_id = d.destination_chain_id
    LEFT JOIN across_fills f ON f.deposit_id = d.deposit_id AND f.origin_chain_id = origin.chain_id
    WHERE d.deposit_id IS NOT NULL
    ORDER BY d.block_time, d.tx_hash, d.log_index, f.block_time, f.tx_hash, f.chain, f.log_index
)
SELECT by_origin.*, by_origin IS DISTINCT FROM by_id AS differs
FROM by_origin JOIN flow_across_matched by_id USING (correlation_id, source_chain)
