-- uses: all_deposits, all_fills
SELECT
    bridge_name, chain, tx_hash, log_index, block_time, correlation_id,
    token AS token_received, amount AS amount_received
FROM all_fills ANTI JOIN all_deposits USING (bridge_name, match_key)
