-- uses: token_lookup
-- The caller defines `ledger` and `token_dimension`.
SELECT
    bridge_name, correlation_id, status, source_chain, destination_chain, deposit_timestamp, fill_timestamp,
    time_to_fill_seconds, user_address, deposit_tx_hash, destination_tx_hash,
    token_deposited AS token_deposited_address, ifnull(sent.symbol, 'UNKNOWN') AS token_deposited_symbol,
    ifnull(sent.decimals, 18) AS token_deposited_decimals, amount_deposited AS amount_deposited_raw,
    amount_deposited::VARCHAR::DOUBLE / 10 ** token_deposited_decimals AS amount_deposited_normalized,
    token_received AS token_received_address, ifnull(paid.symbol, 'UNKNOWN') AS token_received_symbol,
    ifnull(paid.decimals, 18) AS token_received_decimals, amount_received AS amount_received_raw,
    amount_received::VARCHAR::DOUBLE / 10 ** token_received_decimals AS amount_received_normalized
FROM ledger
LEFT JOIN token_lookup sent ON sent.token = token_deposited AND sent.token_chain = lower(source_chain)
LEFT JOIN token_lookup paid ON paid.token = token_received AND paid.token_chain = lower(destination_chain)
