-- uses: across_fills, allbridge_received, debridge_fulfilled, mayan_received, portal_received, stargate_v1_received, stargate_v2_received
SELECT
    'Across V3' AS bridge_name, chain, tx_hash, log_index, block_time,
    deposit_id AS correlation_id, deposit_id AS match_key, output_token AS token, output_amount AS amount,
    '' AS scope
FROM across_fills
UNION ALL
SELECT 'Allbridge', chain, tx_hash, log_index, block_time, correlation_id, correlation_id,
    token_address, raw_amount, ''
FROM allbridge_received
UNION ALL
SELECT 'deBridge DLN', chain, tx_hash, log_index, block_time, order_id, order_id,
    token_received_address, amount_received, ''
FROM debridge_fulfilled
UNION ALL
SELECT 'Mayan Swift', chain, tx_hash, log_index, block_time, order_key, order_key,
    token_received_address, amount_received, ''
FROM mayan_received
UNION ALL
SELECT 'Stargate V1', chain, tx_hash, log_index, block_time, nonce::VARCHAR,
    nonce || ' ' || source_chain_id || ' ' || source_bridge_address, token_received_address, amount_received,
    source_chain_id || '/' || source_bridge_address || '/'
FROM stargate_v1_received
UNION ALL
SELECT 'Stargate V2', chain, tx_hash, log_index, block_time, guid, guid,
    token_received_address, amount_received, ''
FROM stargate_v2_received
UNION ALL
SELECT 'Wormhole', chain, tx_hash, transfer_log_index, block_time, sequence::VARCHAR,
    sequence || ' ' || emitter_address, token_received_address, amount_received,
    emitter_address || '/'
FROM portal_received
