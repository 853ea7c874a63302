-- uses: across_deposits, allbridge_sent, debridge_created, mayan_sent, portal_sent, stargate_v1_sent, stargate_v2_sent, chain_ids
SELECT
    'Across V3' AS bridge_name, chain, tx_hash, log_index, block_time,
    deposit_id AS correlation_id, deposit_id AS match_key,
    depositor AS wallet, input_token AS token, input_amount AS amount, coalesce(chain_name, 'unknown') AS requested,
    '' AS scope
FROM across_deposits LEFT JOIN chain_ids ON chain_id = destination_chain_id
UNION ALL
SELECT 'Allbridge', chain, tx_hash, log_index, block_time, correlation_id, correlation_id,
    depositor, token_address, raw_amount, 'unknown', ''
FROM allbridge_sent
UNION ALL
SELECT 'deBridge DLN', chain, tx_hash, log_index, block_time, order_id, order_id,
    sender, token_sent_address, amount_sent, NULL, ''
FROM debridge_created
UNION ALL
SELECT 'Mayan Swift', chain, tx_hash, log_index, block_time, order_key, order_key,
    sender, token_sent_address, amount_sent, NULL, ''
FROM mayan_sent
UNION ALL
SELECT 'Stargate V1', chain, tx_hash, log_index, block_time, nonce::VARCHAR,
    nonce || ' ' || source_chain_id || ' ' || source_bridge_address, depositor, token_sent_address, amount_sent, NULL,
    source_chain_id || '/' || source_bridge_address || '/'
FROM stargate_v1_sent
UNION ALL
SELECT 'Stargate V2', chain, tx_hash, log_index, block_time, guid, guid,
    sender, token_sent_address, amount_sent, NULL, ''
FROM stargate_v2_sent
UNION ALL
SELECT 'Wormhole', chain, tx_hash, log_index, block_time, sequence::VARCHAR,
    sequence || ' ' || portal_bridge_address, sender, token_sent_address, amount_sent, NULL,
    portal_bridge_address || '/'
FROM portal_sent
