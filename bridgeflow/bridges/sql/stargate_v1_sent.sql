-- uses: bridge_logs, sibling_rows, first_transfers, newest_transactions
WITH sends AS (
    SELECT DISTINCT ON (chain, tx_hash)
        *, list_position(['Swap', 'RedeemRemote', 'RedeemLocal', 'SendToChain', 'SendCredits'], event_name) AS kind
    FROM bridge_logs WHERE kind > 0 AND stargate_v1_bridge IS NOT NULL ORDER BY kind, log_index
),
packets AS (
    SELECT DISTINCT ON (chain, tx_hash, log_index) chain, tx_hash, w2.high AS packet_nonce
    FROM sibling_rows WHERE event_name = 'Packet' ORDER BY place
)
SELECT DISTINCT
    chain, tx_hash, log_index, block_time, block_number,
    coalesce(packet_nonce, 0) AS nonce, event_name AS event_type,
    (MAP {'ethereum': 101, 'avalanche': 106, 'arbitrum': 110, 'optimism': 111})[chain]::BIGINT AS source_chain_id,
    stargate_v1_bridge AS source_bridge_address, tx_sender AS depositor, address AS pool_address,
    coalesce(token, address, native) AS token_sent_address,
    [w0.whole, w0.whole, w3.whole, w0.whole, w0.whole][kind] AS destination_chain_id,
    [w1.whole, w1.whole, w4.whole, NULL, w1.whole][kind] AS destination_pool_id,
    [w3.amount, w4.amount, w2.amount, w2.amount, w2.amount][kind] AS amount_sent
FROM sends
JOIN newest_transactions USING (chain, tx_hash)
LEFT JOIN packets USING (chain, tx_hash)
LEFT JOIN first_transfers USING (chain, tx_hash)
