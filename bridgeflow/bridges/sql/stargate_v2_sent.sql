-- uses: bridge_logs, first_transfers, newest_transactions
SELECT DISTINCT ON (chain, tx_hash, guid)
    chain, tx_hash, log_index, block_time, block_number,
    coalesce(t1.text, w3.text) AS guid, event_name AS event_type, address AS pool_address,
    coalesce(t2.party, tx_sender) AS sender, w0.whole AS destination_endpoint_id,
    coalesce(token, address) AS token_sent_address,
    coalesce(if(event_name = 'OFTSent', w1.amount, NULL), paid, native_value) AS amount_sent
FROM bridge_logs
JOIN newest_transactions USING (chain, tx_hash)
LEFT JOIN first_transfers USING (chain, tx_hash)
WHERE event_name IN ('OFTSent', 'BusDriven', 'BusRode')
    AND (address = stargate_v2_router OR list_contains(stargate_v2_pools, address))
ORDER BY log_index
