-- uses: bridge_logs, sibling_rows, first_transfers, newest_transactions
WITH routed AS (
    SELECT DISTINCT chain, tx_hash, true AS touches_router FROM sibling_rows WHERE address = stargate_v2_router
)
SELECT DISTINCT ON (chain, tx_hash, guid)
    chain, tx_hash, log_index, block_time, block_number,
    t1.text AS guid, address AS pool_address, t3.party AS receiver, w0.whole AS source_endpoint_id,
    coalesce(token, address, native) AS token_received_address, w1.amount AS amount_received
FROM bridge_logs
JOIN newest_transactions USING (chain, tx_hash)
LEFT JOIN first_transfers USING (chain, tx_hash)
LEFT JOIN routed USING (chain, tx_hash)
WHERE event_name = 'OFTReceived' AND (list_contains(stargate_v2_pools, address) OR touches_router)
ORDER BY log_index
