-- uses: bridge_logs, first_transfers, newest_transactions
SELECT DISTINCT ON (chain, tx_hash, w0.low)
    chain, tx_hash, log_index, block_time, block_number,
    wormhole_portal AS portal_bridge_address, tx_sender AS sender, w0.low AS sequence, w1.low AS nonce,
    coalesce(token, native) AS token_sent_address, coalesce(paid, native_value) AS amount_sent
FROM bridge_logs
JOIN newest_transactions USING (chain, tx_hash)
LEFT JOIN first_transfers USING (chain, tx_hash)
WHERE event_name = 'LogMessagePublished' AND address = wormhole_core AND t1.party = wormhole_portal
ORDER BY log_index
