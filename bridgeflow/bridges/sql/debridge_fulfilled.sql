-- uses: bridge_logs, sibling_rows, first_transfers, newest_transactions
WITH swaps AS (
    SELECT DISTINCT ON (chain, tx_hash) chain, tx_hash, '0x' || right(w3.text, 40) AS swapped
    FROM sibling_rows WHERE event_name = 'RouterSwap' AND address = debridge_router ORDER BY place
)
SELECT
    chain, tx_hash, log_index, block_time, block_number,
    '0x' || w1.text AS order_id, tx_sender AS fulfiller,
    if(swapped = '0x' || repeat('0', 40), native, coalesce(swapped, token, native)) AS token_received_address,
    coalesce(w2.amount, w1.amount) AS amount_received
FROM bridge_logs
JOIN newest_transactions USING (chain, tx_hash)
LEFT JOIN swaps USING (chain, tx_hash)
LEFT JOIN first_transfers USING (chain, tx_hash)
WHERE event_name = 'FulfilledOrder' AND address = debridge_destination
