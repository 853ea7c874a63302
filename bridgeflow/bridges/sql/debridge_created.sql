-- uses: bridge_logs, sibling_rows, newest_transactions
WITH payments AS (
    SELECT DISTINCT ON (chain, tx_hash) chain, tx_hash, address AS token, w0.amount AS paid
    FROM sibling_rows WHERE event_name = 'Transfer' AND t2.party = debridge_source ORDER BY place
)
SELECT
    chain, tx_hash, log_index, block_time, block_number,
    '0x' || w1.text AS order_id, tx_sender AS sender,
    coalesce(token, native) AS token_sent_address, coalesce(paid, native_value) AS amount_sent
FROM bridge_logs
JOIN newest_transactions USING (chain, tx_hash)
LEFT JOIN payments USING (chain, tx_hash)
WHERE event_name = 'CreatedOrder' AND address = debridge_source
