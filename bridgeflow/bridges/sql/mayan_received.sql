-- uses: bridge_logs, sibling_rows, newest_transactions
WITH payouts AS (
    SELECT DISTINCT ON (chain, tx_hash) chain, tx_hash, address AS token, t2.party AS payee, w0.amount AS paid
    FROM sibling_rows WHERE event_name = 'Transfer' AND t1.party = mayan_destination ORDER BY place
)
SELECT DISTINCT ON (chain, tx_hash, order_key)
    chain, tx_hash, log_index, block_time, block_number,
    w0.text AS order_key, payee AS recipient,
    coalesce(token, native) AS token_received_address, coalesce(paid, native_value) AS amount_received
FROM bridge_logs
JOIN newest_transactions USING (chain, tx_hash)
JOIN payouts USING (chain, tx_hash)
WHERE event_name = 'OrderFulfilled' AND address = mayan_destination
ORDER BY log_index
