-- uses: staged, sibling_rows, first_transfers, newest_transactions
WITH counts AS (
    SELECT
        chain, tx_hash, count(DISTINCT log_index) AS all_logs,
        count(DISTINCT log_index) FILTER (event_name = 'Transfer') AS transfer_logs
    FROM sibling_rows GROUP BY ALL
)
SELECT
    chain, tx_hash AS transaction_hash, tx_sender IS NOT NULL AS has_transaction, tx_sender AS sender,
    native_value, staged_logs, all_logs, transfer_logs, token AS first_token, paid AS first_amount
FROM (SELECT chain, transaction_hash AS tx_hash, count(*) AS staged_logs FROM staged GROUP BY ALL)
JOIN counts USING (chain, tx_hash)
LEFT JOIN newest_transactions USING (chain, tx_hash)
LEFT JOIN first_transfers USING (chain, tx_hash)
