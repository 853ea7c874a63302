-- uses: all_deposits, all_fills
SELECT bridge_name, side, correlation_id, scope, chain, tx_hash, log_index, block_time, wallet, token, amount
FROM (SELECT 'deposit' AS side, * FROM all_deposits UNION ALL BY NAME SELECT 'fill' AS side, * FROM all_fills)
