-- uses: bridge_logs
SELECT DISTINCT ON (chain, tx_hash) chain, tx_hash, address AS token, w0.amount AS paid
FROM bridge_logs WHERE event_name = 'Transfer' ORDER BY log_index
