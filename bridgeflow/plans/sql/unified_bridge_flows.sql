-- uses: bridge_flows
SELECT DISTINCT ON (bridge_name, correlation_id, source_chain) *
FROM bridge_flows ORDER BY deposit_timestamp, deposit_tx_hash
