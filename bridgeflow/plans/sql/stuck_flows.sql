-- uses: unified_bridge_flows
SELECT
    bridge_name, correlation_id, source_chain, destination_chain, deposit_timestamp, user_address,
    deposit_tx_hash, token_deposited, amount_deposited,
    date_sub('hour', deposit_timestamp, run_time) // 24 AS age_days,
    deposit_timestamp < run_time - INTERVAL 720 HOUR AS recheck_expired
FROM unified_bridge_flows, (SELECT TIMESTAMPTZ '2026-10-05 02:00:00+00' AS run_time)
WHERE status = 'PENDING' AND deposit_timestamp < run_time - INTERVAL 168 HOUR
