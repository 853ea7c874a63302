-- uses: bridge_logs, sibling_rows
WITH redemptions AS (
    SELECT DISTINCT ON (chain, tx_hash) * FROM bridge_logs
    WHERE event_name = 'TransferRedeemed' AND address = wormhole_portal ORDER BY log_index
),
payout_logs AS (
    SELECT DISTINCT ON (chain, tx_hash, log_index)
        chain, tx_hash, log_index AS transfer_log_index, address AS token, t2.party AS payee, w0.amount AS paid
    FROM sibling_rows WHERE event_name = 'Transfer' AND t2.party != '0x' || repeat('0', 40) ORDER BY place
),
payouts AS (SELECT DISTINCT ON (chain, tx_hash, token) * FROM payout_logs ORDER BY transfer_log_index)
SELECT
    chain, tx_hash, log_index, block_time, block_number, transfer_log_index,
    t1.low AS emitter_chain_id, t2.party AS emitter_address, t3.low AS sequence,
    payee AS recipient, token AS token_received_address, paid AS amount_received
FROM redemptions JOIN payouts USING (chain, tx_hash)
