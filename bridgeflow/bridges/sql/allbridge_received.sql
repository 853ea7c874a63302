-- uses: bridge_logs, staged_transfers
WITH arrivals AS (
    SELECT *, list_position(['OFTReceived', 'CctpReceived', 'CoreReceived'], event_name) AS kind FROM bridge_logs
)
SELECT
    chain, tx_hash, log_index, block_time, block_number,
    [t1.text, t2.party, '0x' || w2.text][kind] AS correlation_id,
    [t2.party, w5.address, w1.address][kind] AS recipient,
    token AS token_address,
    coalesce(paid, [w1.amount, w6.amount, w0.amount][kind]) AS raw_amount
FROM arrivals LEFT JOIN staged_transfers USING (chain, tx_hash)
WHERE kind > 0 AND (
    address IN (allbridge_cctp, allbridge_core, allbridge_oft)
    OR t1.party IN (allbridge_cctp, allbridge_core, allbridge_oft)
)
