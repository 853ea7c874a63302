-- uses: bridge_logs, staged_transfers
SELECT
    chain, tx_hash, log_index, block_time, block_number,
    if(event_name = 'OFTSent', t1.text, '0x' || w4.text) AS correlation_id,
    if(event_name = 'OFTSent', t2.party, w1.address) AS depositor,
    '0x' || w2.text AS recipient, token AS token_address,
    coalesce(paid, if(event_name = 'OFTSent', w1.amount, w0.amount)) AS raw_amount,
    CASE event_name WHEN 'OFTSent' THEN w0.whole WHEN 'CoreSent' THEN w2.low ELSE w3.low END AS destination_chain_id
FROM bridge_logs LEFT JOIN staged_transfers USING (chain, tx_hash)
WHERE event_name IN ('CctpSent', 'CoreSent', 'OFTSent')
    AND (address IN (allbridge_cctp, allbridge_core, allbridge_oft) OR t2.party = allbridge_oft)
