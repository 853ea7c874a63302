-- uses: bridge_logs
SELECT
    chain, tx_hash, log_index, block_time, block_number,
    t1.low AS destination_chain_id,
    coalesce(t2.whole::VARCHAR, trim(t2.text, ' ')) AS deposit_id,
    t3.party AS depositor,
    w0.address AS input_token, w1.address AS output_token,
    w2.amount AS input_amount, w3.amount AS output_amount,
    w4.low AS quote_timestamp, w5.low AS fill_deadline, w6.low AS exclusivity_deadline,
    w7.address AS recipient, w8.address AS exclusive_relayer
FROM bridge_logs
WHERE event_name = 'AcrossDeposit' AND address = across_spoke
