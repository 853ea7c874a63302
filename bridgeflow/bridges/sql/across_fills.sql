-- uses: bridge_logs
SELECT
    chain, tx_hash, log_index, block_time, block_number,
    t1.low AS origin_chain_id,
    coalesce(t2.whole::VARCHAR, trim(t2.text, ' ')) AS deposit_id,
    t3.party AS relayer,
    w0.address AS input_token, w1.address AS output_token,
    w2.amount AS input_amount, w3.amount AS output_amount,
    w4.low AS repayment_chain_id, w5.low AS fill_deadline, w6.low AS exclusivity_deadline,
    w7.address AS exclusive_relayer, w8.address AS depositor, w9.address AS recipient
FROM bridge_logs
WHERE event_name = 'AcrossFill' AND address = across_spoke
