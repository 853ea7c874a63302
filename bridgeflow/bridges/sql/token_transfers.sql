-- uses: log_rows
SELECT DISTINCT ON (chain, transaction_hash, log_index)
    chain, transaction_hash, log_index, block_timestamp,
    address AS token_address, t1.party AS payer, t2.party AS payee, w0.amount AS amount
FROM log_rows WHERE has_key AND event_name = 'Transfer'
ORDER BY block_timestamp DESC, ingested_at DESC
