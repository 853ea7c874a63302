-- uses: run_parameters
SELECT DISTINCT ON (chain, transaction_hash)
    chain, transaction_hash AS tx_hash, lower(from_address) AS tx_sender,
    coalesce(value.bignumeric_value, value.string_value) AS value_text,
    if(regexp_full_match(value_text, '[0-9]+'), try_cast(value_text AS DECIMAL(38, 0)), NULL) AS native_value
FROM raw_transactions, run_parameters
WHERE block_timestamp >= start_date AND ingested_at < delivered_before
ORDER BY block_timestamp DESC, ingested_at DESC
